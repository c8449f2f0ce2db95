"""Readers for the mart's raw inputs: Parquet tables, CSV deliveries and the holiday calendar."""
