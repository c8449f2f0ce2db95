"""Counts and summaries of the accident facts."""
