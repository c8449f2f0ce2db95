"""Data quality audits, quarantine jobs and profiles that report what the load dropped or distorted."""
