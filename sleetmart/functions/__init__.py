"""Column expressions for text, timestamps, distances and CSV parsing, using only Spark built-in functions."""
