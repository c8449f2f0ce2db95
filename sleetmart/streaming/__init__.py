"""Structured Streaming jobs that incrementally update tables as readings and reports arrive."""
