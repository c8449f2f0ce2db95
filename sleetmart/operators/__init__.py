"""General-purpose DataFrame operators that stay exact and distributed on large, skewed input."""
