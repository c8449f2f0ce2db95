"""Storage layer: staging folders, star schema tables, upserted tables and databases."""
