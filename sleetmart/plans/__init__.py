"""DataFrame-to-DataFrame transformations that build the star schema from raw data."""
