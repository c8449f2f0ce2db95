"""Jobs that build, extend and export a persisted data mart."""
