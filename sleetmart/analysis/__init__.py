"""Spatial, temporal and weather analyses of accidents."""
