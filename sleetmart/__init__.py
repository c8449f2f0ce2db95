"""A road-collision and weather data mart on Apache Spark."""

__version__ = "0.1.0"
