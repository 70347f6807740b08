"""Natural-hazard vulnerability scores and weather-adjusted reserves, computed on Spark."""

__version__ = "0.1.0"
