"""Hourly weather and air-quality data on a geographic grid, built on Spark."""

__version__ = "0.1.0"
