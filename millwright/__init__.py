"""Predictive maintenance on Spark: from raw sensor files to failure risk and model monitoring."""

__version__ = "0.1.0"
