"""Batch and streaming analytics for greenhouse sensor readings, on Apache Spark."""

__version__ = "0.1.0"
