"""Batch and streaming clickstream analytics on PySpark."""

__version__ = "0.1.0"
