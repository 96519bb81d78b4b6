"""Batch and streaming analytics for a music-listening service, built on PySpark."""

__version__ = "0.1.0"
