"""Clickstream, marketing and e-commerce analytics on PySpark."""

__version__ = "0.5.0"
