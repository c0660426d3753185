"""Boomerang: order return prediction and action recommendations on PySpark."""

__version__ = "0.1.0"
