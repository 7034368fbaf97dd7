"""Retail analytics on Spark: load, validate, clean, report on and model an online shop's data."""

__version__ = "0.1.0"
