"""Stallhouse: a marketplace order warehouse and seller analytics on PySpark."""

__version__ = "0.1.0"
