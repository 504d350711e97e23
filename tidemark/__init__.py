"""Incremental loads, data quality checks and operational alerts on PySpark."""

__version__ = "0.1.0"
