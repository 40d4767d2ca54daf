"""Tillhouse: order intake, warehouse, reports and customer models for a web shop, on PySpark."""

__version__ = "0.1.0"
