"""Starmill: a sales data warehouse on PySpark, from landed CRM and ERP files to a star schema."""

__version__ = "0.1.0"
