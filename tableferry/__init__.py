"""Migrate relational databases to typed tables with Spark and validate the results."""

__version__ = "0.1.0"
