"""Catalog-based migration planning. Every DataFrame includes ``db_name``, so all databases are planned in one pass."""
