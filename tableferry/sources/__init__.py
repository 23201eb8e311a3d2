"""Data sources and sinks: Parquet table folders, bulk-load text and database connections."""
