"""Predefined jobs that run on a folder of Parquet tables.

Each job takes a SparkSession and the folder and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

The fleet jobs work on any catalogs. The others apply the library to one payments database and one star
schema, and show how to configure it for your own. Where a job's result can be expressed in SQL,
``sql/<job>.sql`` holds the equivalent query.
"""
