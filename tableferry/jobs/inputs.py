"""Read a job's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.table_folder import TableFolder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return TableFolder(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables into a list, in the order given."""
    return list(read_by_name(spark, data_dir, *names).values())


def read_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables into a dict keyed by table name."""
    return TableFolder(spark, data_dir).read_many(*names)
