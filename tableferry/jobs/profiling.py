"""Jobs that profile tables for migration planning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import union_with_label
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table
from tableferry.operators import inclusion, profiles, ranges

FOREIGN_KEY_COLUMNS = {
    "merchants": ["parent_id"],
    "agreements": ["merchant_id"],
    "payments": ["merchant_id", "referrer_id"],
}
NUM_READ_RANGES = 32


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's row count, data size and maximum row size."""
    return _profile(
        spark, data_dir, profiles.table_size, *paydesk.TABLE_NAMES, "documents"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every paydesk column: null and distinct counts, min/max values and lengths."""
    return _profile(spark, data_dir, profiles.column_profile, *paydesk.TABLE_NAMES)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's cardinality in one scan to identify key and enum candidates."""
    return _profile(
        spark, data_dir, profiles.estimate_distinct, *paydesk.TABLE_NAMES, "lineitem"
    )


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of value sizes in each text and binary column."""
    return _profile(
        spark,
        data_dir,
        profiles.estimate_value_sizes,
        *paydesk.TABLE_NAMES,
        "documents",
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: merchant IDs that account for at least 1% of a foreign key column."""
    tables = read_by_name(spark, data_dir, *FOREIGN_KEY_COLUMNS)
    return union_with_label(
        {
            name: profiles.find_hot_keys(df, FOREIGN_KEY_COLUMNS[name])
            for name, df in tables.items()
        }
    )


def plan_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition payments into key ranges of roughly equal size, once by payment ID and once by merchant ID."""
    return ranges.plan_ranges(
        read_table(spark, data_dir, "payments"),
        ["payment_id", "merchant_id"],
        NUM_READ_RANGES,
    )


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate foreign keys in a star schema from the values of its integer columns."""
    parents = "region", "nation", "customer", "supplier", "part", "orders"
    tables = read_by_name(spark, data_dir, *parents, "lineitem", "events")
    return inclusion.suggest_foreign_keys(
        tables, {name: tables[name].columns[0] for name in parents}
    )


def _profile(
    spark: SparkSession,
    data_dir: str,
    measure: Callable[[DataFrame], DataFrame],
    *names: str,
) -> DataFrame:
    return union_with_label(
        {
            name: measure(df)
            for name, df in read_by_name(spark, data_dir, *names).items()
        }
    )
