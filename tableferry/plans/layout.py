"""Clustered and bucketed file layouts, the stored-table equivalents of database indexes."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tableferry.frames import aggregate, with_sql_columns
from tableferry.functions.sql import name_list, quoted
from tableferry.operators.conform import columns_of_type
from tableferry.sources.store import StoredTable

# Per-task memory budget for sorting the rows of one file.
SORT_BYTES = 128 * 1024 * 1024
MIN_FILES = 8

# Sort memory overhead per row and per field, excluding the content of variable-length fields.
_ROW_BYTES = 40
_FIELD_BYTES = 12


def estimate_file_count(rows: DataFrame, min_files: int = 1) -> int:
    """Estimate how many files to sort ``rows`` into. Scans the data, as compressed size is a poor proxy for memory."""
    nested_cols = columns_of_type(rows, ArrayType, MapType, StructType)
    varlen_exprs = [*map(quoted, columns_of_type(rows, StringType, BinaryType))]
    varlen_exprs.extend(f"string({quoted(name)})" for name in nested_cols)
    fixed_bytes = _ROW_BYTES + _FIELD_BYTES * len(rows.columns)
    row_size_expr = " + ".join(
        [
            f"{fixed_bytes}L",
            *(f"coalesce(octet_length({expr}), 0)" for expr in varlen_exprs),
        ]
    )
    return max(
        min_files,
        ceil(
            rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
            / SORT_BYTES
        ),
    )


def write_clustered(
    rows: DataFrame,
    key: Sequence[str],
    files: int,
    table: StoredTable,
    key_ranges: StoredTable,
) -> DataFrame:
    """Emulate an ordered index: write rows sorted by ``key`` to evenly sized files and record each file's key range.

    A hash breaks ties between rows with equal keys, so a skewed key can span multiple files.
    Returns the written rows with their ``file_no`` and their ``row_no`` within the file.
    """
    sort_cols = [F.expr(quoted(name)) for name in key]
    partitioned_df = with_sql_columns(
        rows, _tie="xxhash64(spark_partition_id(), *)"
    ).repartitionByRange(files, *sort_cols, "_tie")
    staged = table.draft(
        partitioned_df.drop("_tie").sortWithinPartitions(*sort_cols),
        maxRecordsPerFile="0",
    )
    written_df = staged.rows.selectExpr(
        "int(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1)) AS file_no",
        "_metadata.row_index AS row_no",
        "*",
        "_metadata.file_path AS file_path",
    )
    key_struct = f"struct({name_list(key)})"
    bound_exprs = {"first_key": f"min({key_struct})", "last_key": f"max({key_struct})"}
    # Spark uses sort-based aggregation for structs, so keep the long file paths out of that step.
    row_counts_df = aggregate(
        written_df, ["file_no", "file_path"], row_count="count(*)"
    )
    ranges_df = row_counts_df.join(
        aggregate(written_df, ["file_no"], **bound_exprs), "file_no"
    )
    key_ranges.replace(
        ranges_df.select("file_no", "file_path", *bound_exprs, "row_count")
    )
    table.publish(staged, replace=True, clustered_by=list(key))
    return written_df.drop("file_path")


def write_bucketed(
    rows: DataFrame, key: Sequence[str], num_buckets: int, table_name: str, path: str
) -> DataFrame:
    """Emulate a hash index: write rows to a new ``path`` as a bucketed table in the session catalog.

    Tables with the same key types and bucket count can then be joined without a shuffle. Rebalancing keeps
    file sizes reasonable and splits a bucket with a hot key across multiple writers.
    Returns the written rows with the ``bucket_no`` of their file.
    """
    balanced_df = with_sql_columns(
        rows, _bucket=f"pmod(hash({name_list(key)}), {num_buckets})"
    ).hint("rebalance", "_bucket")
    balanced_df.drop("_bucket").write.bucketBy(num_buckets, *key).sortBy(
        *key
    ).saveAsTable(table_name, "parquet", path=path)
    bucket_no_expr = (
        "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1)) AS bucket_no"
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr("*", bucket_no_expr)
    )
