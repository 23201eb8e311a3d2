"""Identity columns: high-water marks and consecutive row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    materialise,
    summary_rows,
    union_all,
)
from tableferry.functions.sql import array_of, literal, name_list, quoted
from tableferry.specs import TableSpec

# Number of low bits that monotonically_increasing_id() uses for a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def get_high_water_mark(
    sources: Iterable[tuple[DataFrame, Sequence[str]]],
) -> int | None:
    """Return the maximum value across the named columns of the given DataFrames, or None if there are no values."""
    id_dfs = (
        df.selectExpr(f"bigint(greatest({name_list(columns)}, NULL)) AS id")
        for df, columns in sources
    )
    return union_all(id_dfs).selectExpr("max(id)").first()[0]


def sequence_state(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the high-water mark, next value and null count of the table's auto-increment column, if any."""
    schema = (
        "column_name string, high_water bigint, next_value bigint, awaiting_rows bigint"
    )
    if table.identity is None or table.identity.name not in df.columns:
        return summary_rows(df, [], schema)
    id_expr = quoted(table.identity.name)
    agg_exprs = (
        f"max({id_expr})",
        f"try_add(coalesce(max({id_expr}), 0), 1L)",
        f"count_if({id_expr} IS NULL)",
    )
    return summary_rows(df, [(literal(table.identity.name), *agg_exprs)], schema)


def number_rows(df: DataFrame, order: Sequence[str], output_column: str) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order`` ascending with nulls last.

    Rows are range-partitioned, sorted and materialised once, so losing an executor can't change the numbering.
    Only partition sizes are collected to the driver. The input partition id breaks ties, so even a heavily
    skewed sort key can span several partitions.
    """
    sort_columns = [F.expr(quoted(name)).asc_nulls_last() for name in order]
    partitioned_df = (
        with_sql_columns(df, _origin="spark_partition_id()")
        .repartitionByRange(*sort_columns, "_origin")
        .drop("_origin")
    )
    sorted_df = with_sql_columns(
        partitioned_df.sortWithinPartitions(*sort_columns),
        _at="monotonically_increasing_id()",
    )
    materialised_df = materialise(sorted_df, "numbered")
    indexed_df = with_sql_columns(
        materialised_df,
        _range=f"int(shiftright(_at, {_ROW_OFFSET_BITS}))",
        _at=f"_at % {2**_ROW_OFFSET_BITS}",
    )
    sizes = dict(aggregate(indexed_df, ["_range"], size="count(*)").collect())
    partition_starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return with_sql_columns(
        indexed_df, **{output_column: f"{array_of(partition_starts)}[_range] + _at"}
    ).drop("_range", "_at")


def assign_identity(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Fill null ids with consecutive values above the high-water mark, in ``order``, and flag them ``assigned``."""
    id_expr = quoted(column)
    high_water_mark = get_high_water_mark([(df, [column])]) or 0
    numbered_df = number_rows(df.filter(f"{id_expr} IS NULL"), order, "_number")
    new_id_expr = f"CAST(_number + {high_water_mark} AS {df.schema[column].dataType.simpleString()})"
    assigned_df = with_sql_columns(
        numbered_df, **{column: new_id_expr}, assigned="true"
    ).drop("_number")
    return with_sql_columns(
        df.filter(f"{id_expr} IS NOT NULL"), assigned="false"
    ).unionByName(assigned_df)


def build_id_mapping(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Build an ``old_id, new_id`` mapping that assigns ``offset + k`` to the k-th smallest value of a unique column."""
    numbered_df = number_rows(
        df.selectExpr(f"{quoted(column)} AS old_id"), ["old_id"], "new_id"
    )
    return with_sql_columns(numbered_df, new_id=f"new_id + {offset}")
