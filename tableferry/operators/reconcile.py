"""Reconcile tables as multisets of rows using order-independent checksums. Columns are matched by position.

Each row is hashed to four signed 24-bit integers, and the checksum is derived from their sums. Unlike XOR, sums
detect duplicated rows. They are partially aggregated before any shuffle, and 64-bit totals support a trillion rows
without overflow. The probability of a checksum collision is about one in 2**96.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from tableferry.frames import aggregate, with_sql_columns, lookup_join, materialise
from tableferry.functions.sql import (
    aliased,
    all_matching_labels,
    all_of,
    name_list,
    quoted,
)

HASH_COLUMNS = ("_hash_0", "_hash_1")

_HASH_SLICE_EXPRS = [
    f"shiftright(shiftleft({name}, {shift}), 40)"
    for name in HASH_COLUMNS
    for shift in (0, 40)
]


def with_row_hashes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``HASH_COLUMNS``.

    Null flags are hashed too: Spark skips nulls when hashing, so values could otherwise shift columns undetected.
    """
    hash_inputs = []
    for name in df.columns if columns is None else columns:
        column_expr = quoted(name)
        data_type = df.schema[name].dataType
        hashable_expr = (
            column_expr
            if isinstance(data_type, AtomicType)
            else f"to_json({column_expr})"
        )
        hash_inputs.append(f"{column_expr} IS NULL, {hashable_expr}")
    return with_sql_columns(
        df,
        **{
            name: f"xxhash64({seed}, {', '.join(hash_inputs)})"
            for seed, name in enumerate(HASH_COLUMNS)
        },
    )


def checksum_expr(condition: str = "true") -> str:
    """Build a non-null checksum aggregate over the :func:`with_row_hashes` rows that match ``condition``."""
    sum_exprs = ", ".join(
        f"string(coalesce(sum(if({condition}, {expr}, 0)), 0))"
        for expr in ["1", *_HASH_SLICE_EXPRS]
    )
    return f"md5(concat_ws(' ', {sum_exprs}))"


def table_checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and checksum of a whole table."""
    return tuple(with_row_hashes(df).selectExpr("count(*)", checksum_expr()).first())


def compare_groups(
    source: DataFrame, target: DataFrame, /, **group_exprs: str
) -> DataFrame:
    """Compare source and target, grouped by named SQL expressions over the target's columns.

    Returns ``source_rows``, ``target_rows``, ``source_checksum``, ``target_checksum`` and ``matches`` per group.
    """
    combined_df = (
        source.toDF(*target.columns)
        .selectExpr("*", "true AS _is_source")
        .union(target.selectExpr("*", "false"))
    )
    return aggregate(
        with_sql_columns(with_row_hashes(combined_df, target.columns), **group_exprs),
        list(group_exprs),
        source_rows="count_if(_is_source)",
        target_rows="count_if(NOT _is_source)",
        source_checksum=checksum_expr("_is_source"),
        target_checksum=checksum_expr("NOT _is_source"),
        matches=all_of(
            f"coalesce(sum(if(_is_source, {expr}, -{expr})), 0) = 0"
            for expr in ["1", *_HASH_SLICE_EXPRS]
        ),
    )


def compare_ranges(
    source: DataFrame, target: DataFrame, key_column: str, width: int
) -> DataFrame:
    """Run :func:`compare_groups` by ``range_start``, the integer key rounded down to a multiple of ``width``."""
    return compare_groups(
        source,
        target,
        range_start=f"{quoted(key_column)} - pmod({quoted(key_column)}, {width})",
    )


def find_differing_keys(
    source: DataFrame, target: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the keys where source and target differ, with a ``verdict`` of missing, extra, changed or repeated."""
    mismatches = compare_groups(
        source, target, **{name: quoted(name) for name in key_columns}
    ).filter("NOT matches")
    verdict_expr = """CASE
        WHEN target_rows = 0 THEN 'missing'
        WHEN source_rows = 0 THEN 'extra'
        WHEN source_rows = 1 AND target_rows = 1 THEN 'changed'
        ELSE 'repeated'
    END"""
    return mismatches.selectExpr(
        *map(quoted, key_columns),
        aliased(verdict_expr, "verdict"),
        "source_rows",
        "target_rows",
    )


def explain_differences(
    source: DataFrame, target: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add ``changed_columns`` to the result of :func:`find_differing_keys`. Only changed rows are joined in full."""
    mismatches = materialise(
        find_differing_keys(source, target, key_columns), "differences"
    )
    changed_df = mismatches.filter("verdict = 'changed'")
    changed_keys = changed_df.selectExpr(*map(quoted, key_columns))
    for alias, df in (("_source", source.toDF(*target.columns)), ("_target", target)):
        row_structs = lookup_join(df, changed_keys, key_columns, "semi").selectExpr(
            *map(quoted, key_columns), f"struct({name_list(target.columns)}) AS {alias}"
        )
        changed_df = lookup_join(changed_df, row_structs, key_columns)
    diff_conditions = {
        name: f"NOT _source.{quoted(name)} <=> _target.{quoted(name)}"
        for name in target.columns
    }
    column_diffs = with_sql_columns(
        changed_df, changed_columns=all_matching_labels(diff_conditions)
    ).drop("_source", "_target")
    return column_diffs.unionByName(
        with_sql_columns(
            mismatches.filter("verdict <> 'changed'"),
            changed_columns=all_matching_labels({}),
        )
    )
