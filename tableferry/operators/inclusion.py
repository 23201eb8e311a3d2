"""Infer undeclared foreign keys from inclusion dependencies in the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tableferry.frames import aggregate, with_sql_columns, union_all
from tableferry.functions.sql import array_of, is_in, quoted
from tableferry.operators.conform import columns_of_type


def suggest_foreign_keys(
    tables: Mapping[str, DataFrame],
    parent_keys: Mapping[str, str],
    min_percent: int = 95,
) -> DataFrame:
    """Match each integer column to the other tables whose key contains at least ``min_percent`` of its distinct values.

    ``parent_keys`` maps each candidate parent table to its key column. No joins are needed: each table is
    scanned once, and a window collects the parents that contain each distinct value. After that is aggregated,
    the data size depends only on the number of columns.
    """
    columns = [
        (table, name)
        for table, df in tables.items()
        for name in columns_of_type(df, IntegralType)
    ]
    parent_indices = [
        index
        for index, (table, name) in enumerate(columns)
        if parent_keys.get(table) == name
    ]
    value_counts = aggregate(
        _unpivot_columns(tables, columns), ["child", "value"], row_count="count(*)"
    )
    with_parents = with_sql_columns(
        value_counts,
        holders=f"collect_list(if({is_in('child', parent_indices)}, child, NULL)) OVER (PARTITION BY value)",
    )
    parent_set_counts = aggregate(
        with_sql_columns(with_parents, holders="sort_array(holders)"),
        ["child", "holders"],
        found="count(*)",
        row_count="sum(row_count)",
    )
    # Also pair each column with itself to get its total value and row counts.
    pair_counts = aggregate(
        with_sql_columns(
            parent_set_counts, parent="explode(array_union(holders, array(child)))"
        ),
        ["child", "parent"],
        matched_values="sum(found)",
        matched_rows="sum(row_count)",
    )
    table_names, column_names = (array_of(names) for names in zip(*columns))
    candidates = pair_counts.selectExpr(
        f"{table_names}[child] AS child_table",
        f"{column_names}[child] AS child_column",
        f"{table_names}[parent] AS parent_table",
        "max(matched_values) OVER (PARTITION BY child) AS child_values",
        "max(matched_values) OVER (PARTITION BY parent) AS parent_values",
        "matched_values",
        "max(matched_rows) OVER (PARTITION BY child) - matched_rows AS orphan_rows",
    )
    return candidates.filter(
        f"child_table <> parent_table AND matched_values * 100 >= child_values * {min_percent}"
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with the column's index in ``columns`` as ``child``."""
    stack_args: dict[str, list[str]] = {}
    for index, (table, name) in enumerate(columns):
        stack_args.setdefault(table, []).append(f"{index}, bigint({quoted(name)})")
    unpivoted_dfs = (
        tables[table].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (child, value)"
        )
        for table, args in stack_args.items()
    )
    return union_all(unpivoted_dfs).filter("value IS NOT NULL")
