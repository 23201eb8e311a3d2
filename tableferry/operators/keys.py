"""Detect primary and unique key violations, and deduplicate tables by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType

from tableferry.frames import aggregate, with_sql_columns, lookup_join, materialise
from tableferry.functions.sql import aliased, all_not_null, name_list, quoted
from tableferry.specs import KeySpec


def count_violations(df: DataFrame, key: KeySpec) -> DataFrame:
    """Return a single-row count of ``violations``: rows with a duplicate key or a null in a primary key column."""
    keys_df = df.selectExpr(
        *(
            aliased(_indexed_value(df, key, name), f"part_{index}")
            for index, name in enumerate(key.columns)
        )
    )
    key_not_null = all_not_null(keys_df.columns)
    key_counts = aggregate(
        keys_df if key.primary else keys_df.filter(key_not_null),
        keys_df.columns,
        row_count="count(*)",
    )
    return key_counts.selectExpr(
        f"coalesce(sum(row_count) FILTER (WHERE row_count > 1 OR NOT {key_not_null}), 0) violations"
    )


def primary_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate or null-containing key with its ``problem``, ``row_count`` and distinct ``versions`` count.

    Violations are detected from the key columns first, so only the affected rows need a full-row comparison.
    """
    versions = aggregate(
        lookup_join(df, _find_violating_keys(df, key_columns), key_columns, "semi"),
        df.columns,
        _copies="count(*)",
    )
    return aggregate(
        versions, key_columns, row_count="sum(_copies)", versions="count(*)"
    ).selectExpr(
        *map(quoted, key_columns),
        f"if({all_not_null(key_columns)}, 'duplicate', 'null_key') AS problem",
        "row_count",
        "versions",
    )


def find_prefix_violations(
    df: DataFrame, column: str, prefix_length: int, row_id: str
) -> DataFrame:
    """Return each ``prefix`` that violates a unique prefix index on a column.

    The result includes ``row_count``, ``distinct_values`` and ``first_id``. ``prefix_only`` is true when
    the rows would satisfy a unique key on the full column.
    """
    column_expr = quoted(column)
    value_counts = aggregate(
        df.filter(f"{column_expr} IS NOT NULL"),
        [column],
        _rows="count(*)",
        _first=f"min({quoted(row_id)})",
    )
    prefix_counts = aggregate(
        with_sql_columns(
            value_counts, prefix=f"substring({column_expr}, 1, {prefix_length})"
        ),
        ["prefix"],
        row_count="sum(_rows)",
        distinct_values="count(*)",
        first_id="min(_first)",
        prefix_only="max(_rows) = 1",
    )
    return prefix_counts.filter("row_count > 1")


def greatest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    /,
    **aggregations: str,
) -> DataFrame:
    """Return the greatest row per key by ``order`` (nulls sort lowest), plus per-key aggregations.

    Partial aggregation keeps one row per key in each task before the shuffle. An aggregation replaces any
    column of the same name.
    """
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *order, *aggregations)
    ]
    aggregated_df = aggregate(
        df,
        key_columns,
        _best=f"max(struct({name_list([*order, *other_columns])}))",
        **aggregations,
    )
    select_exprs = (
        quoted(name) if name in key_columns else f"_best.{quoted(name)}"
        for name in df.columns
        if name not in aggregations
    )
    return aggregated_df.selectExpr(*select_exprs, *map(quoted, aggregations))


class DeduplicationResult(NamedTuple):
    """``kept`` has one row per key with a ``dropped_rows`` count. ``set_aside`` has rejected rows with a ``reason``."""

    kept: DataFrame
    set_aside: DataFrame


def deduplicate(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DeduplicationResult:
    """Keep the greatest row per key by ``order``, breaking ties on the remaining columns.

    Only rows with duplicate keys are ranked. When there are few such keys, the other rows avoid a shuffle.
    """
    order = [
        *order,
        *(name for name in df.columns if name not in (*key_columns, *order)),
    ]
    violating_keys = _find_violating_keys(df, key_columns)
    unique_df = lookup_join(df, violating_keys, key_columns, "anti").selectExpr(
        "*", "0L AS dropped_rows"
    )
    duplicates_df = lookup_join(
        df.filter(all_not_null(key_columns)), violating_keys, key_columns, "semi"
    )
    return DeduplicationResult(
        kept=unique_df.unionByName(
            greatest_per_key(
                duplicates_df, key_columns, order, dropped_rows="count(*) - 1"
            )
        ),
        set_aside=with_sql_columns(
            _find_duplicates_to_drop(duplicates_df, key_columns, order),
            reason="'duplicate'",
        ).unionByName(
            with_sql_columns(
                df.filter(f"NOT {all_not_null(key_columns)}"), reason="'null_key'"
            )
        ),
    )


def _find_violating_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    key_counts = aggregate(df, key_columns, _rows="count(*)")
    return materialise(
        key_counts.filter(f"_rows > 1 OR NOT {all_not_null(key_columns)}").drop(
            "_rows"
        ),
        "offending-keys",
    )


def _find_duplicates_to_drop(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all but the top-ranked row per key.

    To limit skew, rows are ranked within each input partition first, and only the top rows are ranked globally.
    """
    order_by = ", ".join(f"{quoted(name)} DESC" for name in order)
    is_top_ranked = f"row_number() OVER (PARTITION BY {name_list(key_columns)}, _heat ORDER BY {order_by}) = 1"
    locally_ranked_df = with_sql_columns(
        with_sql_columns(df, _heat="spark_partition_id()"), _won=is_top_ranked
    )
    globally_ranked_df = with_sql_columns(
        with_sql_columns(locally_ranked_df, _heat="if(_won, -1, _heat)"),
        _won=f"_won AND {is_top_ranked}",
    )
    return globally_ranked_df.filter("NOT _won").drop("_heat", "_won")


def _indexed_value(df: DataFrame, key: KeySpec, column: str) -> str:
    prefix_length = key.prefix_lengths.get(column)
    if prefix_length is not None and isinstance(
        df.schema[column].dataType, (StringType, BinaryType)
    ):
        return f"substring({quoted(column)}, 1, {prefix_length})"
    return quoted(column)
