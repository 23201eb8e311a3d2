"""Map source indexes to target indexes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableferry.catalog.model import TABLE_KEY
from tableferry.catalog.naming import with_target_names, with_target_schema
from tableferry.frames import aggregate, with_sql_columns
from tableferry.functions.sql import literal, map_lookup
from tableferry.functions.text import is_keyword
from tableferry.typemap import DEFAULT_INDEX_MAP, FALLBACK_INDEX_METHOD

IS_PRIMARY = is_keyword("key_name", "PRIMARY")


def index_specs(
    configs: DataFrame,
    indexes: DataFrame,
    index_map: Mapping[str, str] = DEFAULT_INDEX_MAP,
) -> DataFrame:
    """Return one row per index, with its ordered target columns, index method and generated name.

    ``parts`` holds the details of each column or expression, and ``key_no`` is the index's position in its table.
    Grouping and numbering share one shuffle by table; the source limits each table to 64 indexes of 16 parts.
    """
    mapped_df = with_target_schema(with_target_names(indexes, configs), configs)
    part_expr = "struct(seq_in_index, target_column, key_expression, prefix_length, non_unique, index_type)"
    keys_df = aggregate(
        mapped_df.repartition(*TABLE_KEY),
        [*TABLE_KEY, "key_name", "target_schema", "target_table"],
        parts=f"sort_array(collect_list({part_expr}))",
        first_listing="min(listing_no)",
        has_prefix="count(prefix_length) > 0",
    )
    numbered_df = with_sql_columns(
        keys_df,
        key_no="row_number() OVER (PARTITION BY db_name, table_name ORDER BY first_listing, key_name) - 1",
    )
    name_expr = "concat(target_schema, '_', target_table, '_', coalesce(parts[0].target_column, 'expr'), key_no, '_idx')"
    return numbered_df.selectExpr(
        *TABLE_KEY,
        "key_name",
        "transform(parts, part -> coalesce(part.target_column, part.key_expression)) AS key_columns",
        f"{IS_PRIMARY} AS is_primary",
        "parts[0].non_unique = 0 AS is_unique",
        "has_prefix",
        f"coalesce({map_lookup('parts[0].index_type', index_map)}, {literal(FALLBACK_INDEX_METHOD)}) AS index_method",
        f"if({IS_PRIMARY}, NULL, {name_expr}) AS index_name",
        "parts",
        "key_no",
        "target_schema",
        "target_table",
    )
