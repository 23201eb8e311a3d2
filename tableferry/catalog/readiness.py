"""Detect migration blockers from catalog metadata alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.catalog.columns import identity_specs, with_target_type
from tableferry.catalog.indexes import IS_PRIMARY, index_specs
from tableferry.catalog.model import BASE_TABLE, TABLE_KEY, VIEW
from tableferry.catalog.naming import (
    select_relations,
    filter_selected_relations,
    with_target_column,
)
from tableferry.frames import aggregate, with_sql_columns, union_all
from tableferry.functions.numbers import to_megabytes
from tableferry.functions.text import truncate_to_bytes
from tableferry.typemap import DEFAULT_TYPE_MAP, TypeMap

MAX_IDENTIFIER_BYTES = 63


def fleet_readiness(
    configs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    indexes: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> DataFrame:
    """Return one row per database with total and selected relation counts, selected data size and issue counts."""
    selected_df = select_relations(configs, tables).selectExpr(
        *TABLE_KEY, "true AS selected"
    )
    unmapped_counts_df = aggregate(
        with_target_type(columns, type_map),
        TABLE_KEY,
        unmapped="count_if(target_type IS NULL)",
    )
    primary_keys_df = aggregate(
        indexes.filter(IS_PRIMARY), TABLE_KEY, key_parts="count(*)"
    )
    table_stats_df = (
        tables.join(selected_df, TABLE_KEY, "left")
        .join(unmapped_counts_df, TABLE_KEY, "left")
        .join(primary_keys_df, TABLE_KEY, "left")
    )
    is_selected_table = f"selected AND {BASE_TABLE}"
    totals_df = aggregate(
        table_stats_df,
        ["db_name"],
        table_count=f"count_if({BASE_TABLE})",
        view_count=f"count_if({VIEW})",
        selected_tables=f"count_if({is_selected_table})",
        selected_views=f"count_if(selected AND {VIEW})",
        size_mb=to_megabytes(
            f"coalesce(sum(CAST(data_length AS decimal(20,0))) FILTER (WHERE {is_selected_table}), 0)"
        ),
        keyless_tables=f"count_if({is_selected_table} AND key_parts IS NULL)",
        unreadable_tables=f"count_if({is_selected_table} AND unmapped IS NULL)",
        unmapped_columns=f"coalesce(sum(unmapped) FILTER (WHERE {is_selected_table}), 0)",
    )
    return with_sql_columns(
        totals_df,
        ready="selected_tables > 0 AND unreadable_tables = 0 AND unmapped_columns = 0",
    )


def identifier_collisions(
    configs: DataFrame, tables: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Find table, view, index and sequence names that collide after truncation to the target's identifier limit."""
    relations_df = select_relations(configs, tables)
    generated_names_df = union_all(
        [
            index_specs(configs, indexes).selectExpr(
                *TABLE_KEY, "'index' AS sort", "index_name AS name"
            ),
            identity_specs(configs, columns).selectExpr(
                *TABLE_KEY, "'sequence' AS sort", "sequence_name AS name"
            ),
        ]
    )
    identifiers_df = relations_df.selectExpr(
        *TABLE_KEY, "'relation' AS sort", "target_table AS name"
    ).unionByName(
        generated_names_df.filter("name IS NOT NULL").join(
            relations_df.filter(BASE_TABLE), TABLE_KEY, "semi"
        )
    )
    counts_df = aggregate(
        with_sql_columns(
            identifiers_df, cut_name=truncate_to_bytes("name", MAX_IDENTIFIER_BYTES)
        ),
        ["db_name", "cut_name"],
        relation_count="count_if(sort = 'relation')",
        index_count="count_if(sort = 'index')",
        sequence_count="count_if(sort = 'sequence')",
    )
    return counts_df.filter("relation_count + index_count + sequence_count > 1")


def column_collisions(configs: DataFrame, columns: DataFrame) -> DataFrame:
    """Find ``source_columns`` whose truncated target names collide in a selected table, preventing its creation."""
    mapped_df = with_target_column(filter_selected_relations(columns, configs), configs)
    truncated_df = with_sql_columns(
        mapped_df, cut_name=truncate_to_bytes("target_column", MAX_IDENTIFIER_BYTES)
    )
    grouped_df = aggregate(
        truncated_df,
        [*TABLE_KEY, "cut_name"],
        source_columns="sort_array(collect_list(column_name))",
    )
    return grouped_df.filter("size(source_columns) > 1")
