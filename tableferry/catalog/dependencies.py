"""Derive the migration order of tables and views from their dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.catalog.model import BASE_TABLE, TABLE_KEY, VIEW
from tableferry.frames import aggregate, lookup_join
from tableferry.functions.view_text import (
    extract_identifiers,
    extract_referenced_relations,
)
from tableferry.graphs.components import connected_components
from tableferry.graphs.dependencies import dependency_order


def table_load_order(tables: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Return each base table's ``load_level``, parents first. Tables in a cycle share a level and a ``cycle_name``."""
    base_tables_df = tables.filter(BASE_TABLE).select(*TABLE_KEY)
    order_df = dependency_order(_foreign_key_edges(base_tables_df, key_usage))
    return lookup_join(base_tables_df, order_df, TABLE_KEY).selectExpr(
        *TABLE_KEY,
        "coalesce(level, 0) AS load_level",
        "if(on_cycle, group_name, NULL) AS cycle_name",
    )


def cutover_groups(tables: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Return each base table's foreign key connected component, with the component's table count and size."""
    base_tables_df = tables.filter(BASE_TABLE)
    components_df = connected_components(
        _foreign_key_edges(base_tables_df.select(*TABLE_KEY), key_usage)
    )
    members_df = lookup_join(base_tables_df, components_df, TABLE_KEY).selectExpr(
        *TABLE_KEY,
        "coalesce(component, table_name) AS group_name",
        "coalesce(data_length, 0) AS data_length",
    )
    totals_df = aggregate(
        members_df,
        ["db_name", "group_name"],
        group_tables="count(*)",
        group_bytes="sum(data_length)",
    )
    return lookup_join(
        members_df.drop("data_length"), totals_df, ["db_name", "group_name"]
    )


def view_creation_order(tables: DataFrame) -> DataFrame:
    """Return whether each view is ``creatable`` and, if so, its ``creation_level``.

    A view that has no definition or references a relation missing from its database gets a self-loop. A view
    is then creatable if and only if it neither belongs to a cycle nor transitively depends on one.
    """
    views_df = tables.filter(VIEW)
    references_df = (
        views_df.selectExpr(
            *TABLE_KEY,
            f"explode({extract_referenced_relations('create_view')}) AS written",
        )
        .selectExpr(*TABLE_KEY, f"{extract_identifiers('written')} AS path")
        .selectExpr(
            *TABLE_KEY,
            "if(try_element_at(path, -2) <> db_name, NULL, element_at(path, -1)) AS relation",
        )
    )
    resolved_df = lookup_join(
        references_df, tables.select(*TABLE_KEY, "table_type"), ["db_name", "relation"]
    )
    edges_df = resolved_df.filter(f"({BASE_TABLE}) IS NOT TRUE").selectExpr(
        *TABLE_KEY, f"if({VIEW}, relation, table_name)"
    )
    undefined_df = views_df.filter("create_view IS NULL").selectExpr(
        *TABLE_KEY, "table_name AS relation"
    )
    return lookup_join(
        views_df, dependency_order(edges_df.union(undefined_df)), TABLE_KEY
    ).selectExpr(
        "db_name",
        "table_name AS view_name",
        "reaches_cycle IS NOT TRUE AS creatable",
        "if(reaches_cycle, NULL, coalesce(level, 0)) AS creation_level",
    )


def _foreign_key_edges(base_tables_df: DataFrame, key_usage: DataFrame) -> DataFrame:
    edges_df = key_usage.filter(
        "referenced_db_name = db_name AND referenced_table_name <> table_name"
    )
    edges_df = lookup_join(
        edges_df.select(*TABLE_KEY, "referenced_table_name"),
        base_tables_df,
        TABLE_KEY,
        "semi",
    )
    return lookup_join(
        edges_df, base_tables_df, ["db_name", "referenced_table_name"], "semi"
    )
