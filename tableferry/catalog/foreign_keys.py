"""Resolve foreign keys defined in source catalogs and job configs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.catalog.columns import with_value_class
from tableferry.catalog.model import BASE_TABLE, COLUMN_KEY, TABLE_KEY
from tableferry.catalog.naming import (
    select_base_tables,
    with_target_column,
    with_target_names,
    with_target_table,
)
from tableferry.frames import (
    aggregate,
    with_sql_columns,
    lookup_join,
    with_shuffle_hint,
)
from tableferry.functions.sql import first_matching_label
from tableferry.functions.text import upper_keyword

_CONSTRAINT_KEY = [*TABLE_KEY, "constraint_name"]


def foreign_key_specs(
    configs: DataFrame, columns: DataFrame, key_usage: DataFrame, ref_rules: DataFrame
) -> DataFrame:
    """Return one row per same-database foreign key from the catalog or the config, using target names."""
    key_columns_df = _catalog_key_columns(
        configs, columns, key_usage, ref_rules
    ).unionByName(_configured_key_columns(configs))
    keys_df = aggregate(
        key_columns_df,
        ["db_name", "origin", "declared_on", "constraint_name", "target_table"],
        parts="""sort_array(collect_list(
            struct(place, key_column, referenced_table, referenced_column, update_rule, delete_rule)))""",
    )
    return keys_df.selectExpr(
        "* EXCEPT (parts)",
        "parts.key_column AS key_columns",
        "parts[0].referenced_table AS referenced_table",
        "parts.referenced_column AS referenced_columns",
        f"{upper_keyword('parts[0].update_rule')} AS update_rule",
        f"{upper_keyword('parts[0].delete_rule')} AS delete_rule",
    )


def _catalog_key_columns(
    configs: DataFrame, columns: DataFrame, key_usage: DataFrame, ref_rules: DataFrame
) -> DataFrame:
    parent_join_keys = ["db_name", "referenced_table_name"]
    rules_df = with_shuffle_hint(
        ref_rules.select("db_name", "constraint_name", "update_rule", "delete_rule")
    )
    key_columns_df = key_usage.filter("referenced_db_name = db_name").join(
        with_shuffle_hint(columns), COLUMN_KEY, "semi"
    )
    key_columns_df = with_target_names(
        lookup_join(key_columns_df, rules_df, ["db_name", "constraint_name"]), configs
    )
    key_columns_df = with_target_table(
        key_columns_df, configs, parent_join_keys, "referenced_table"
    )
    key_columns_df = with_target_column(
        key_columns_df,
        configs,
        [*parent_join_keys, "referenced_column_name"],
        "referenced_column",
    )
    return key_columns_df.selectExpr(
        "db_name",
        "'catalog' AS origin",
        "table_name AS declared_on",
        "constraint_name",
        "target_table",
        "ordinal_position AS place",
        "target_column AS key_column",
        "referenced_table",
        "referenced_column",
        "update_rule",
        "delete_rule",
    )


def _configured_key_columns(configs: DataFrame) -> DataFrame:
    entries_df = configs.filter("enable_extra_config").selectExpr(
        "db_name", "posexplode(extra_keys) AS (place, entry)"
    )
    return entries_df.filter(
        "entry.table_name IS NOT NULL AND entry.constraint_name IS NOT NULL"
    ).selectExpr(
        "db_name",
        "'extra' AS origin",
        "entry.table_name AS declared_on",
        "entry.constraint_name",
        "entry.table_name AS target_table",
        "place",
        "entry.column_name AS key_column",
        "entry.referenced_table_name AS referenced_table",
        "entry.referenced_column_name AS referenced_column",
        "entry.update_rule",
        "entry.delete_rule",
    )


def preflight_foreign_keys(
    configs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    indexes: DataFrame,
    key_usage: DataFrame,
) -> DataFrame:
    """Return the first schema-level reason the target would reject each catalog foreign key, or ``ok``."""
    parent_join_keys = ["db_name", "parent"]
    selected_df = with_shuffle_hint(
        select_base_tables(configs, tables).selectExpr(*TABLE_KEY, "true AS selected")
    )
    existing_df = with_shuffle_hint(
        tables.filter(BASE_TABLE).selectExpr(*TABLE_KEY, "true AS parent_exists")
    )
    keys_df = _compare_key_columns(key_usage, columns)
    keys_df = lookup_join(
        keys_df, selected_df.withColumnRenamed("selected", "child_selected"), TABLE_KEY
    )
    keys_df = lookup_join(
        keys_df,
        selected_df.withColumnRenamed("selected", "parent_selected"),
        parent_join_keys,
    )
    keys_df = lookup_join(keys_df, existing_df, parent_join_keys)
    keys_df = lookup_join(
        keys_df,
        with_shuffle_hint(_unique_column_sets(indexes)),
        [*parent_join_keys, "referenced_set"],
    )
    failure_conditions = {
        "child_not_selected": "child_selected IS NULL",
        "other_database": "NOT parent_db <=> db_name",
        "parent_missing": "parent_exists IS NULL",
        "parent_not_selected": "parent_selected IS NULL",
        "column_missing": "column_missing",
        "no_unique_key": "is_unique IS NULL",
        "type_mismatch": "type_mismatch",
    }
    return keys_df.selectExpr(
        *_CONSTRAINT_KEY,
        f"{first_matching_label(failure_conditions, otherwise='ok')} AS verdict",
    )


def _compare_key_columns(key_usage: DataFrame, columns: DataFrame) -> DataFrame:
    """Compare the child and parent columns of each foreign key, taking the parent table from the key's first row."""
    constraint_window = "OVER (PARTITION BY db_name, table_name, constraint_name ORDER BY ordinal_position)"
    key_columns_df = with_sql_columns(
        key_usage.filter("referenced_table_name IS NOT NULL"),
        parent_db=f"first(referenced_db_name) {constraint_window}",
        parent=f"first(referenced_table_name) {constraint_window}",
    )
    value_classes_df = with_shuffle_hint(
        with_value_class(columns).select(*COLUMN_KEY, "value_class")
    )
    key_columns_df = lookup_join(
        key_columns_df,
        value_classes_df.withColumnRenamed("value_class", "child_class"),
        COLUMN_KEY,
    )
    key_columns_df = lookup_join(
        key_columns_df,
        value_classes_df.withColumnRenamed("value_class", "parent_class"),
        ["db_name", "parent", "referenced_column_name"],
    )
    return aggregate(
        key_columns_df,
        [*_CONSTRAINT_KEY, "parent_db", "parent"],
        column_missing="bool_or(child_class IS NULL OR parent_class IS NULL)",
        type_mismatch="bool_or(child_class <> parent_class)",
        referenced_set="sort_array(collect_set(referenced_column_name))",
    )


def _unique_column_sets(indexes: DataFrame) -> DataFrame:
    keys_df = aggregate(
        indexes.repartition(*TABLE_KEY),
        [*TABLE_KEY, "key_name"],
        column_set="sort_array(collect_set(column_name))",
        is_unique="bool_and(non_unique = 0 AND column_name IS NOT NULL)",
    )
    return keys_df.filter("is_unique").drop("key_name").distinct()
