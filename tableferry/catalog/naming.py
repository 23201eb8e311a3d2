"""Select the relations to migrate and resolve their target names.

The lists in a database's config are exploded and joined by name. They are never copied onto each
catalog row, so cost scales with the sum of the table count and list lengths rather than their product.
Names must match exactly, and renames are applied once, never transitively.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tableferry.catalog.model import BASE_TABLE, COLUMN_KEY, TABLE_KEY, VIEW
from tableferry.frames import with_sql_columns, create_local_df, lookup_join


def select_relations(configs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the tables and views selected by :func:`filter_selected_relations`. Views are not renamed."""
    selected_df = filter_selected_relations(
        tables.filter(f"{BASE_TABLE} OR {VIEW}"), configs
    )
    return with_sql_columns(
        selected_df, target_table=f"if({VIEW}, table_name, target_table)"
    )


def select_base_tables(configs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the base tables selected by :func:`filter_selected_relations`."""
    return filter_selected_relations(tables.filter(BASE_TABLE), configs)


def filter_selected_relations(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Filter catalog rows by the include and exclude lists. Exclusion takes precedence.

    Adds ``target_schema``, ``data_only`` and ``target_table``.
    """
    settings_df = configs.selectExpr(
        "db_name",
        "coalesce(target_schema, db_name) AS target_schema",
        "coalesce(migrate_only_data, false) AS data_only",
        "coalesce(size(include_tables) > 0, false) AS has_include_list",
    )
    # The lookup holds the tables to migrate if the database has an include list, and the tables to skip otherwise.
    excluded_expr = "coalesce(exclude_tables, array())"
    table_list_expr = f"if(size(include_tables) > 0, array_except(include_tables, {excluded_expr}), array_distinct({excluded_expr}))"
    lookup_df = configs.selectExpr(
        "db_name", f"explode({table_list_expr})", "true AS listed"
    )
    joined_df = lookup_join(
        lookup_join(df, settings_df, ["db_name"], "inner"), lookup_df, TABLE_KEY
    )
    selected_df = joined_df.filter("has_include_list = (listed IS NOT NULL)").drop(
        "has_include_list", "listed"
    )
    return with_target_table(selected_df, configs)


def with_target_schema(
    df: DataFrame, configs: DataFrame, db_col: str = "db_name"
) -> DataFrame:
    """Add ``target_schema`` from the config, defaulting to the database name."""
    return _apply_renames(
        df, configs.select("db_name", "target_schema"), [db_col], "target_schema"
    )


def with_target_table(
    df: DataFrame,
    configs: DataFrame,
    join_keys: Sequence[str] = TABLE_KEY,
    output_col: str = "target_table",
) -> DataFrame:
    """Add the target table name, looked up by the (database, table) columns in ``join_keys``."""
    entries_expr = "transform(renames, (entry, place) -> struct(struct(entry.old_name) key, place, entry.new_name name))"
    return _apply_renames(
        df, _explode_first_per_key(configs, entries_expr), join_keys, output_col
    )


def with_target_column(
    df: DataFrame,
    configs: DataFrame,
    join_keys: Sequence[str] = COLUMN_KEY,
    output_col: str = "target_column",
) -> DataFrame:
    """Add the target column name, looked up by the (database, source table, column) columns in ``join_keys``."""
    return _apply_renames(df, _column_renames(configs), join_keys, output_col)


def tables_with_renamed_columns(configs: DataFrame) -> DataFrame:
    """Return the ``db_name, table_name`` of each table with at least one renamed column."""
    return (
        _column_renames(configs)
        .filter("old_name <> name")
        .select(*TABLE_KEY)
        .distinct()
    )


def with_target_names(columns: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``target_table`` and ``target_column`` to rows that identify a source column."""
    return with_target_column(with_target_table(columns, configs), configs)


def with_reverse_mapped_table(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``traced_table`` by mapping ``target_table`` back to its source name, which reveals rename collisions."""
    entries_expr = "transform(renames, (entry, place) -> struct(struct(entry.new_name) key, place, entry.old_name name))"
    return _apply_renames(
        df,
        _explode_first_per_key(configs, entries_expr),
        ["db_name", "target_table"],
        "traced_table",
    )


def rename_frames(
    tables: Mapping[str, DataFrame], configs: DataFrame, db_name: str
) -> dict[str, DataFrame]:
    """Return a database's DataFrames keyed by target table name, with their columns renamed."""
    column_keys = [
        (db_name, table, column)
        for table, df in tables.items()
        for column in df.columns
    ]
    columns_df = create_local_df(
        configs.sparkSession,
        column_keys,
        "db_name string, table_name string, column_name string",
    )
    name_mapping = {
        (row.table_name, row.column_name): row
        for row in with_target_names(columns_df, configs).collect()
    }
    renamed_dfs = {}
    for table, df in tables.items():
        targets = [name_mapping[table, column] for column in df.columns]
        renamed_dfs[targets[0].target_table] = df.toDF(
            *(target.target_column for target in targets)
        )
    return renamed_dfs


def _apply_renames(
    df: DataFrame, renames_df: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Look up the last column of ``renames_df``, falling back to the last join key's value if unmatched or null."""
    joined_df = lookup_join(
        df, renames_df.withColumnRenamed(renames_df.columns[-1], output_col), join_keys
    )
    return with_sql_columns(
        joined_df,
        **{
            output_col: f"nvl2({join_keys[-1]}, coalesce({output_col}, {join_keys[-1]}), NULL)"
        },
    )


def _column_renames(configs: DataFrame) -> DataFrame:
    entries_expr = """flatten(transform(renames, (entry, entry_no) ->
        transform(coalesce(entry.column_renames, array()), (pair, pair_no) -> struct(
            struct(entry.old_name AS table_name, pair.old_name) AS key,
            struct(entry_no, pair_no) AS place,
            if(entry.old_name IS NULL, NULL, pair.new_name) AS name))))"""
    return _explode_first_per_key(configs, entries_expr)


def _explode_first_per_key(configs: DataFrame, entries_expr: str) -> DataFrame:
    """Explode an array of ``key, place, name``, keeping each key's first name. Sorting the array avoids a shuffle."""
    entries_df = configs.filter("enable_extra_config").selectExpr(
        "db_name",
        f"sort_array(filter({entries_expr}, entry -> entry.name IS NOT NULL)) AS entries",
    )
    dedup_expr = "filter(entries, (entry, place) -> NOT entry.key <=> get(entries, place - 1).key)"
    return entries_df.selectExpr("db_name", f"inline({dedup_expr})").select(
        "db_name", "key.*", "name"
    )
