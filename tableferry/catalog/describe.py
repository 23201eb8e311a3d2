"""Convert one database's catalog rows into the specs used to build its row-level jobs.

This module collects schema metadata to the driver, where it is needed to build query plans. Every input DataFrame
must be filtered to a single database. Only that database's schema is collected, never its table data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from tableferry.catalog.foreign_keys import foreign_key_specs
from tableferry.catalog.indexes import index_specs
from tableferry.catalog.model import VIEW, Catalog
from tableferry.catalog.naming import select_relations, with_target_column
from tableferry.concurrency import run_concurrently
from tableferry.functions.sql import is_in
from tableferry.specs import (
    ColumnSpec,
    DatabaseSpec,
    ForeignKey,
    IndexSpec,
    KeySpec,
    TableSpec,
)
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeMap


def describe_database(
    catalog: Catalog,
    db_name: str,
    only: Sequence[str] | None = None,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    index_map: Mapping[str, str] = DEFAULT_INDEX_MAP,
) -> DatabaseSpec:
    """Build a spec of the objects selected by a database's config. ``only`` further filters and orders the tables."""
    configs, tables, columns, indexes, key_usage, ref_rules = catalog.of_database(
        db_name
    )
    if only is not None:
        table_filter = is_in("table_name", only)
        tables, indexes, key_usage = (
            tables.filter(f"{table_filter} OR {VIEW}"),
            indexes.filter(table_filter),
            key_usage.filter(table_filter),
        )
    foreign_keys, index_rows, relation_rows, specs_by_table = run_concurrently(
        configs.sparkSession,
        lambda: describe_foreign_keys(configs, columns, key_usage, ref_rules),
        lambda: _group_rows_by(
            index_specs(configs, indexes, index_map).collect(), "table_name"
        ),
        lambda: select_relations(configs, tables).collect(),
        lambda: describe_tables(
            with_target_column(columns, configs), indexes, only, type_map
        ),
    )
    selected_specs = {
        row.table_name: replace(
            specs_by_table.get(row.table_name, TableSpec(row.table_name)),
            indexes=_build_index_specs(index_rows[row.table_name]),
            comment=row.table_comment,
            renamed_to=row.target_table,
        )
        for row in relation_rows
        if row.table_type != "VIEW"
    }
    table_specs = tuple(
        selected_specs[name]
        for name in (sorted(selected_specs) if only is None else only)
        if name in selected_specs
    )
    target_names = {table.target_name for table in table_specs}
    return DatabaseSpec(
        name=db_name,
        target_schema=relation_rows[0].target_schema if relation_rows else db_name,
        tables=table_specs,
        foreign_keys=tuple(key for key in foreign_keys if key.child in target_names),
        views={
            row.table_name: row.create_view
            for row in relation_rows
            if row.table_type == "VIEW"
        },
        data_only=any(row.data_only for row in relation_rows),
    )


def describe_tables(
    columns: DataFrame,
    indexes: DataFrame | None = None,
    only: Sequence[str] | None = None,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> dict[str, TableSpec]:
    """Build specs for all tables, or those in ``only``, with their columns and, if ``indexes`` is given, their keys.

    Columns are renamed if ``columns`` has a ``target_column``.
    """
    table_filter = "true" if only is None else is_in("table_name", only)
    column_rows, index_rows = run_concurrently(
        columns.sparkSession,
        lambda: _group_rows_by(columns.filter(table_filter).collect(), "table_name"),
        lambda: _group_rows_by(
            [] if indexes is None else indexes.filter(table_filter).collect(),
            "table_name",
        ),
    )
    table_names = list(column_rows) if only is None else only
    return {
        name: TableSpec(
            name,
            _build_column_specs(column_rows[name], type_map),
            _build_key_specs(index_rows[name]),
        )
        for name in table_names
    }


def describe_foreign_keys(
    configs: DataFrame, columns: DataFrame, key_usage: DataFrame, ref_rules: DataFrame
) -> list[ForeignKey]:
    """Return a database's foreign keys from the catalog and the config, using target names."""
    foreign_keys = (
        ForeignKey(
            name=row.constraint_name,
            child=row.target_table,
            child_columns=tuple(row.key_columns),
            parent=row.referenced_table,
            parent_columns=tuple(row.referenced_columns),
            update_rule=row.update_rule,
            delete_rule=row.delete_rule,
            origin=row.origin,
            declared_on=row.declared_on,
        )
        for row in foreign_key_specs(configs, columns, key_usage, ref_rules).collect()
    )
    return sorted(foreign_keys, key=lambda key: (key.origin, key.declared_on, key.name))


def _build_column_specs(rows: list[Row], type_map: TypeMap) -> tuple[ColumnSpec, ...]:
    return tuple(
        ColumnSpec(
            name=row.column_name,
            declared=row.column_type,
            nullable=row.is_nullable.upper() != "NO",
            default=row.column_default,
            auto_increment=row.extra == "auto_increment",
            comment=row.column_comment,
            renamed_to=row.asDict().get("target_column"),
            type_map=type_map,
        )
        for row in sorted(rows, key=lambda row: (row.ordinal_position, row.column_name))
    )


def _build_key_specs(rows: list[Row]) -> tuple[KeySpec, ...]:
    """Build primary and unique key specs. Expression-based keys can't be validated and are skipped."""
    key_specs = []
    for name, parts in sorted(
        _group_rows_by(
            sorted(rows, key=lambda row: row.seq_in_index), "key_name"
        ).items()
    ):
        is_primary = name.upper() == "PRIMARY"
        columns = tuple(part.column_name for part in parts)
        if (
            is_primary or all(part.non_unique == 0 for part in parts)
        ) and None not in columns:
            prefix_lengths = {
                part.column_name: part.prefix_length
                for part in parts
                if part.prefix_length is not None
            }
            key_specs.append(KeySpec(name, columns, is_primary, prefix_lengths))
    return tuple(key_specs)


def _build_index_specs(rows: list[Row]) -> tuple[IndexSpec, ...]:
    return tuple(
        IndexSpec(
            name=row.key_name,
            target_name=row.index_name,
            method=row.index_method,
            columns=tuple(part.target_column for part in row.parts),
            prefix_lengths=tuple(part.prefix_length for part in row.parts),
            primary=row.is_primary,
        )
        for row in sorted(rows, key=lambda row: row.key_no)
    )


def _group_rows_by(rows: Iterable[Row], column: str) -> dict[str, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups
