"""Build the ordered migration script for all databases and flag statements that would fail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableferry.catalog import statements
from tableferry.catalog.columns import with_value_class
from tableferry.catalog.foreign_keys import foreign_key_specs, preflight_foreign_keys
from tableferry.catalog.model import TABLE_KEY, Catalog
from tableferry.catalog.naming import select_relations
from tableferry.catalog.readiness import MAX_IDENTIFIER_BYTES
from tableferry.catalog.statements import to_script_rows
from tableferry.catalog.view_translation import translate_views
from tableferry.concurrency import run_concurrently
from tableferry.frames import (
    aggregate,
    with_sql_columns,
    lookup_join,
    materialise,
    with_shuffle_hint,
    union_all,
)
from tableferry.functions.sql import first_matching_label
from tableferry.functions.text import truncate_to_bytes
from tableferry.graphs.dependencies import dependency_order
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeMap

_IS_CREATABLE_TABLE = "table_type = 'BASE TABLE' AND blocked_by IS NULL"


def migration_script(
    catalog: Catalog,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
    index_map: Mapping[str, str] = DEFAULT_INDEX_MAP,
) -> DataFrame:
    """Return all migration statements as ``db_name, step, kind, table_name, object_name, statement, blocked_by``.

    When sorted by ``EXECUTION_ORDER``, statements with a null ``blocked_by`` reference only objects created by earlier
    statements; each view dependency level gets its own step. Blocked rows give the reason in ``blocked_by`` and may
    have a null statement. ``table_name`` and ``object_name`` are source names. For a database in data-only mode, the
    script only sets sequence values.
    """
    configs = catalog.configs
    tables = catalog.tables
    source_columns = catalog.columns
    columns = materialise(
        statements.target_columns(configs, tables, source_columns, type_map),
        "target-columns",
    )
    relations = materialise(_plan_relations(catalog, columns), "target-relations")
    base_tables = relations.filter("table_type = 'BASE TABLE'")
    indexes, views = run_concurrently(
        configs.sparkSession,
        lambda: materialise(
            _plan_indexes(catalog, relations, index_map), "target-indexes"
        ),
        lambda: _views(catalog, relations),
    )
    foreign_keys = _plan_foreign_keys(catalog, base_tables, indexes)
    index_kind = first_matching_label(
        {"primary_key": "is_primary", "unique": "is_unique"}, otherwise="index"
    )
    unblocked_statements = [
        statements.column_statements(columns).filter(
            "NOT endswith(statement, ' SET DEFAULT NULL;')"
        ),
        statements.identity_statements(configs, tables, source_columns),
        to_script_rows(
            statements.comment_statements(base_tables, columns),
            "'comment'",
            "column_name",
            "comment_sql",
        ),
    ]
    dependent_statements = [
        with_sql_columns(union_all(unblocked_statements), blocked_by="string(NULL)"),
        to_script_rows(indexes, index_kind, "key_name", "index_sql", "blocked_by"),
        to_script_rows(
            foreign_keys, "'foreign_key'", "constraint_name", "key_sql", "blocked_by"
        ),
    ]
    blocked_tables = with_shuffle_hint(
        base_tables.filter("blocked_by IS NOT NULL").selectExpr(
            *TABLE_KEY, "'no_table' AS absence"
        )
    )
    validated = with_sql_columns(
        lookup_join(union_all(dependent_statements), blocked_tables, TABLE_KEY),
        blocked_by="coalesce(absence, blocked_by)",
    )
    create_schemas = with_sql_columns(
        statements.schema_statements(relations), blocked_by="string(NULL)"
    )
    create_tables = to_script_rows(
        base_tables, "'table'", "table_name", "ddl", "blocked_by"
    )
    return union_all([create_schemas, create_tables, validated.drop("absence"), views])


def _plan_relations(catalog: Catalog, columns: DataFrame) -> DataFrame:
    """Return the tables and views to create, with each table's definition and columns.

    When target names collide, all but the first relation (by table type, then source name) are blocked.
    """
    definitions = statements.table_definitions(
        with_value_class(columns),
        members="collect_list(struct(column_name, target_column, value_class))",
        names=f"size(collect_set({_truncate_identifier('target_column')}))",
    )
    selected = (
        select_relations(catalog.configs, catalog.tables)
        .filter("NOT data_only")
        .drop("create_view")
    )
    name_rank = f"row_number() OVER (PARTITION BY db_name, {_truncate_identifier('target_table')} ORDER BY table_type, table_name)"
    blocking_conditions = {
        "name_clash": f"{name_rank} > 1",
        "no_columns": "table_type = 'BASE TABLE' AND members IS NULL",
        "unmapped_type": "size(unmapped) > 0",
        "column_clash": "names < column_count",
    }
    with_definitions = lookup_join(
        selected,
        with_shuffle_hint(definitions.drop("target_schema", "target_table")),
        TABLE_KEY,
    )
    return with_sql_columns(
        with_definitions, blocked_by=first_matching_label(blocking_conditions)
    )


def _plan_indexes(
    catalog: Catalog, relations: DataFrame, index_map: Mapping[str, str]
) -> DataFrame:
    selected_indexes = catalog.indexes.join(
        with_shuffle_hint(relations.filter("table_type = 'BASE TABLE'")),
        TABLE_KEY,
        "semi",
    )
    index_ddl = statements.index_statements(
        catalog.configs, catalog.columns, selected_indexes, index_map
    )
    relation_names = relations.selectExpr(
        "db_name", _truncate_identifier("target_table"), "true AS taken"
    ).distinct()
    name_window = "PARTITION BY db_name, is_primary, coalesce(cut, table_name) ORDER BY table_name, key_name"
    blocking_conditions = {
        "column_missing": "NOT all_known",
        "no_wording": "index_sql IS NULL",
        "name_clash": f"taken OR row_number() OVER ({name_window}) > 1",
    }
    joined = lookup_join(
        with_sql_columns(index_ddl, cut=_truncate_identifier("index_name")),
        with_shuffle_hint(relation_names),
        ["db_name", "cut"],
    )
    return with_sql_columns(
        joined, blocked_by=first_matching_label(blocking_conditions)
    )


def _plan_foreign_keys(
    catalog: Catalog, built: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Apply preflight results to catalog foreign keys, then validate all keys against the objects the script creates."""
    configs, tables, source_columns, source_indexes, key_usage, ref_rules = catalog
    keys = statements.foreign_key_statements(
        foreign_key_specs(configs, source_columns, key_usage, ref_rules), built
    )
    preflight_failures = preflight_foreign_keys(
        configs, tables, source_columns, source_indexes, key_usage
    ).filter("verdict <> 'ok'")
    has_only_columns = "forall(parts, part -> part.target_column IS NOT NULL)"
    unique_indexes = indexes.filter(
        f"blocked_by IS NULL AND (is_primary OR is_unique AND NOT has_prefix AND {has_only_columns})"
    )
    unique_keys = with_shuffle_hint(
        aggregate(unique_indexes, TABLE_KEY, keys="collect_set(key_columns)")
    )
    parents = lookup_join(
        built.filter(_IS_CREATABLE_TABLE), unique_keys, TABLE_KEY
    ).select("db_name", "target_table", "members", "keys")

    keys = lookup_join(
        keys,
        with_shuffle_hint(preflight_failures.selectExpr("'catalog'", "*")),
        ["origin", *TABLE_KEY, "constraint_name"],
    )
    keys = lookup_join(
        keys,
        with_shuffle_hint(built.selectExpr(*TABLE_KEY, "members AS own_members")),
        TABLE_KEY,
    )
    keys = lookup_join(
        keys, with_shuffle_hint(parents), ["db_name", "referenced_table"]
    )
    value_classes = "transform({}, name -> get(filter({}, member -> member.target_column = name), 0).value_class)"
    keys = with_sql_columns(
        keys,
        own=value_classes.format("key_columns", "own_members"),
        other=value_classes.format("referenced_columns", "members"),
    )
    blocking_conditions = {
        "parent_missing": "members IS NULL",
        "column_missing": "exists(concat(own, other), class -> class IS NULL)",
        "no_unique_key": "exists(keys, key -> sort_array(key) = sort_array(referenced_columns)) IS NOT TRUE",
        "type_mismatch": "own <> other",
    }
    return with_sql_columns(
        keys,
        blocked_by=f"coalesce(verdict, {first_matching_label(blocking_conditions)})",
    )


def _views(catalog: Catalog, relations: DataFrame) -> DataFrame:
    """Return the script rows for views, with steps assigned in dependency order.

    Each blocked view gets a self-edge, so the views that can't be created are exactly those that reach a cycle.
    """
    relation_status = with_shuffle_hint(relations.select(*TABLE_KEY, "blocked_by"))
    translated = translate_views(catalog.configs, catalog.tables).withColumnRenamed(
        "view_name", "table_name"
    )
    views = materialise(
        lookup_join(translated, relation_status, TABLE_KEY, "inner"), "target-views"
    )
    available_columns = relations.filter(_IS_CREATABLE_TABLE).selectExpr(
        *TABLE_KEY, "members.column_name AS offered", "false AS is_view"
    )
    available_columns = available_columns.union(
        views.selectExpr(*TABLE_KEY, "outputs", "true")
    )
    references = lookup_join(
        views.selectExpr(*TABLE_KEY, "inline(reads)"),
        with_shuffle_hint(available_columns),
        ["owner", "relation"],
    )
    blocking_conditions = {
        "other_database": "owner <> db_name",
        "relation_missing": "is_view IS NULL",
        "column_missing": "NOT array_contains(offered, `column`)",
    }
    views = lookup_join(
        views,
        with_shuffle_hint(
            aggregate(
                references,
                TABLE_KEY,
                lack=f"max({first_matching_label(blocking_conditions)})",
            )
        ),
        TABLE_KEY,
    )
    views = with_sql_columns(views, blocked_by="coalesce(blocked_by, problem, lack)")
    edges = references.filter("is_view AND owner = db_name").select(
        *TABLE_KEY, "relation"
    )
    levels = dependency_order(
        edges.union(
            views.filter("blocked_by IS NOT NULL").select(*TABLE_KEY, "table_name")
        )
    )
    blocked_by = (
        "coalesce(blocked_by, if(reaches_cycle, 'view_missing', NULL)) AS blocked_by"
    )
    with_levels = lookup_join(views, with_shuffle_hint(levels), TABLE_KEY)
    script_rows = to_script_rows(
        with_levels, "'view'", "table_name", "view_sql", blocked_by, "level"
    )
    return with_sql_columns(script_rows, step="step + coalesce(level, 0)").drop("level")


def _truncate_identifier(name: str) -> str:
    return truncate_to_bytes(name, MAX_IDENTIFIER_BYTES)
