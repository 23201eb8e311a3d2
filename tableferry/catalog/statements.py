"""Generate the target DDL statements for the selected tables of all databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tableferry.catalog.columns import (
    identity_specs,
    with_target_default,
    with_target_type,
)
from tableferry.catalog.indexes import index_specs
from tableferry.catalog.model import BASE_TABLE, COLUMN_KEY, TABLE_KEY
from tableferry.catalog.naming import (
    filter_selected_relations,
    select_base_tables,
    with_target_column,
)
from tableferry.frames import (
    aggregate,
    with_sql_columns,
    lookup_join,
    with_shuffle_hint,
)
from tableferry.functions import declarations
from tableferry.functions.sql import literal, map_lookup
from tableferry.functions.text import is_keyword, target_identifier, target_literal
from tableferry.functions.view_text import (
    IDENTIFIER_PATTERN,
    STRING_LITERAL_PATTERN,
    extract_identifiers,
)
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeMap

# Statement kinds in execution order. Data is loaded after the first two.
STRUCTURE_KINDS = ("schema", "table")
COLUMN_KINDS = ("enum", "not_null", "default", "identity", "identity_value")
KINDS = (
    *STRUCTURE_KINDS,
    *COLUMN_KINDS,
    "primary_key",
    "unique",
    "index",
    "comment",
    "foreign_key",
    "view",
)

EXECUTION_ORDER = ("db_name", "step", "table_name", "object_name", "statement")

_TABLE = target_identifier("target_schema", "target_table")
_COLUMN = target_identifier("target_column")
_INDEX_KEY = [*TABLE_KEY, "key_name"]


def target_tables(configs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the selected base tables to create in the target, excluding those in data-only mode."""
    return select_base_tables(configs, tables).filter("NOT data_only")


def target_columns(
    configs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    type_map: TypeMap = DEFAULT_TYPE_MAP,
) -> DataFrame:
    """Return the columns of :func:`target_tables` with their target names and types."""
    selected_columns = _join_selected_tables(columns, configs, tables).filter(
        "NOT data_only"
    )
    return with_target_type(with_target_column(selected_columns, configs), type_map)


def table_definitions(columns: DataFrame, **aggregations: str) -> DataFrame:
    """Build one ``ddl`` statement per table from :func:`target_columns`, or null if it has ``unmapped`` columns.

    Columns are repartitioned before aggregation; otherwise each task would sort the full contents of its compressed files.
    """
    grouped = aggregate(
        with_sql_columns(
            columns.repartition(*TABLE_KEY),
            definition=f"concat({_COLUMN}, ' ', target_type)",
        ),
        [*TABLE_KEY, "target_schema", "target_table"],
        definitions="sort_array(collect_list(struct(ordinal_position, column_name, definition))).definition",
        column_count="count(*)",
        unmapped="collect_list(struct(column_name, column_type)) FILTER (WHERE definition IS NULL)",
        **aggregations,
    )
    ddl = _format_template(
        "CREATE TABLE IF NOT EXISTS %s(%s);", _TABLE, "array_join(definitions, ',')"
    )
    return with_sql_columns(grouped, ddl=f"if(size(unmapped) = 0, {ddl}, NULL)").drop(
        "definitions"
    )


def defined_tables(columns: DataFrame) -> DataFrame:
    """Return the tables in :func:`target_columns` that have no unmapped columns, with their target schema and name."""
    return (
        table_definitions(columns)
        .filter("size(unmapped) = 0")
        .select(*TABLE_KEY, "target_schema", "target_table")
    )


def schema_statements(relations: DataFrame) -> DataFrame:
    """Build a CREATE SCHEMA statement for each database in ``relations``."""
    schemas = relations.selectExpr(
        "db_name", "string(NULL) AS table_name", "target_schema"
    ).distinct()
    create_schema = _format_template(
        "CREATE SCHEMA IF NOT EXISTS %s;", target_identifier("target_schema")
    )
    return to_script_rows(schemas, "'schema'", "target_schema", create_schema)


def structure_statements(definitions: DataFrame) -> DataFrame:
    """Build the CREATE SCHEMA and CREATE TABLE statements from :func:`table_definitions`."""
    create_tables = to_script_rows(
        definitions.filter("ddl IS NOT NULL"), "'table'", "table_name", "ddl"
    )
    return schema_statements(definitions).unionByName(create_tables)


def comment_statements(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Build ``comment_sql`` for each table in :func:`target_tables` and each column that has a comment."""
    table_comment = _format_template(
        "COMMENT ON TABLE %s IS %s;",
        _TABLE,
        target_literal("coalesce(table_comment, '')"),
    )
    column_comment = _format_template(
        "COMMENT ON COLUMN %s.%s IS %s;",
        _TABLE,
        _COLUMN,
        target_literal("column_comment"),
    )
    return tables.selectExpr(
        *TABLE_KEY, "string(NULL) AS column_name", f"{table_comment} AS comment_sql"
    ).unionByName(
        columns.filter("column_comment <> ''").selectExpr(
            *TABLE_KEY, "column_name", f"{column_comment} AS comment_sql"
        )
    )


def column_statements(columns: DataFrame) -> DataFrame:
    """Build enum check, NOT NULL and default statements for :func:`target_columns`, in :func:`to_script_rows` format."""
    enum_values = (
        f"nullif(array_join({declarations.quoted_members('column_type')}, ','), '')"
    )
    enum_check = _format_template(
        "ALTER TABLE %s ADD CHECK (%s IN (%s));", _TABLE, _COLUMN, enum_values
    )
    not_null = _format_template(
        "ALTER TABLE %s ALTER COLUMN %s SET NOT NULL;", _TABLE, _COLUMN
    )
    return _column_script_rows(
        with_target_default(columns),
        enum=f"if(column_type RLIKE '(?i)^enum[(]', {enum_check}, NULL)",
        not_null=f"if({is_keyword('is_nullable', 'NO')}, {not_null}, NULL)",
        default=_format_template(
            "ALTER TABLE %s ALTER COLUMN %s SET DEFAULT %s;",
            _TABLE,
            _COLUMN,
            "default_sql",
        ),
    )


def identity_statements(
    configs: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Build script rows that add each identity and set its sequence value. Data-only mode only sets the value."""
    specs = _join_selected_tables(identity_specs(configs, columns), configs, tables)
    add_identity = _format_template(
        "ALTER TABLE %s ALTER COLUMN %s ADD GENERATED BY DEFAULT AS IDENTITY;",
        _TABLE,
        _COLUMN,
    )
    sequence = _format_template(
        "pg_get_serial_sequence(%s, %s)",
        target_literal(_TABLE),
        target_literal("target_column"),
    )
    set_value = _format_template(
        "SELECT setval(%s, max(%s)) FROM %s;", sequence, _COLUMN, _TABLE
    )
    return _column_script_rows(
        specs, identity=f"if(data_only, NULL, {add_identity})", identity_value=set_value
    )


def index_statements(
    configs: DataFrame,
    columns: DataFrame,
    indexes: DataFrame,
    index_map: Mapping[str, str] = DEFAULT_INDEX_MAP,
) -> DataFrame:
    """Return ``index_specs`` with an ``index_sql`` column, which is null if any key part can't be translated.

    ``all_known`` is true if every referenced column exists in the table, including columns used in expressions.
    """
    parts = _index_parts(configs, columns, indexes)
    # In the target, full-text indexes need a tsvector, hash indexes take a single key, and unique indexes must be B-trees.
    method = "if(is_unique OR index_method = 'HASH' AND size(parts) > 1, 'BTREE', index_method)"
    part_sql = f"""CASE
        WHEN is_primary THEN if(part.target_column IS NULL, NULL, part.key_expression)
        WHEN part.target_column IS NULL THEN {_format_template("(%s)", "part.key_expression")}
        WHEN method = 'GIN' THEN {_format_template("to_tsvector('simple',%s)", "part.key_expression")}
        WHEN part.prefix_length IS NULL OR method = 'GIST' THEN part.key_expression
        ELSE {_format_template("substr(%s,1,%s)", "part.key_expression", "part.prefix_length")}
    END"""
    specs = with_sql_columns(index_specs(configs, parts, index_map), method=method)
    rendered = with_sql_columns(specs, worded=f"transform(parts, part -> {part_sql})")
    key_list = "if(exists(worded, text -> text IS NULL), NULL, array_join(worded, ','))"
    add_primary_key = _format_template(
        "ALTER TABLE %s ADD PRIMARY KEY(%s);", _TABLE, key_list
    )
    unique = "if(is_unique, 'UNIQUE ', '')"
    name = target_identifier("index_name")
    create_index = _format_template(
        "CREATE %sINDEX %s ON %s USING %s (%s);",
        unique,
        name,
        _TABLE,
        "method",
        key_list,
    )
    column_checks = aggregate(parts, _INDEX_KEY, all_known="bool_and(all_known)")
    return lookup_join(
        with_sql_columns(
            rendered, index_sql=f"if(is_primary, {add_primary_key}, {create_index})"
        ),
        column_checks,
        _INDEX_KEY,
    )


def foreign_key_statements(specs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the ``foreign_key_specs`` declared on ``tables`` with ``key_sql``, which is null if any identifier is null."""
    declared_on = "stack(2, 'catalog', table_name, 'extra', target_table) AS (origin, declared_on)"
    child_tables = with_shuffle_hint(
        tables.selectExpr("db_name", declared_on, "table_name", "target_schema")
    )
    add_foreign_key = _format_template(
        "ALTER TABLE %s ADD FOREIGN KEY (%s) REFERENCES %s(%s) ON UPDATE %s ON DELETE %s;",
        _TABLE,
        f"array_join(transform(key_columns, name -> {target_identifier('name')}), ',')",
        target_identifier("target_schema", "referenced_table"),
        f"array_join(transform(referenced_columns, name -> {target_identifier('name')}), ',')",
        "coalesce(update_rule, 'NO ACTION')",
        "coalesce(delete_rule, 'NO ACTION')",
    )
    has_all_columns = (
        "forall(concat(key_columns, referenced_columns), name -> name IS NOT NULL)"
    )
    return with_sql_columns(
        specs.join(child_tables, ["db_name", "origin", "declared_on"]),
        key_sql=f"if({has_all_columns}, {add_foreign_key}, NULL)",
    )


def to_script_rows(
    df: DataFrame, kind: str, object_name: str, statement: str, *extra_exprs: str
) -> DataFrame:
    """Project SQL expressions to ``db_name, step, kind, table_name, object_name, statement``, plus ``extra_exprs``."""
    step = map_lookup(kind, {name: position for position, name in enumerate(KINDS, 1)})
    select_exprs = (
        f"{kind} AS kind",
        "table_name",
        f"{object_name} AS object_name",
        f"{statement} AS statement",
    )
    return df.selectExpr("db_name", f"{step} AS step", *select_exprs, *extra_exprs)


def _index_parts(
    configs: DataFrame, columns: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Set ``key_expression`` to each index row's column or expression using target names; null for an unknown column."""
    tokens = f"""regexp_extract_all(key_expression, {literal(rf"{STRING_LITERAL_PATTERN}|{IDENTIFIER_PATTERN}|[^`']++|[`']")}, 0)"""
    exploded = indexes.selectExpr(
        "*",
        f"posexplode_outer(if(column_name IS NULL, {tokens}, NULL)) AS (place, piece)",
    )
    resolved = with_sql_columns(
        exploded,
        name=f"if(startswith(piece, '`'), get({extract_identifiers('piece')}, 0), column_name)",
    )
    resolved = with_target_column(resolved, configs, [*TABLE_KEY, "name"])
    resolved = lookup_join(
        resolved,
        with_shuffle_hint(columns.selectExpr(*COLUMN_KEY, "true AS known")),
        [*TABLE_KEY, "name"],
    )
    reassembled = aggregate(
        with_sql_columns(resolved, text=f"coalesce({_COLUMN}, piece)"),
        indexes.columns,
        text="array_join(sort_array(collect_list(struct(place, text))).text, '')",
        all_known="count(known) = count(name)",
    )
    is_valid = "if(column_name IS NULL, key_expression IS NOT NULL, all_known)"
    return with_sql_columns(
        reassembled, key_expression=f"if({is_valid}, text, NULL)"
    ).drop("text")


def _join_selected_tables(
    df: DataFrame, configs: DataFrame, tables: DataFrame
) -> DataFrame:
    """Filter to rows that belong to a selected base table, and add its target schema and name."""
    base_table_rows = df.drop("target_table").join(
        with_shuffle_hint(tables.filter(BASE_TABLE)), TABLE_KEY, "semi"
    )
    return filter_selected_relations(base_table_rows, configs)


def _format_template(template: str, *exprs: str) -> str:
    """Build SQL that replaces each ``%s`` in the template with an expression; the result is null if any is null."""
    first, *rest = map(literal, template.split("%s"))
    return (
        f"concat({first}, "
        + ", ".join(f"{expr}, {text}" for expr, text in zip(exprs, rest, strict=True))
        + ")"
    )


def _column_script_rows(df: DataFrame, **statements_by_kind: str) -> DataFrame:
    """Unpivot to one script row per column and statement kind, dropping null statements."""
    pairs = ", ".join(
        f"{literal(kind)}, {statement}"
        for kind, statement in statements_by_kind.items()
    )
    stacked = df.selectExpr(
        *COLUMN_KEY, f"stack({len(statements_by_kind)}, {pairs}) AS (kind, statement)"
    )
    return to_script_rows(
        stacked.filter("statement IS NOT NULL"), "kind", "column_name", "statement"
    )
