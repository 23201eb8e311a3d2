"""Translate the view definitions of all databases to the target dialect.

Each query is tokenized. The tokens are joined to the rename mappings, rewritten individually and reassembled,
so text inside string literals and identifiers is never mistaken for SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tableferry.catalog.model import TABLE_KEY, VIEW
from tableferry.catalog.naming import (
    select_relations,
    tables_with_renamed_columns,
    with_target_column,
    with_target_schema,
    with_target_table,
)
from tableferry.catalog.view_pieces import parse_queries
from tableferry.frames import aggregate, with_sql_columns, lookup_join
from tableferry.functions.sql import literal
from tableferry.functions.text import replace_each, target_identifier, target_literal
from tableferry.functions.view_text import extract_view_query


def translate_views(configs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per selected view, with either its ``view_sql`` or the ``problem`` that prevents translation.

    Relations get their target schema and name and columns their target name, while the view keeps its own column names.
    Syntax with no known target equivalent is reported as a problem. ``spark_query`` is the query rendered for Spark SQL.
    ``reads`` lists the ``owner, relation`` and, where unambiguous, the ``column`` of every reference in the view.
    ``outputs`` lists the view's output columns if all are named explicitly. Both use source names.
    """
    views = with_sql_columns(
        select_relations(configs, tables.filter(VIEW)),
        query=f"coalesce({extract_view_query('create_view')}, '')",
    )
    views = views.selectExpr(
        *TABLE_KEY,
        "target_schema AS view_schema",
        "CASE WHEN create_view IS NULL THEN 'no_definition' WHEN query = '' THEN 'no_query' END AS lack",
        "query",
    )
    rendered_tokens = with_sql_columns(
        _with_target_names(parse_queries(views), configs, tables),
        target=_render_token(target_identifier, target_literal, "target_schema"),
        spark=_render_token(
            _spark_identifier, _spark_literal, "nullif(owner, db_name)"
        ),
        read="struct(owner, relation, if(kind = 'column', text, NULL) AS `column`)",
    )
    queries = aggregate(
        rendered_tokens,
        [*TABLE_KEY, "view_schema", "lack"],
        options="sort_array(collect_list(struct(place, text = target_column AS unchanged, target, spark)))",
        untranslated="""min_by(text, place) FILTER (WHERE kind = 'problem'
            OR kind = 'every_column' AND has_renames OR kind = 'shared_column' AND text <> target_column)""",
        reads="collect_set(read) FILTER (WHERE relation IS NOT NULL AND (kind = 'relation' OR is_certain))",
        outputs="if(bool_or(kind = 'every_column' AND text = '*'), NULL, collect_set(text) FILTER (WHERE is_output))",
    )
    # An unqualified column has one entry per candidate relation. Keep the first; entries that rename it sort first.
    deduplicated = with_sql_columns(
        queries,
        pieces="filter(options, (option, at) -> NOT option.place <=> get(options, at - 1).place)",
        problem="coalesce(lack, 'untranslated: ' || untranslated)",
    )
    name = target_identifier("view_schema", "table_name")
    statement = f"concat('CREATE OR REPLACE VIEW ', {name}, ' AS ', array_join(pieces.target, ''), ';')"
    return deduplicated.selectExpr(
        "db_name",
        "table_name AS view_name",
        "view_schema AS target_schema",
        "reads",
        "outputs",
        "if(problem IS NULL, array_join(pieces.spark, ''), NULL) AS spark_query",
        f"if(problem IS NULL, {statement}, NULL) AS view_sql",
        "problem",
    )


def _with_target_names(
    tokens: DataFrame, configs: DataFrame, tables: DataFrame
) -> DataFrame:
    """Explode to one row per token and candidate relation, and add the target names. Views are not renamed."""
    resolved = tokens.selectExpr("*", "inline_outer(sources)").drop("sources")
    resolved = with_target_schema(
        with_sql_columns(resolved, owner="coalesce(owner, db_name)"), configs, "owner"
    )
    resolved = lookup_join(
        resolved,
        tables.filter(VIEW).selectExpr(*TABLE_KEY, "true AS is_view"),
        ["owner", "relation"],
    )
    resolved = with_sql_columns(resolved, base_table="if(is_view, NULL, relation)")
    table_key = ["owner", "base_table"]
    resolved = with_sql_columns(
        with_target_table(resolved, configs, table_key),
        target_table="coalesce(target_table, relation)",
    )
    resolved = with_target_column(resolved, configs, [*table_key, "text"])
    return lookup_join(
        resolved,
        with_sql_columns(tables_with_renamed_columns(configs), has_renames="true"),
        table_key,
    )


def _render_token(
    name: Callable[[str], str], quote_literal: Callable[[str], str], schema: str
) -> str:
    """Build the SQL expression that renders a token, using ``name`` to quote identifiers.

    A renamed table or column without an alias is aliased to its source name, which the rest of the query still uses.
    """
    relation = f"concat_ws('.', {name(schema)}, {name('target_table')})"
    qualifier = "coalesce(qualifier, if(text = target_column, NULL, alias))"
    column = f"concat_ws('.', {name(qualifier)}, if(kind = 'column', {name('target_column')}, text))"
    return f"""gap || CASE kind
        WHEN 'relation' THEN concat_ws(' ', {relation}, if(needs_name AND text <> target_table, {name("text")}, NULL))
        WHEN 'column' THEN concat_ws(' AS ', {column}, if(needs_name AND text <> target_column, {name("text")}, NULL))
        WHEN 'every_column' THEN {column}
        WHEN 'string' THEN {quote_literal("text")}
        WHEN 'text' THEN text
        ELSE {name("text")}
    END"""


def _spark_identifier(name: str) -> str:
    return f"concat('`', replace({name}, '`', '``'), '`')"


def _spark_literal(text: str) -> str:
    quote = literal("'")
    return f"""concat({quote}, {replace_each(text, [("\\", "\\\\"), ("'", "\\'")])}, {quote})"""
