"""Recreate a database's views as Spark views. Backtick-quoted source identifiers need no translation."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tableferry.concurrency import map_concurrently
from tableferry.errors import summarise_error
from tableferry.frames import observe_metrics
from tableferry.functions.sql import quoted
from tableferry.functions.view_text import (
    IDENTIFIER_PATTERN,
    QUERY_DELIMITER,
    RELATION_PREFIX_PATTERN,
    STRING_LITERAL_PATTERN,
)
from tableferry.session import fork_session

# View definitions are untrusted catalog input, so disable direct file queries and variable substitution.
# Match the source's semantics: relation names are case-sensitive, and division by zero or a failed cast returns null.
_VIEW_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.caseSensitive": "true",
    "spark.sql.ansi.enabled": "false",
}
_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")


class ViewOutcome(NamedTuple):
    """The result of creating a view: the error if it failed, or the row count if its query was run."""

    error: str | None = None
    row_count: int | None = None


def create_view_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session for one database's tables and views, with Java reflection functions removed."""
    session = fork_session(spark, _VIEW_SETTINGS)
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _REFLECTION_FUNCTIONS:
        registry.dropFunction(
            getattr(session._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier")(
                name
            )
        )
    return session


def extract_view_queries(
    definitions: Mapping[str, str | None], db_name: str
) -> dict[str, str | None]:
    """Extract each ``CREATE VIEW`` definition's query with ``db_name`` qualifiers removed, or None if it has none."""
    return {
        name: _extract_view_query(definition, db_name)
        for name, definition in definitions.items()
    }


def _extract_view_query(definition: str | None, db_name: str) -> str | None:
    _, delimiter, query = (definition or "").partition(QUERY_DELIMITER)
    if not delimiter:
        return None
    db_pattern = re.escape(quoted(db_name))
    relation_pattern = rf"(\b{RELATION_PREFIX_PATTERN}){db_pattern}\."
    column_pattern = rf"{db_pattern}\.(?={IDENTIFIER_PATTERN}\.{IDENTIFIER_PATTERN})"
    passthrough_pattern = (
        rf"({STRING_LITERAL_PATTERN}|{IDENTIFIER_PATTERN}(?:\.{IDENTIFIER_PATTERN})*)"
    )
    return re.sub(
        f"{relation_pattern}|{column_pattern}|{passthrough_pattern}",
        lambda match: match[1] or match[2] or "",
        query,
    )


def create_views(
    spark: SparkSession,
    queries: Mapping[str, str | None],
    table_names: Collection[str] = (),
    *,
    run: bool = False,
) -> dict[str, ViewOutcome]:
    """Create or replace temporary views and return their outcomes in dependency order.

    A failed view blocks only its dependents, and a view never replaces a table in ``table_names``.
    If ``run`` is set, each query is first fully executed in a separate action and must succeed.
    """
    outcomes = {
        name: ViewOutcome("a table has this name")
        for name in queries
        if name in table_names
    }
    # Drop views with SQL, since the catalog API would drop a view whose name differs only in case.
    existing_views = {
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    }
    for name in existing_views & queries.keys() - outcomes.keys():
        spark.sql(f"DROP VIEW {quoted(name)}")
    outcomes |= {
        name: ViewOutcome("the view has no query")
        for name, query in queries.items()
        if query is None
    }
    pending = {
        name: _extract_identifiers(query) - {name}
        for name, query in queries.items()
        if name not in outcomes
    }
    while pending:
        # An identifier may just be an alias, so views with an apparent circular dependency are still attempted.
        ready = [
            name
            for name, identifiers in pending.items()
            if identifiers.isdisjoint(pending)
        ]
        attempted = map_concurrently(
            spark,
            lambda name: _create_view(spark, name, queries[name], run),
            ready or pending,
        )
        created = {
            name: outcome for name, outcome in attempted.items() if not outcome.error
        }
        outcomes |= attempted if ready or not created else created
        pending = {
            name: identifiers
            for name, identifiers in pending.items()
            if name not in outcomes
        }
    return outcomes


def _extract_identifiers(query: str) -> set[str]:
    matches = re.findall(
        rf"{STRING_LITERAL_PATTERN}|({IDENTIFIER_PATTERN})|(\w+)", query
    )
    return {
        quoted_name[1:-1].replace("``", "`") or bare_name
        for quoted_name, bare_name in matches
    }


def _create_view(spark: SparkSession, name: str, query: str, run: bool) -> ViewOutcome:
    try:
        df, observation = observe_metrics(
            spark.sql(f"SELECT * FROM ({query}\n)"), rows="count(*)"
        )
        if re.search(
            r"(?m)^[ :+-]*ScriptTransformation ",
            df._jdf.queryExecution().analyzed().toString(),
        ):
            return ViewOutcome("a view may not run a script")
        if run:
            df.write.mode("overwrite").format("noop").save()
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {query}")
    except (PySparkException, Py4JJavaError) as error:
        return ViewOutcome(summarise_error(error))
    return ViewOutcome(row_count=observation.get["rows"] if run else None)
