"""View migration stage: create valid views and save failed ones for manual review."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.frames import create_local_df
from tableferry.functions.sql import quoted
from tableferry.operators.views import (
    create_views,
    extract_view_queries,
    create_view_session,
)
from tableferry.sources.store import StoredTable, Workspace
from tableferry.specs import DatabaseSpec

REPORT_SCHEMA = "view_name string, created boolean, row_count bigint, error string"
STORED_SCHEMA = "position int, view_name string, query string"
FAILED_SCHEMA = "view_name string, definition string, error string"


def migrate_views(
    session: SparkSession,
    db_name: str,
    definitions: Mapping[str, str | None],
    tables: Collection[str],
    failed_views: StoredTable,
) -> DataFrame:
    """Create views over the session's ``tables``, count their rows and return one ``REPORT_SCHEMA`` row per view.

    The name, definition and error of each failed view are written to ``failed_views``.
    """
    results = create_views(
        session, extract_view_queries(definitions, db_name), tables, run=True
    )
    failures = [
        (name, definitions[name], error)
        for name, (error, _) in results.items()
        if error
    ]
    failed_views.replace(create_local_df(session, failures, FAILED_SCHEMA))
    report = [
        (name, not error, row_count, error)
        for name, (error, row_count) in results.items()
    ]
    return create_local_df(failed_views.spark, report, REPORT_SCHEMA)


def store_views(
    database: DatabaseSpec,
    translated_views: Sequence[Row],
    target: Workspace,
    run: bool,
) -> None:
    """Validate the output of ``translate_views`` against the target's tables and overwrite its stored views.

    Valid views go to ``control/views``, using target names and in creation order; the rest to ``control/failed_views``.
    If ``run`` is set, each view's query must also execute successfully against the data.
    """
    migrated = {
        (database.name, name)
        for name in [*(table.name for table in database.tables), *database.views]
    }
    errors = {
        view.view_name: error
        for view in translated_views
        if (error := view.problem or _missing_dependency_error(view, migrated))
    }
    queries = {
        view.view_name: view.spark_query
        for view in translated_views
        if view.view_name not in errors
    }
    layout = {
        "schema": database.target_schema,
        "tables": [table.target_name for table in database.tables],
    }
    results = create_views(
        _session_with_tables(target, **layout), queries, layout["tables"], run=run
    )
    errors |= {name: error for name, (error, _) in results.items() if error}

    failures = [(name, database.views[name], error) for name, error in errors.items()]
    valid_views = [
        (position, name, queries[name])
        for position, name in enumerate(results)
        if name not in errors
    ]
    target.table("control", "failed_views").replace(
        create_local_df(target.spark, failures, FAILED_SCHEMA)
    )
    target.table("control", "views").replace(
        create_local_df(target.spark, valid_views, STORED_SCHEMA), **layout
    )


def open_target(spark: SparkSession, path: str) -> SparkSession:
    """Return a new session with the target's current table snapshots and views registered as temporary views."""
    target = Workspace(spark, path)
    views = target.table("control", "views")
    session = _session_with_tables(target, **views.properties)
    for _, name, query in sorted(views.read().collect()):
        session.sql(f"CREATE TEMPORARY VIEW {quoted(name)} AS {query}")
    return session


def _missing_dependency_error(
    view: Row, migrated: Collection[tuple[str, str]]
) -> str | None:
    missing = min(
        (dependency[:2] for dependency in view.reads if dependency[:2] not in migrated),
        default=None,
    )
    return missing and f"it reads {'.'.join(missing)}, which is not in the target"


def _session_with_tables(
    target: Workspace, schema: str, tables: Sequence[str]
) -> SparkSession:
    session = create_view_session(target.spark)
    for name in tables:
        StoredTable(
            session, target.location("tables", schema, name)
        ).read().createOrReplaceTempView(quoted(name))
    return session
