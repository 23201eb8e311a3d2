"""Query the append-only ledger of migration runs. Results are unaffected by late arrival or duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.catalog.naming import select_base_tables
from tableferry.frames import aggregate, with_sql_columns, lookup_join
from tableferry.functions.temporal import format_duration, seconds_between

LEDGER_SCHEMA = """
    entry_id bigint, run_id bigint, db_name string, table_name string, stage string, status string,
    logged_at timestamp_ntz, rows_loaded bigint, elapsed_seconds double, message string"""

STEP_KEY = ["db_name", "table_name", "stage"]


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Return the latest entry for each step across all runs, with attempt and failure counts."""
    entries_df = ledger.select(
        *STEP_KEY, "entry_id", "run_id", "status", "logged_at"
    ).distinct()
    steps_df = aggregate(
        entries_df,
        STEP_KEY,
        latest=latest_entry_expr("status", "run_id"),
        attempts="count_if(status = 'started')",
        failures="count_if(status = 'failed')",
    )
    return steps_df.select(
        *STEP_KEY,
        "latest.status",
        "latest.run_id",
        "latest.logged_at",
        "attempts",
        "failures",
    )


def latest_status(ledger: DataFrame) -> DataFrame:
    """Return only the ``last_status`` of each step, which requires no deduplication."""
    return aggregate(
        ledger, STEP_KEY, last_status=f"{latest_entry_expr('status')}.status"
    )


def remaining_work(
    configs: DataFrame, tables: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each configured database's required steps whose latest status is missing or not ``done``."""
    stages_expr = "if(migrate_only_data, array('structure'), array('structure', 'foreign_keys', 'views'))"
    database_steps_df = configs.selectExpr(
        "db_name", f"explode({stages_expr}) AS stage"
    )
    table_steps_df = select_base_tables(configs, tables).selectExpr(
        "db_name",
        "table_name",
        "stack(2, 'load', table_rows, 'constraints', NULL) AS (stage, rows_to_load)",
    )
    required_df = table_steps_df.unionByName(
        database_steps_df, allowMissingColumns=True
    )
    pending_df = lookup_join(required_df, latest_status(ledger), STEP_KEY).filter(
        "NOT last_status <=> 'done'"
    )
    return pending_df.select(*STEP_KEY, "last_status", "rows_to_load")


def run_report(ledger: DataFrame) -> DataFrame:
    """Return one row per run with step counts by status, load totals and duration."""
    latest_expr = latest_entry_expr("status", "rows_loaded")
    steps_df = aggregate(
        ledger, ["run_id", *STEP_KEY], latest=latest_expr, begun="min(logged_at)"
    )
    is_loaded = "stage = 'load' AND latest.status = 'done'"
    runs_df = aggregate(
        steps_df,
        ["run_id", "db_name"],
        steps_done="count_if(latest.status = 'done')",
        steps_failed="count_if(latest.status = 'failed')",
        steps_open="count_if(latest.status NOT IN ('done', 'failed'))",
        tables_loaded=f"count_if({is_loaded})",
        total_rows=f"coalesce(sum(latest.rows_loaded) FILTER (WHERE {is_loaded}), 0)",
        started_at="min(begun)",
        ended_at="max(latest.logged_at)",
    )
    return with_sql_columns(
        runs_df, total_time=format_duration(seconds_between("started_at", "ended_at"))
    )


def latest_entry_expr(*columns: str) -> str:
    """Build an aggregate that returns the latest entry as a struct including ``columns``, breaking ties by id."""
    return f"max(struct(logged_at, entry_id, {', '.join(columns)}))"
