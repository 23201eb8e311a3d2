"""Monitor load throughput and stalled steps from a fleet's stream of ledger entries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.frames import aggregate, with_sql_columns, lookup_join
from tableferry.functions.sql import literal
from tableferry.functions.temporal import seconds_between, start_of_hour
from tableferry.sources.store import (
    Change,
    IdempotencyKey,
    StoredTable,
    write_and_publish_changes,
)
from tableferry.streaming.runner import CheckpointConfig, start_query

STALL_TIMEOUT = timedelta(minutes=30)

_NUM_SALT_BUCKETS = 32
_STEP_KEY_COLUMNS = ["run_id", "db_name", "table_name", "stage"]
_STEP_KEY_SCHEMA = "run_id bigint, db_name string, table_name string, stage string"
COMPLETION_SCHEMA = f"{_STEP_KEY_SCHEMA}, logged_at timestamp_ntz"
OPEN_STEP_SCHEMA = (
    f"entry_id bigint, {_STEP_KEY_SCHEMA}, started_at timestamp_ntz, stalled boolean"
)


def hourly_throughput(entries_df: DataFrame) -> DataFrame:
    """Count started, done and failed loads, loaded rows and active databases per clock hour.

    Streaming queries don't support distinct counts, so one row per hour and database is unioned in and counted.
    Those rows are first deduplicated within salt buckets, so a busy database doesn't overload a single task.
    """
    loads_df = with_sql_columns(
        entries_df.filter("stage = 'load'"), hour_start=start_of_hour("logged_at")
    )
    deduplicated_df = loads_df.select(
        "hour_start", "entry_id", "status", "rows_loaded"
    ).dropDuplicates(["entry_id"])
    salted_df = loads_df.selectExpr(
        "hour_start",
        "db_name",
        f"pmod(xxhash64(entry_id), {_NUM_SALT_BUCKETS}) AS salt",
    )
    active_databases_df = salted_df.dropDuplicates().drop("salt").dropDuplicates()
    return aggregate(
        deduplicated_df.unionByName(active_databases_df, allowMissingColumns=True),
        ["hour_start"],
        loads_started="count_if(status = 'started')",
        loads_done="count_if(status = 'done')",
        loads_failed="count_if(status = 'failed')",
        total_rows="coalesce(sum(if(status = 'done', rows_loaded, 0)), 0)",
        active_databases="count(db_name)",
    )


def track_throughput(
    entries_df: DataFrame, metrics: StoredTable, config: CheckpointConfig
) -> StreamingQuery:
    """Maintain :func:`hourly_throughput` in a table. It has only one row per hour, so each batch overwrites it."""
    hourly_df = hourly_throughput(entries_df)
    metrics.create(hourly_df.schema)
    return start_query(
        hourly_df,
        lambda batch_df, _: metrics.replace(batch_df),
        config,
        output_mode="complete",
    )


def track_open_steps(
    entries_df: DataFrame,
    open_steps: StoredTable,
    completions: StoredTable,
    config: CheckpointConfig,
    timeout: timedelta = STALL_TIMEOUT,
) -> StreamingQuery:
    """Maintain ``open_steps``, the start entries with no matching ``done`` or ``failed`` entry within ``timeout``.

    A start is ``stalled`` once the latest event time is more than ``timeout`` after it. A matching completion removes
    it however late it arrives. ``completions`` stores the completion entries to match against late-arriving starts.
    """
    open_steps.create(StructType.fromDDL(OPEN_STEP_SCHEMA), clock=None)
    completions.create(StructType.fromDDL(COMPLETION_SCHEMA))
    timeout_seconds = int(timeout.total_seconds())

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        max_event_time, min_start_time = batch_df.selectExpr(
            f"string(greatest(max(logged_at), {_timestamp_literal(open_steps.properties['clock'])}))",
            "string(min(logged_at) FILTER (WHERE status = 'started'))",
        ).first()
        new_starts_df = batch_df.filter("status = 'started'").selectExpr(
            "entry_id", *_STEP_KEY_COLUMNS, "logged_at AS started_at"
        )
        new_completions_df = batch_df.filter("status IN ('done', 'failed')").select(
            *_STEP_KEY_COLUMNS, "logged_at"
        )
        # Existing open steps were already checked against all earlier completions, so only new starts need those.
        completions_df = (
            completions.read()
            .filter(f"logged_at >= {_timestamp_literal(min_start_time)}")
            .unionByName(new_completions_df)
        )
        starts_df = (
            open_steps.read().drop("stalled").unionByName(new_starts_df).distinct()
        )
        is_stalled = f"started_at + INTERVAL {timeout_seconds} SECONDS < {_timestamp_literal(max_event_time)}"
        open_steps_df = with_sql_columns(
            _find_unmatched_starts(starts_df, completions_df, timeout_seconds),
            stalled=is_stalled,
        )
        write_and_publish_changes(
            idempotency_key,
            Change(completions, new_completions_df),
            Change(
                open_steps,
                open_steps_df,
                replace=True,
                properties={"clock": max_event_time},
            ),
        )

    return start_query(entries_df, process_batch, config)


def _find_unmatched_starts(
    starts_df: DataFrame, completions_df: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return the starts with no completion within the timeout, avoiding a many-to-many join on the step key.

    Time is split into buckets as wide as the timeout. A matching completion must fall in the start's own bucket or
    the next, so only the last completion in its own bucket and the first in the next need to be checked.
    """

    def time_bucket(timestamp_column: str) -> str:
        return f"{seconds_between(_timestamp_literal('0001-01-01'), timestamp_column)} div {timeout_seconds}"

    exploded_df = completions_df.selectExpr(
        *_STEP_KEY_COLUMNS, "logged_at", "explode(array(0, 1)) AS slots_back"
    )
    completion_bounds_df = aggregate(
        with_sql_columns(exploded_df, slot=f"{time_bucket('logged_at')} - slots_back"),
        [*_STEP_KEY_COLUMNS, "slot"],
        last_in_slot="max(logged_at) FILTER (WHERE slots_back = 0)",
        first_in_next="min(logged_at) FILTER (WHERE slots_back = 1)",
    )
    is_completed = f"last_in_slot >= started_at OR first_in_next <= started_at + INTERVAL {timeout_seconds} SECONDS"
    joined_df = lookup_join(
        with_sql_columns(starts_df, slot=time_bucket("started_at")),
        completion_bounds_df,
        [*_STEP_KEY_COLUMNS, "slot"],
    )
    return joined_df.filter(f"({is_completed}) IS NOT TRUE").select(*starts_df.columns)


def _timestamp_literal(text: str | None) -> str:
    return f"CAST({literal(text)} AS timestamp_ntz)"
