"""Tests for streaming jobs, restarting the query for each new input and forcing micro-batch replays."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tableferry.frames import create_local_df
from tableferry.operators.history import LEDGER_SCHEMA
from tableferry.sources.store import IdempotencyKey, StoredTable
from tableferry.specs import ColumnSpec, ForeignKey, TableSpec
from tableferry.streaming import loading, monitoring, upserts
from tableferry.streaming.runner import (
    CheckpointConfig,
    read_parquet_stream,
    create_streaming_session,
)
from tests.support import to_multiset, count_shuffled_rows


class ParquetStreamSource:
    def __init__(self, session, path, schema):
        self.session = session
        self.path = str(path)
        self.schema = schema
        path.mkdir()

    def deliver(self, *rows):
        """Append the rows as a Parquet file and return a new streaming DataFrame."""
        create_local_df(self.session, rows, self.schema).write.mode("append").parquet(
            self.path
        )
        return read_parquet_stream(self.session, self.path, self.schema)


@pytest.fixture
def inbox(spark, tmp_path):
    session = create_streaming_session(spark, state_partitions=2)
    return lambda name, schema: ParquetStreamSource(session, tmp_path / name, schema)


@pytest.fixture
def progress(tmp_path):
    return CheckpointConfig(str(tmp_path / "checkpoint"))


class FailOnceTable(StoredTable):
    """Table that fails its first publish to simulate a crash just before the batch is committed."""

    stopped = False

    def publish(self, staged_write, **details):
        if not self.stopped:
            self.stopped = True
            raise OSError("stopped")
        super().publish(staged_write, **details)


def at(minutes):
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def test_replayed_batch_loads_rows_exactly_once(spark, inbox, progress, output):
    source = inbox("rows", "n int")
    table_spec = TableSpec("t", (ColumnSpec("n", "int", nullable=False),))
    target = FailOnceTable(spark, output.location("t"))
    quarantine = output.table("q")
    with pytest.raises(StreamingQueryException, match="stopped"):
        loading.load_stream(
            source.deliver((1,), (None,)), table_spec, target, quarantine, progress
        ).awaitTermination()
    assert (quarantine.read().count(), target.read().count()) == (1, 0)
    loading.load_stream(
        source.deliver((1,), (2,)), table_spec, target, quarantine, progress
    ).awaitTermination()
    assert (to_multiset(target.read()), quarantine.read().count()) == (
        {(1,): 2, (2,): 1},
        1,
    )
    assert target.properties["source_rows"] == 4


def test_child_rows_are_buffered_until_parent_arrives(spark, inbox, progress, output):
    parent_source = inbox("parents", "id int")
    child_source = inbox("children", "name string, parent int")
    fk = ForeignKey("up", "children", ("parent",), "parents", ("id",))
    tables = loading.ParentChildTables(
        output.table("p"),
        output.table("c"),
        FailOnceTable(spark, output.location("held")),
    )

    def run_stream(new_parents, new_children):
        streams = parent_source.deliver(*new_parents), child_source.deliver(
            *new_children
        )
        loading.load_parent_child_streams(
            *streams, fk, tables, progress
        ).awaitTermination()
        return [
            "".join(sorted(row.name for row in table.read().collect()))
            for table in tables[1:]
        ]

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(
            [(1,), (None,)], [("a", 1), ("b", 2), ("b", 2), ("c", None), ("d", 3)]
        )
    assert run_stream([], []) == ["ac", "bbd"]
    assert run_stream([(2,), (2,), (1,)], [("e", 1)]) == ["abbce", "d"]


def test_small_batch_shuffles_few_rows_despite_many_parents_and_buffered_orphans(
    spark, output
):
    fk = ForeignKey("up", "children", ("id",), "parents", ("id",))
    shuffled_row_counts = []
    for size in (20, 50_000):
        tables = loading.ParentChildTables(
            *(output.table(f"{name}{size}") for name in "pch")
        )
        for table in tables:
            table.create(spark.range(0).schema)
        batches = [((size,), (size, 2 * size)), ((0,), (-5, 0)), ((-3, 0), (3,))]
        for batch_id, (parent_range, child_range) in enumerate(batches):
            batch_args = (
                spark.range(*parent_range),
                spark.range(*child_range),
                fk,
                tables,
                IdempotencyKey("test", batch_id),
            )
            shuffled_row_counts.append(
                count_shuffled_rows(
                    spark, partial(loading.load_batch_holding_orphans, *batch_args)
                )
            )
            first_orphan_path = (
                tables.held.data_paths()[0] if batch_id == 0 else first_orphan_path
            )
        assert sorted(row.id for row in tables.children.read().collect()) == [
            -3,
            -2,
            -1,
            0,
            1,
            2,
        ]
        assert (
            tables.held.read().count() == size + 2
            and first_orphan_path in tables.held.data_paths()
        )
    # AQE may cancel a stage when the other side of the join is empty, so the counts vary by a few rows.
    assert 0 < shuffled_row_counts[2] < 30 and 0 < shuffled_row_counts[5] < 30


def test_late_and_duplicate_records_never_overwrite_newer_versions(
    spark, inbox, progress, output
):
    source = inbox("lines", "line_id bigint, sent_at timestamp_ntz, line string")
    target = upserts.UpsertedTable(output.table("t"), ["k"])
    quarantine = FailOnceTable(spark, output.location("q"))

    def run_stream(*rows):
        schema = StructType.fromDDL("k int, v string")
        upserts.upsert_stream(
            source.deliver(*rows), schema, target, quarantine, progress
        ).awaitTermination()
        return to_multiset(target.read().select("k", "v", "line_id", "versions"))

    # The malformed line is synthetic test data.
    first_batch = (5, at(9), "1\tnew"), (6, at(9), "torn")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(*first_batch)
    assert run_stream(
        *first_batch, (7, at(1), "1\tlate"), (8, at(1), "2\tother")
    ) == to_multiset([(1, "new", 5, 2), (2, "other", 8, 1)])
    assert run_stream((9, at(9), "1\t\\N")) == to_multiset(
        [(1, None, 9, 3), (2, "other", 8, 1)]
    )
    assert to_multiset(quarantine.read().select("line_id", "error")) == {
        (6, "field_count"): 1
    }


def test_small_upsert_does_not_rewrite_large_table(spark, output):
    table = upserts.UpsertedTable(output.table("t"), ["id"], order=["version"])
    for version, (batch_size, expected_path_count) in enumerate(
        [(50000, 1), (3, 2), (50000, 1)]
    ):
        table.upsert(
            spark.range(batch_size).selectExpr("id", f"{version} AS version"),
            IdempotencyKey("test", version),
        )
        assert len(table.stored.data_paths()) == expected_path_count
        assert to_multiset(table.read().filter("id = 1")) == {
            (1, version, version + 1): 1
        }


def make_ledger_entry(
    entry_id, table_name, status, minutes, db_name="db", stage="load", rows=None
):
    return (
        entry_id,
        1,
        db_name,
        table_name,
        stage,
        status,
        at(minutes),
        rows,
        None,
        None,
    )


def test_hourly_metrics_deduplicate_entries_and_include_late_data(
    inbox, progress, output
):
    source = inbox("entries", LEDGER_SCHEMA)
    metrics_table = output.table("figures")

    def run_stream(*rows):
        monitoring.track_throughput(
            source.deliver(*rows), metrics_table, progress
        ).awaitTermination()
        return to_multiset(metrics_table.read())

    first_batch = make_ledger_entry(1, "a", "started", 59, rows=7), make_ledger_entry(
        2, "a", "done", 9000, rows=5
    )
    later_hour_metrics = at(9000), 0, 1, 0, 5, 1
    assert run_stream(*first_batch) == to_multiset(
        [(at(0), 1, 0, 0, 0, 1), later_hour_metrics]
    )
    late_entries = (
        make_ledger_entry(4, "a", "failed", 0, "other"),
        make_ledger_entry(5, "b", "done", 1),
        make_ledger_entry(6, None, "done", 0, stage="views"),
    )
    assert run_stream(*first_batch, *late_entries) == to_multiset(
        [(at(0), 1, 1, 1, 0, 2), later_hour_metrics]
    )


def test_stall_alerts_fire_on_event_time_and_clear_on_late_terminal_events(
    inbox, progress, output
):
    source = inbox("entries", LEDGER_SCHEMA)
    open_steps = output.table("open")

    def run_stream(*rows):
        monitoring.track_open_steps(
            source.deliver(*rows), open_steps, output.table("answers"), progress
        ).awaitTermination()
        return sorted(
            row.entry_id for row in open_steps.read().filter("stalled").collect()
        )

    assert (
        run_stream(
            make_ledger_entry(1, None, "started", 10),
            make_ledger_entry(2, "b", "started", 10),
            make_ledger_entry(3, "early", "done", 40),
        )
        == []
    )
    assert run_stream(
        make_ledger_entry(4, "b", "done", 41),
        make_ledger_entry(5, "early", "started", 10),
    ) == [1, 2]
    assert run_stream(
        make_ledger_entry(6, None, "failed", 40),
        make_ledger_entry(2, "b", "started", 10),
    ) == [2]
