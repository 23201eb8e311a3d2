"""Upsert bulk-load lines into a table, handling late, duplicate and out-of-order lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableferry.concurrency import run_concurrently
from tableferry.frames import with_sql_columns
from tableferry.operators.keys import greatest_per_key
from tableferry.sources.copy_files import (
    get_invalid_lines,
    decode_lines,
    get_valid_rows,
)
from tableferry.sources.store import IdempotencyKey, StoredTable
from tableferry.streaming.runner import CheckpointConfig, start_query

VERSION_ORDER = ("sent_at", "line_id")

# Compact the table once its deltas reach this fraction of the base data size.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class UpsertedTable:
    """A merge-on-read table holding the latest row for each key, with the key's version count in ``versions``.

    Rewriting a large table for every small batch would be too expensive. Each batch's latest rows are therefore
    appended as a delta and merged on read, until the deltas are large enough to make compaction worthwhile.
    """

    stored: StoredTable
    key: Sequence[str]
    order: Sequence[str] = VERSION_ORDER

    def create(self, updates_df: DataFrame) -> None:
        """Create the table if it doesn't exist, using the schema of ``updates_df`` plus a ``versions`` column."""
        self.stored.create(with_sql_columns(updates_df, versions="1L").schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.stored.read()
        return self._folded(df) if len(self.stored.data_paths()) > 1 else df

    def upsert(self, updates_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Upsert row versions, which must be new to the table, and compact it if needed."""
        self.stored.append(
            self._folded(with_sql_columns(updates_df, versions="1L")), idempotency_key
        )
        base_size, *delta_sizes = self.stored.data_sizes()
        if delta_sizes and sum(delta_sizes) >= COMPACTION_RATIO * base_size:
            self.stored.replace(self.read())

    def _folded(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self.key, self.order, versions="sum(versions)")


def upsert_stream(
    lines_df: DataFrame,
    schema: StructType,
    target: UpsertedTable,
    quarantine: StoredTable,
    config: CheckpointConfig,
) -> StreamingQuery:
    """Upsert a stream of ``line_id, sent_at, line``, using the query's state to deduplicate on ``line_id``."""
    target.create(get_valid_rows(decode_lines(lines_df, schema), *target.order))

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        decoded_df = decode_lines(batch_df, schema).persist()
        try:
            # Spark commits state while computing a batch, so compute it exactly once before the two writes.
            decoded_df.count()
            run_concurrently(
                quarantine.spark,
                lambda: quarantine.append(
                    get_invalid_lines(decoded_df), idempotency_key
                ),
                lambda: target.upsert(
                    get_valid_rows(decoded_df, *target.order), idempotency_key
                ),
            )
        finally:
            decoded_df.unpersist()

    return start_query(lines_df.dropDuplicates(["line_id"]), process_batch, config)
