"""Load tables incrementally as their export files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry.concurrency import run_concurrently
from tableferry.frames import lookup_join, materialise, materialise_measuring
from tableferry.functions.sql import quoted
from tableferry.operators.conform import Conversion
from tableferry.operators.references import key_values, split_orphans
from tableferry.plans.load import load_table
from tableferry.sources.store import (
    Change,
    IdempotencyKey,
    StoredTable,
    write_and_publish_changes,
)
from tableferry.specs import ForeignKey, TableSpec
from tableferry.streaming.runner import CheckpointConfig, start_query


def load_stream(
    stream_df: DataFrame,
    table: TableSpec,
    target: StoredTable,
    quarantine: StoredTable,
    config: CheckpointConfig,
) -> StreamingQuery:
    """Convert or quarantine each incoming row exactly once. The streaming equivalent of ``plans.load.load_table``."""
    conversion = Conversion(stream_df, table)
    target.create(conversion.accepted().schema)
    quarantine.create(conversion.rejected().schema)

    def process_batch(batch_df: DataFrame, delivery: IdempotencyKey) -> None:
        load_table(batch_df, table, target, quarantine, delivery=delivery)

    return start_query(stream_df, process_batch, config)


class ParentChildTables(NamedTuple):
    """The parent and child target tables, plus the ``held`` table that buffers orphans until their parent arrives."""

    parents: StoredTable
    children: StoredTable
    held: StoredTable


def load_parent_child_streams(
    parents: DataFrame,
    children: DataFrame,
    key: ForeignKey,
    tables: ParentChildTables,
    config: CheckpointConfig,
) -> StreamingQuery:
    """Load a parent and a child stream together, buffering each child row until its parent row has been loaded.

    Orphans are buffered in a table rather than in stream-stream join state, so they can be inspected and the
    rows of a hot key are not confined to one partition.
    """
    tables.parents.create(parents.schema)
    tables.children.create(children.schema)
    tables.held.create(children.schema)

    def process_batch(batch_df: DataFrame, delivery: IdempotencyKey) -> None:
        side_dfs = (
            batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("parent", "child")
        )
        load_batch_holding_orphans(*side_dfs, key, tables, delivery)

    combined_df = parents.selectExpr("struct(*) AS parent").unionByName(
        children.selectExpr("struct(*) AS child"), allowMissingColumns=True
    )
    return start_query(combined_df, process_batch, config)


def load_batch_holding_orphans(
    parents: DataFrame,
    children: DataFrame,
    key: ForeignKey,
    tables: ParentChildTables,
    delivery: IdempotencyKey,
) -> None:
    """Process one micro-batch of :func:`load_parent_child_streams`.

    Loaded parents are joined only to the new child keys, and buffered orphans only to the new parent keys. Both key
    sets are materialised first, so Spark can tell when they are small and scan the tables' key columns without a
    shuffle, skipping files outside the key range. Only buffer folders that release a row are rewritten.
    """
    spark = parents.sparkSession
    child_columns = key.child_columns
    (parent_keys, parent_bounds), (child_keys, child_bounds) = run_concurrently(
        spark,
        lambda: _distinct_keys_with_bounds(parents, key.parent_columns),
        lambda: _distinct_keys_with_bounds(children, child_columns),
    )
    loaded_keys = key_values(tables.parents.read(), key.parent_columns).filter(
        F.col("key_1").between(*child_bounds)
    )
    buffered_keys = tables.held.read_with_folder(*child_columns).filter(
        F.expr(quoted(child_columns[0])).between(*parent_bounds)
    )
    matched_keys = lookup_join(loaded_keys, child_keys, child_keys.columns, "semi")
    released_keys = lookup_join(buffered_keys, parent_keys, child_columns, "semi")
    missing_keys, affected_folders = run_concurrently(
        spark,
        lambda: materialise(
            lookup_join(
                child_keys,
                matched_keys.union(parent_keys).distinct(),
                child_keys.columns,
                "anti",
            ),
            "awaited-keys",
        ),
        lambda: [
            folder for (folder,) in released_keys.select("_folder").distinct().collect()
        ],
    )
    valid_df, orphans_df = split_orphans(children, key, missing_keys)
    remaining_orphans_df, released_df = split_orphans(
        tables.held.read(affected_folders), key, parent_keys
    )
    changes = Change(tables.parents, parents), Change(
        tables.children, valid_df.unionByName(released_df)
    )
    write_and_publish_changes(delivery, *changes, Change(tables.held, orphans_df))
    if affected_folders:
        tables.held.publish(
            tables.held.draft(remaining_orphans_df), replace=affected_folders
        )


def _distinct_keys_with_bounds(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return a batch's materialised distinct keys, with the minimum and maximum of the first key column."""
    keys = key_values(df, columns).distinct()
    materialised_keys, bounds = materialise_measuring(
        keys, "batch-keys", low="min(key_1)", high="max(key_1)"
    )
    return materialised_keys, [
        F.lit(bounds[bound]).cast(keys.schema["key_1"].dataType)
        for bound in ("low", "high")
    ]
