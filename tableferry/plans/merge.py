"""Update a loaded table. Each change is published atomically, so an interruption never leaves a partial update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.concurrency import run_concurrently
from tableferry.errors import ReconciliationError
from tableferry.frames import with_sql_columns, lookup_join, materialise
from tableferry.functions.sql import quoted
from tableferry.operators import keys, reconcile, values
from tableferry.sources.store import IdempotencyKey, StagedWrite, StoredTable

BINARY_DECODING = IdempotencyKey("binary decoding")


def decode_binary_columns(table: StoredTable) -> DataFrame:
    """Decode the table's hex-encoded binary columns and return the updated table.

    An idempotency key is committed with the data, so bytes that happen to look like hex are never decoded twice.
    """
    return table.replace(values.decode_hex_columns(table.read()), BINARY_DECODING)


def repair(
    source: DataFrame, target: StoredTable, archive: StoredTable, key_cols: list[str]
) -> DataFrame:
    """Sync the target with a source that has the same columns, changing only the keys whose rows differ.

    The target's previous rows for those keys are appended to ``archive``. The merged table is published only if its
    checksum matches the source. Returns the changed keys with their ``outcome``: inserted, replaced or deleted.
    """
    target_df = target.read()
    outcome_expr = "CASE verdict WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'deleted' ELSE 'replaced' END AS outcome"
    diff_df = reconcile.find_differing_keys(source, target_df, key_cols)
    changes_df = materialise(
        diff_df.selectExpr(*map(quoted, key_cols), outcome_expr), "repairs"
    )
    changed_keys_df = changes_df.drop("outcome")

    def write_merged() -> tuple[StagedWrite, tuple[int, str]]:
        staged = target.draft(
            lookup_join(target_df, changed_keys_df, key_cols, "anti").unionByName(
                lookup_join(source, changed_keys_df, key_cols, "semi")
            )
        )
        return staged, reconcile.table_checksum(staged.rows)

    (staged_merge, actual_checksum), staged_archive, expected_checksum = (
        run_concurrently(
            target.spark,
            write_merged,
            lambda: archive.draft(
                lookup_join(target_df, changed_keys_df, key_cols, "semi")
            ),
            lambda: reconcile.table_checksum(source),
        )
    )
    if actual_checksum != expected_checksum:
        raise ReconciliationError(
            f"the repair of {target.path} does not equal its source"
        )
    # Key on the version being replaced, so a retry after a failure between the two commits archives rows only once.
    idempotency_key = IdempotencyKey(f"repair of {target.path}", target.version)
    if not archive.holds(idempotency_key):
        archive.publish(staged_archive, replace=False, delivery=idempotency_key)
    target.publish(staged_merge, replace=True)
    return changes_df


def upsert(
    updates_df: DataFrame,
    target: StoredTable,
    key_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert the latest record for each key in ``updates_df``, replacing all target rows with that key.

    ``updates_df`` must have non-null keys, the target's columns and the ``order`` columns. Returns the upserted
    records with their ``outcome``: updated or inserted.
    """
    target_df = target.read()
    existing_keys_df = (
        target_df.selectExpr(*map(quoted, key_cols))
        .distinct()
        .selectExpr("*", "'updated' AS outcome")
    )
    latest_df = lookup_join(
        keys.greatest_per_key(updates_df, key_cols, order), existing_keys_df, key_cols
    )
    upserts_df = materialise(
        with_sql_columns(latest_df, outcome="coalesce(outcome, 'inserted')"), "winners"
    )
    unchanged_df = lookup_join(
        target_df, upserts_df.selectExpr(*map(quoted, key_cols)), key_cols, "anti"
    )
    target.replace(
        unchanged_df.unionByName(upserts_df.selectExpr(*map(quoted, target_df.columns)))
    )
    return upserts_df
