"""Load a source table into its target, quarantining the rows that the target would reject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tableferry.concurrency import run_concurrently
from tableferry.errors import ReconciliationError
from tableferry.frames import lookup_join, observe_metrics
from tableferry.functions.sql import quoted
from tableferry.operators import identity, reconcile, values
from tableferry.operators.conform import Conversion
from tableferry.sources.store import IdempotencyKey, StagedWrite, StoredTable
from tableferry.specs import TableSpec

FULL_LOAD = IdempotencyKey("full load")

# Target table properties that hold cumulative row counts across all loads.
COUNTS = ("source_rows", "loaded_rows", "rejected_rows")


def load_table(
    source: DataFrame,
    table: TableSpec,
    target: StoredTable,
    quarantine: StoredTable,
    *,
    delivery: IdempotencyKey = FULL_LOAD,
    by_position: bool = False,
    verify_content: bool = False,
) -> None:
    """Append converted rows to the target and rejected rows, unchanged, to the quarantine.

    Nothing is published unless the two row counts sum to the source count. With ``verify_content``, the written
    rows are also read back and verified by checksum. With ``by_position``, the target must exist and its schema
    supplies the column names and types. The load is skipped if the idempotency key ``delivery`` is already
    committed to the target.
    """
    if target.holds(delivery):
        return
    target_schema = target.schema if by_position else None
    # Collect the source row count and maximum ID in the same scan that writes the target.
    observed_df, source_metrics = observe_metrics(source, rows="count(*)")
    converted_df = Conversion(observed_df, table, target_schema).accepted()
    id_column = identity_column(table, source.columns, converted_df.columns)
    converted_df, id_metrics = observe_metrics(
        converted_df,
        largest=f"max(try_cast({quoted(id_column) if id_column else 'NULL'} AS long))",
    )
    write_fn = write_verified if verify_content else write_counted
    (staged_load, loaded_count), (staged_rejects, rejected_count) = run_concurrently(
        target.spark,
        lambda: write_fn(converted_df, target),
        lambda: write_counted(
            Conversion(source, table, target_schema).rejected(), quarantine
        ),
    )
    source_count = source_metrics.get["rows"]
    if loaded_count + rejected_count != source_count:
        raise ReconciliationError(
            f"{table.name} has {source_count} rows, but {loaded_count} were loaded and {rejected_count} rejected"
        )
    # Publish the target last, so its idempotency key is only committed once everything else is complete.
    if not quarantine.holds(delivery):
        quarantine.publish(staged_rejects, replace=False, delivery=delivery)
    previous_properties = target.properties
    counts = zip(COUNTS, (source_count, loaded_count, rejected_count))
    totals = {name: previous_properties.get(name, 0) + count for name, count in counts}
    identity_properties = updated_identity_properties(
        previous_properties, id_column, id_metrics.get["largest"]
    )
    target.publish(
        staged_load, replace=False, delivery=delivery, **totals, **identity_properties
    )


def identity_column(
    table: TableSpec, source_names: Sequence[str], target_names: Sequence[str]
) -> str | None:
    """Return the target column at the position of the table's auto-increment column, if any."""
    return (
        dict(zip(source_names, target_names)).get(table.identity.name)
        if table.identity
        else None
    )


def updated_identity_properties(
    before: Mapping[str, Any], column: str | None, largest: int | None
) -> dict[str, Any]:
    """Return the identity high-water mark properties after appending rows with IDs up to ``largest``."""
    candidates = [
        value for value in (before.get("identity_value"), largest) if value is not None
    ]
    return (
        {"identity_column": column, "identity_value": max(candidates)}
        if candidates
        else {}
    )


def load_data_only(
    source: DataFrame, table: TableSpec, target: StoredTable, quarantine: StoredTable
) -> int | None:
    """Load an existing target by column position, preserving its schema, and return its identity value."""
    load_table(source, table, target, quarantine, by_position=True)
    return store_identity_value(
        target, identity_column(table, source.columns, target.schema.names)
    )


def store_identity_value(target: StoredTable, column: str | None) -> int | None:
    """Store the column's maximum, including rows from other writers, in the ``identity_value`` property."""
    high_water_mark = (
        identity.get_high_water_mark([(target.read(), [column])]) if column else None
    )
    if high_water_mark != target.properties.get("identity_value"):
        target.set_properties(identity_column=column, identity_value=high_water_mark)
    return high_water_mark


def append_missing(
    source: DataFrame,
    table: TableSpec,
    target: StoredTable,
    quarantine: StoredTable,
    key: list[str],
    as_hex: bool,
) -> DataFrame:
    """Resume an interrupted load: append, by column position, the valid rows whose ``key`` is not in the target.

    Existing rows are neither validated nor rewritten. Set ``as_hex`` if the target's binary columns are still
    hex-encoded. Returns the appended rows, read back from storage.
    """
    conversion = Conversion(source, table, target.schema)
    existing_keys_df = target.read().selectExpr(*map(quoted, key)).distinct()
    missing_df = lookup_join(conversion.accepted(), existing_keys_df, key, "anti")
    staged, _ = run_concurrently(
        target.spark,
        lambda: target.draft(
            values.encode_hex_columns(missing_df) if as_hex else missing_df
        ),
        lambda: quarantine.replace(conversion.rejected()),
    )
    target.publish(staged, replace=False)
    return staged.rows


def write_counted(rows: DataFrame, table: StoredTable) -> tuple[StagedWrite, int]:
    """Stage a write and count its rows in the same pass."""
    observed_df, metrics = observe_metrics(rows, row_count="count(*)")
    return table.draft(observed_df), metrics.get["row_count"]


def write_verified(rows: DataFrame, table: StoredTable) -> tuple[StagedWrite, int]:
    """Stage a write, read it back to verify its checksum, and return it with its row count.

    The input checksum is computed during the write, so the source is scanned only once.
    """
    observed_df, metrics = observe_metrics(
        reconcile.with_row_hashes(rows), checksum=reconcile.checksum_expr()
    )
    staged = table.draft(observed_df.drop(*reconcile.HASH_COLUMNS))
    row_count, checksum = reconcile.table_checksum(staged.rows)
    if checksum != metrics.get["checksum"]:
        raise ReconciliationError(
            f"the rows written to {table.path} differ from those that were sent"
        )
    return staged, row_count
