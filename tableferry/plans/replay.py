"""Recover quarantined rows by widening target column types or correcting values, without rereading the source."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.concurrency import run_concurrently
from tableferry.errors import ReconciliationError
from tableferry.functions.sql import is_in, literal, quoted
from tableferry.functions.text import ascii_lower
from tableferry.operators.conform import Conversion, Correction
from tableferry.plans.load import identity_column, store_identity_value, write_counted
from tableferry.sources.store import StagedWrite, StoredTable
from tableferry.specs import ColumnSpec, TableSpec

# Maps a regex matching a full type declaration to its replacement type.
DEFAULT_WIDENINGS = {
    r"varchar(?![a-z]).*": "text",
    r"bigint\b.* (unsigned|zerofill)\b.*": "decimal(20,0)",
}

_WRITER = "replay"


def likely_enum_member(column: ColumnSpec, value: str) -> str:
    """Build SQL that corrects an invalid enum value to the first match, ignoring surrounding spaces and ASCII case."""
    members = column.declaration.members
    if column.declaration.base != "enum" or not members:
        return value
    branches = " ".join(
        f"WHEN {ascii_lower(f'trim({member})')} THEN {member}"
        for member in map(literal, members)
    )
    match_expr = (
        f"CASE {ascii_lower(f'trim({value})')} {branches} ELSE string({value}) END"
    )
    return f"if({is_in(f'string({value})', members)}, string({value}), {match_expr})"


def widened(table: TableSpec, widenings: Mapping[str, str]) -> TableSpec:
    """Return the table spec with each declared type widened by the first matching pattern (case-insensitive)."""

    def widen_column(column: ColumnSpec) -> ColumnSpec:
        matches = (
            new
            for pattern, new in widenings.items()
            if re.fullmatch(pattern, column.declared, re.IGNORECASE)
        )
        return replace(column, declared=next(matches, column.declared))

    return replace(table, columns=tuple(map(widen_column, table.columns)))


def replay_quarantine(
    table: TableSpec,
    target: StoredTable,
    quarantine: StoredTable,
    corrections: Sequence[Correction] = (),
) -> None:
    """Revalidate quarantined rows against the declared types of ``table`` and move the valid ones to the target.

    The target's columns are migrated to their new types first. Rows that still fail stay in quarantine uncorrected,
    with their remaining rejection reasons. The commit that appends to the target also records the staged quarantine
    folder, so a rerun after an interruption publishes that same folder and no row is lost or duplicated.
    """
    _publish_quarantine(target, quarantine)
    quarantined_df = quarantine.read().drop(quarantine.schema.names[-1])
    conversion = Conversion(quarantined_df, table, corrections=corrections)
    _migrate_column_types(target, conversion.accepted().schema)
    (
        (staged_accepted, accepted_count),
        (staged_rejected, rejected_count),
        total_count,
    ) = run_concurrently(
        target.spark,
        lambda: write_counted(conversion.accepted(), target),
        lambda: write_counted(conversion.rejected(), quarantine),
        quarantined_df.count,
    )
    if accepted_count + rejected_count != total_count:
        raise ReconciliationError(
            f"{total_count} rows of {table.name} were held, but {accepted_count} passed and {rejected_count} didn't"
        )
    if accepted_count:
        previous_properties = target.properties
        target.publish(
            staged_accepted,
            replace=False,
            delivery=target.next_delivery(_WRITER),
            next_quarantine=staged_rejected.folder,
            recovered=[
                *previous_properties.get("recovered", []),
                staged_accepted.folder,
            ],
            loaded_rows=previous_properties.get("loaded_rows", 0) + accepted_count,
            rejected_rows=rejected_count,
        )
        _publish_quarantine(target, quarantine)
    else:
        quarantine.publish(staged_rejected, replace=True)
    store_identity_value(
        target, identity_column(table, quarantined_df.columns, target.schema.names)
    )


def recovered_rows(target: StoredTable) -> DataFrame:
    """Return the rows appended to the target by quarantine replays."""
    return target.read(target.properties.get("recovered", []))


def _publish_quarantine(target: StoredTable, quarantine: StoredTable) -> None:
    pending_key = quarantine.next_delivery(_WRITER)
    if target.holds(pending_key):
        folder = target.properties["next_quarantine"]
        quarantine.publish(
            StagedWrite(folder, quarantine.read([folder])),
            replace=True,
            delivery=pending_key,
        )


def _migrate_column_types(target: StoredTable, schema: StructType) -> None:
    """Rewrite the table if a column type has changed. Fail if a cast would alter any value."""
    columns = []
    for old_field, new_field in zip(target.schema, schema, strict=True):
        value = quoted(old_field.name)
        if old_field.dataType != new_field.dataType:
            cast_expr = f"try_cast({value} AS {new_field.dataType.simpleString()})"
            error_message = literal(
                f"the new type of {old_field.name} doesn't hold its values"
            )
            is_lossless = f"try_cast({cast_expr} AS {old_field.dataType.simpleString()}) <=> {value}"
            value = f"if({is_lossless}, {cast_expr}, raise_error({error_message}))"
        columns.append(F.expr(value).alias(old_field.name, metadata=old_field.metadata))
    if target.schema.simpleString() != schema.simpleString():
        target.replace(target.read().select(columns), indexes=[])
