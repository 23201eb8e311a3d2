"""Write and read the target's bulk-load (COPY) text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.frames import with_sql_columns, lookup_join, union_with_label
from tableferry.functions.temporal import ZERO_DATES
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table, read_tables
from tableferry.plans import bulk_load, merge
from tableferry.sources.copy_files import (
    CopyTextTable,
    get_invalid_lines,
    decode_lines,
    encode_rows,
    get_valid_rows,
)
from tableferry.sources.store import Workspace


def export_copy_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each paydesk table to a folder of COPY text files, and return the written lines."""
    tables = read_by_name(spark, data_dir, *paydesk.TABLE_NAMES)
    workspace = Workspace(spark, output_dir)

    def export_table(name: str) -> DataFrame:
        return CopyTextTable(spark, workspace.location(name)).replace(
            encode_rows(tables[name], paydesk.TABLES[name])
        )

    return union_with_label(map_concurrently(spark, export_table, tables))


def copy_text_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five columns of merchants as COPY text, preserving NUL characters, and read them back."""
    merchants = read_table(spark, data_dir, "merchants")
    exported = merchants.select("merchant_id", "trade_name", "email", "site", "about")
    workspace = Workspace(spark, output_dir)
    copy_table = CopyTextTable(spark, workspace.location("merchants"))
    decoded = decode_lines(
        copy_table.replace(encode_rows(exported, paydesk.MERCHANTS, keep_nul=True)),
        exported.schema,
    )
    workspace.table("quarantine").replace(get_invalid_lines(decoded))
    restored = get_valid_rows(
        with_sql_columns(decoded, line_bytes="bigint(octet_length(line))"), "line_bytes"
    )
    return restored.select(*exported.columns, "line_bytes")


def load_copy_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse copy_lines into typed agreements, quarantining each line that is malformed or has a type error."""
    lines = read_table(spark, data_dir, "copy_lines")
    workspace = Workspace(spark, output_dir)
    target = workspace.table("tables", "agreements")
    quarantine = workspace.table("quarantine")
    bulk_load.load_lines(
        lines, paydesk.AGREEMENT_LINE_SCHEMA, target, quarantine, line_id="line_id"
    )
    return target.read().unionByName(
        quarantine.read().select("line_id", "error"), allowMissingColumns=True
    )


def load_batches_atomically(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load copy_lines in atomic batches, and report the impact of each rejected batch."""
    workspace = Workspace(spark, output_dir)
    return bulk_load.load_batches(
        read_table(spark, data_dir, "copy_lines"),
        paydesk.AGREEMENT_LINE_SCHEMA,
        workspace.table("tables", "agreements"),
        workspace.table("refused_batches"),
    )


def upsert_copy_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert copy_lines into a copy of agreements to catch up before cutover, keeping the latest version per key."""
    agreements, lines = read_tables(spark, data_dir, "agreements", "copy_lines")
    workspace = Workspace(spark, output_dir)
    merge_key = paydesk.AGREEMENT_KEY
    decoded = decode_lines(lines, paydesk.AGREEMENT_LINE_SCHEMA)
    target, _ = run_concurrently(
        spark,
        lambda: workspace.working_copy(agreements, "tables", "agreements"),
        lambda: workspace.table("quarantine").replace(
            get_invalid_lines(decoded).distinct()
        ),
    )
    # The table stores dates as strings in the source's format.
    date_string_expr = f"if(starts_on_zero, '{ZERO_DATES[0]}', string(starts_on))"
    updates = with_sql_columns(
        get_valid_rows(decoded, "sent_at", "line_id"), starts_on=date_string_expr
    )
    latest_updates = merge.upsert(
        updates, target, merge_key, order=["sent_at", "line_id"]
    )
    merged = lookup_join(
        target.read(),
        latest_updates.select(*merge_key, "outcome", "line_id"),
        merge_key,
    )
    return with_sql_columns(merged, outcome="coalesce(outcome, 'kept')")
