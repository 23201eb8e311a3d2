"""Load bulk-load (COPY) text into typed tables, line by line or in all-or-nothing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.concurrency import run_concurrently
from tableferry.frames import aggregate, with_sql_columns, lookup_join, materialise
from tableferry.functions.sql import name_list, quoted
from tableferry.sources.copy_files import decode_lines, get_valid_rows
from tableferry.sources.store import StoredTable


def load_lines(
    lines: DataFrame,
    schema: StructType,
    target: StoredTable,
    quarantine: StoredTable,
    line_id: str | None = None,
) -> None:
    """Overwrite ``target`` with the valid lines and ``quarantine`` with the malformed or wrongly typed ones.

    ``lines`` is any DataFrame with a ``line`` column, such as ``copy_files.read_lines`` returns for a folder.
    If ``line_id`` names an ID column, redelivered lines are deduplicated and the ID is kept in the target.
    Duplicates are detected from the IDs alone, and each line is decoded once.
    """
    if line_id:
        id_counts = aggregate(lines, [line_id], _copies="count(*)")
        duplicate_ids = materialise(
            id_counts.filter("_copies > 1").drop("_copies"), "repeated-lines"
        )
        unique_lines, duplicate_lines = (
            lookup_join(lines, duplicate_ids, [line_id], how)
            for how in ("anti", "semi")
        )
        lines = unique_lines.unionByName(duplicate_lines.distinct())
    rejection_expr = f"if(error IS NULL, NULL, struct({name_list(lines.columns)}, error)) AS _refusal"
    decoded_df = decode_lines(lines, schema).selectExpr(
        *([quoted(line_id)] if line_id else []), "record.*", rejection_expr
    )
    quarantine.replace(
        target.replace_with_unmarked(decoded_df, "_refusal").select("_refusal.*")
    )


def load_batches(
    lines: DataFrame, schema: StructType, target: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Load batches of ``batch_id, line_id, line``, rejecting an entire batch if any of its lines is invalid.

    The target stores each row's batch ID, so reruns are idempotent. All lines of rejected batches are written to
    ``quarantine`` for retry. Returns one summary row per batch, including its row count in the target.
    """
    decoded_df = decode_lines(lines, schema)
    batch_stats = aggregate(
        decoded_df.select("batch_id", "line_id", "error").distinct(),
        ["batch_id"],
        line_count="count(*)",
        bad_lines="count(error)",
        first_bad_line="min(line_id) FILTER (WHERE error IS NOT NULL)",
        committed="count(error) = 0",
    )
    batch_results = materialise(batch_stats, "batch-verdicts")
    batches_to_load = batch_results.filter("committed").select("batch_id")
    if target.exists():
        batches_to_load = lookup_join(
            batches_to_load,
            target.read().select("batch_id").distinct(),
            ["batch_id"],
            "anti",
        )

    def decode_batches(batches: DataFrame) -> DataFrame:
        return decode_lines(
            lookup_join(
                lines, batches.select("batch_id"), ["batch_id"], "semi"
            ).distinct(),
            schema,
        )

    rejected_lines = decode_batches(batch_results.filter("NOT committed")).drop(
        "record"
    )
    if quarantine.exists():
        unretried_lines = lookup_join(
            quarantine.read(), batch_results.select("batch_id"), ["batch_id"], "anti"
        )
        rejected_lines = rejected_lines.unionByName(unretried_lines)
    run_concurrently(
        target.spark,
        lambda: target.append(
            get_valid_rows(decode_batches(batches_to_load), "batch_id", "line_id")
        ),
        lambda: quarantine.replace(rejected_lines),
    )
    loaded_counts = aggregate(target.read(), ["batch_id"], rows_loaded="count(*)")
    return with_sql_columns(
        lookup_join(batch_results, loaded_counts, ["batch_id"]),
        rows_loaded="coalesce(rows_loaded, 0)",
    )
