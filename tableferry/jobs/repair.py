"""Jobs that reconcile and repair the payments target after a faulty, interrupted load.

Jobs that modify the target operate on a copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import with_sql_columns, lookup_join
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_table, read_tables
from tableferry.operators import reconcile, values
from tableferry.operators.conform import Conversion
from tableferry.plans import load, merge
from tableferry.sources.store import Workspace

KEY = ["id"]
IDS_PER_RANGE = 1000


def decode_binary_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the target's hex-encoded columns to binary, exactly once."""
    target_df = read_table(spark, data_dir, "target_payments")
    target = Workspace(spark, output_dir).working_copy(target_df, "tables", "payments")
    return merge.decode_binary_columns(target).selectExpr(
        "id", "token", "token_outcome AS outcome"
    )


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts and checksums for each ID range."""
    return reconcile.compare_ranges(
        *_read_expected_and_actual(spark, data_dir), *KEY, IDS_PER_RANGE
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ID whose rows differ between source and target, with the mismatched columns."""
    return reconcile.explain_differences(
        *_read_expected_and_actual(spark, data_dir), KEY
    )


def resume_partial_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the interrupted load by appending rows whose IDs are missing from the target."""
    payments_df, target_df = read_tables(spark, data_dir, "payments", "target_payments")
    output = Workspace(spark, output_dir)
    target = output.working_copy(target_df, "tables", "payments")
    existing_df = target.read()
    quarantine = output.table("quarantine", "payments")
    appended_df = load.append_missing(
        payments_df, paydesk.PAYMENTS, target, quarantine, KEY, as_hex=True
    )
    return with_sql_columns(existing_df, appended="false").unionByName(
        with_sql_columns(appended_df, appended="true")
    )


def repair_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the source into the target, upserting and deleting by ID so that they match."""
    source_df, target_df = _read_expected_and_actual(spark, data_dir)
    output = Workspace(spark, output_dir)
    target = output.working_copy(target_df, "tables", "payments")
    changes_df = merge.repair(
        source_df, target, output.table("displaced", "payments"), KEY
    )
    return with_sql_columns(
        lookup_join(target.read(), changes_df, KEY), outcome="coalesce(outcome, 'kept')"
    )


def _read_expected_and_actual(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the expected target rows, and the actual target rows with their hex columns decoded."""
    payments_df, target_df = read_tables(spark, data_dir, "payments", "target_payments")
    expected_df = Conversion(
        payments_df, paydesk.PAYMENTS, preset=target_df.schema
    ).accepted()
    return expected_df, values.decode_hex_columns(target_df).select(*target_df.columns)
