"""Data quality audits for paydesk values that need review before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tableferry.frames import union_with_label
from tableferry.functions import geometry
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table
from tableferry.operators import profiles, values
from tableferry.sources.store import Workspace

DATE_COLUMNS = {
    "merchants": "created_at",
    "agreements": "starts_on",
    "payments": "paid_at",
}


def zero_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the strings in each date column as valid, zero, partially zero, impossible or malformed."""
    tables = read_by_name(spark, data_dir, *DATE_COLUMNS)
    return union_with_label(
        {
            name: profiles.audit_dates(df, DATE_COLUMNS[name])
            for name, df in tables.items()
        }
    )


def text_hazard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per text column, the values that loading would alter or that would corrupt unescaped delimited text."""
    tables = read_by_name(spark, data_dir, *paydesk.TABLE_NAMES, "documents")
    return union_with_label(
        {name: profiles.audit_text(df) for name, df in tables.items()}
    )


def narrow_wide_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rates from precision 65 to 38 where the conversion is lossless, and flag the rest."""
    rates = read_table(spark, data_dir, "agreements").select(
        "merchant_id", "agreement_no", "rate"
    )
    return values.narrow_decimals(
        rates, "rate", DecimalType(38, 18), result="narrow_rate"
    )


def convert_long_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hold times, which may be negative or exceed a day, into seconds."""
    hold_times = (
        read_table(spark, data_dir, "payments")
        .select("payment_id", "hold_time")
        .filter("hold_time IS NOT NULL")
    )
    return values.convert_long_times(hold_times, "hold_time", result="hold_seconds")


def split_set_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each merchant's channels into declared and unknown members."""
    members = paydesk.MERCHANTS.column("channels").declaration.members
    split_df = values.split_set(
        read_table(spark, data_dir, "merchants"), "channels", members
    )
    return split_df.select("merchant_id", "members", "unknown_members")


def check_json_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each payment's details under strict JSON validation, and quarantine the invalid rows."""
    payments = read_table(spark, data_dir, "payments").filter("details IS NOT NULL")
    Workspace(spark, output_dir).table("quarantine", "payments").replace(
        values.invalid_json(payments, "details")
    )
    return values.classify_json(payments, "details").select("payment_id", "json_kind")


def geometry_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each merchant's site geometry, and compute its bounding box as a substitute for a spatial index."""
    sites = read_table(spark, data_dir, "merchants").filter("site IS NOT NULL")
    return sites.select(
        "merchant_id", geometry.geometry_bounds("site").alias("box")
    ).select("merchant_id", "box.*")
