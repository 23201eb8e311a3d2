"""Static schema definitions for the ``paydesk`` payments database, used by jobs that run without its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tableferry.catalog.describe import describe_tables
from tableferry.catalog.model import of_database
from tableferry.concurrency import run_concurrently
from tableferry.jobs.inputs import read_by_name, read_tables
from tableferry.specs import ColumnSpec, ForeignKey, TableSpec

DB_NAME = "paydesk"
TABLE_NAMES = ("merchants", "agreements", "payments")

MERCHANTS = TableSpec(
    "merchants",
    (
        ColumnSpec("merchant_id", "bigint", nullable=False, auto_increment=True),
        ColumnSpec("parent_id", "bigint"),
        ColumnSpec("trade_name", "varchar(60)", nullable=False),
        ColumnSpec("email", "varchar(120)"),
        ColumnSpec(
            "status",
            "enum('active','paused','closed','on hold (risk)','won''t renew')",
            nullable=False,
        ),
        ColumnSpec("channels", "set('web','point','phone','mail order')"),
        ColumnSpec("founded", "year"),
        ColumnSpec("created_at", "datetime", nullable=False),
        ColumnSpec("site", "geometry"),
        ColumnSpec("about", "text"),
    ),
)

AGREEMENTS = TableSpec(
    "agreements",
    (
        ColumnSpec("merchant_id", "bigint", nullable=False),
        ColumnSpec("agreement_no", "smallint", nullable=False, renamed_to="deal_no"),
        ColumnSpec("title", "varchar(80)", nullable=False),
        ColumnSpec("fee", "decimal(8,2)"),
        # The source type, decimal(65,30), exceeds Spark's maximum decimal precision, so it is transferred as text.
        ColumnSpec("rate", "text"),
        ColumnSpec("starts_on", "date"),
        ColumnSpec("terms", "mediumtext", renamed_to="wording"),
        ColumnSpec("seal", "blob"),
    ),
    renamed_to="merchant_deals",
)

PAYMENTS = TableSpec(
    "payments",
    (
        ColumnSpec("payment_id", "bigint", nullable=False, auto_increment=True),
        ColumnSpec("merchant_id", "bigint", nullable=False),
        ColumnSpec("agreement_no", "smallint"),
        ColumnSpec("referrer_id", "bigint"),
        ColumnSpec("amount", "decimal(10,2)", nullable=False),
        ColumnSpec("currency", "char(3)", nullable=False),
        ColumnSpec("pay_method", "enum('card','wire','cash','point')"),
        ColumnSpec("fx_rate", "double(16,6)"),
        ColumnSpec("trace_no", "bigint unsigned"),
        ColumnSpec("flags", "bit(12)"),
        ColumnSpec("paid_at", "datetime(6)"),
        ColumnSpec("hold_time", "time"),
        ColumnSpec("token", "varbinary(16)"),
        ColumnSpec("memo", "varchar(255)"),
        ColumnSpec("details", "json"),
    ),
)

TABLES = {table.name: table for table in (MERCHANTS, AGREEMENTS, PAYMENTS)}

AGREEMENT_KEY = ("merchant_id", "agreement_no")

# Schema of an agreement record in a bulk-load text file.
AGREEMENT_LINE_SCHEMA = StructType(
    [
        StructField("merchant_id", LongType(), nullable=False),
        StructField("agreement_no", IntegerType(), nullable=False),
        StructField("title", StringType()),
        StructField("fee", DecimalType(12, 2)),
        StructField("rate", StringType()),
        StructField("starts_on", DateType()),
        StructField("terms", StringType()),
        StructField("seal", BinaryType()),
    ]
)

MERCHANT_PARENT = ForeignKey(
    "merchant_parent", "merchants", ("parent_id",), "merchants", ("merchant_id",)
)
AGREEMENT_MERCHANT = ForeignKey(
    "agreement_merchant", "agreements", ("merchant_id",), "merchants", ("merchant_id",)
)
PAYMENT_MERCHANT = ForeignKey(
    "payment_merchant", "payments", ("merchant_id",), "merchants", ("merchant_id",)
)
PAYMENT_REFERRER = ForeignKey(
    "payment_referrer", "payments", ("referrer_id",), "merchants", ("merchant_id",)
)
PAYMENT_AGREEMENT = ForeignKey(
    "payment_agreement", "payments", AGREEMENT_KEY, "agreements", AGREEMENT_KEY
)
FOREIGN_KEYS = (
    MERCHANT_PARENT,
    AGREEMENT_MERCHANT,
    PAYMENT_MERCHANT,
    PAYMENT_REFERRER,
    PAYMENT_AGREEMENT,
)

CLOSED_MERCHANT = "status <=> 'closed'"

# Expressions that identify a row within its merchant, for reports that span all three tables.
ROW_KEYS = {
    "merchants": "bigint(NULL) AS row_key",
    "agreements": "bigint(agreement_no) AS row_key",
    "payments": "payment_id AS row_key",
}


def read_tables_with_specs(
    spark: SparkSession, data_dir: str, with_keys: bool = False
) -> dict[TableSpec, DataFrame]:
    """Read the three paydesk tables, keyed by their specs from the folder's catalog."""

    def load_specs() -> dict[str, TableSpec]:
        names = (
            ["catalog_columns", "catalog_indexes"] if with_keys else ["catalog_columns"]
        )
        catalog_dfs = (
            of_database(df, DB_NAME) for df in read_tables(spark, data_dir, *names)
        )
        return describe_tables(*catalog_dfs, only=TABLE_NAMES)

    specs, tables = run_concurrently(
        spark, load_specs, lambda: read_by_name(spark, data_dir, *TABLE_NAMES)
    )
    return {specs[name]: tables[name] for name in TABLE_NAMES}
