"""Convert and load the rows of individual tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.catalog.describe import describe_tables
from tableferry.catalog.model import of_database
from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.frames import with_sql_columns, observe_metrics, union_with_label
from tableferry.functions.sql import literal
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_table, read_tables
from tableferry.operators import conform, identity
from tableferry.plans import load
from tableferry.sources.store import Workspace
from tableferry.specs import TableSpec


def load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payments into a typed target, quarantining the rows it would reject, and return the target."""
    workspace = Workspace(spark, output_dir)
    target = workspace.table("tables", "payments")
    payments = read_table(spark, data_dir, "payments")
    load.load_table(
        payments, paydesk.PAYMENTS, target, workspace.table("quarantine", "payments")
    )
    return target.read()


def migrate_data_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payments by column position into a table with the target_payments schema, and set its identity value."""
    payments, target_template = read_tables(
        spark, data_dir, "payments", "target_payments"
    )
    workspace = Workspace(spark, output_dir)
    target = workspace.table("tables", "payments")
    target.create(target_template.schema)
    identity_value = load.load_data_only(
        payments, paydesk.PAYMENTS, target, workspace.table("quarantine", "payments")
    )
    return with_sql_columns(
        target.read(), identity_value=f"bigint({literal(identity_value)})"
    )


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each paydesk table into valid and rejected rows, and return the rejected rows with all their reasons."""
    tables = paydesk.read_tables_with_specs(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def split_table(table: TableSpec) -> DataFrame:
        quarantine = workspace.table("quarantine", table.name)
        load.load_table(
            tables[table], table, workspace.table("tables", table.name), quarantine
        )
        return quarantine.read().selectExpr(
            "merchant_id", paydesk.ROW_KEYS[table.name], "reasons"
        )

    return union_with_label(
        {
            table.name: rejected
            for table, rejected in map_concurrently(spark, split_table, tables).items()
        }
    )


def fit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each paydesk column that don't fit its target type."""
    tables = paydesk.read_tables_with_specs(spark, data_dir)
    return union_with_label(
        {
            table.name: conform.count_type_violations(df, table)
            for table, df in tables.items()
        }
    )


def conform_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform agreements to its target names and types, preserving comments and flagging values lost in the cast."""
    agreements, tables, columns = read_tables(
        spark, data_dir, "agreements", "catalog_tables", "catalog_columns"
    )
    table_filter = f"db_name = '{paydesk.DB_NAME}' AND table_name = 'agreements'"
    table_comment, comments = run_concurrently(
        spark,
        lambda: next(
            (row.table_comment for row in tables.filter(table_filter).collect()), None
        ),
        lambda: dict(
            columns.filter(table_filter)
            .select("column_name", "column_comment")
            .collect()
        ),
    )
    column_specs = tuple(
        replace(column, comment=comments.get(column.name))
        for column in paydesk.AGREEMENTS.columns
    )
    table = replace(paydesk.AGREEMENTS, columns=column_specs)
    target = Workspace(spark, output_dir).table("tables", table.target_name)
    return target.replace(
        conform.Conversion(agreements, table).forced(), comment=table_comment
    )


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing columns to a four-column payments feed, filled with their declared defaults."""
    payments, columns = read_tables(spark, data_dir, "payments", "catalog_columns")
    table = describe_tables(of_database(columns, paydesk.DB_NAME), only=["payments"])[
        "payments"
    ]
    missing_columns = "currency string, fx_rate double, flags string, hold_time string, memo string, paid_at timestamp_ntz"
    feed = payments.select("payment_id", "merchant_id", "amount", "pay_method")
    return conform.apply_defaults(feed, table, StructType.fromDDL(missing_columns))


def identity_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each paydesk sequence must resume, and how many rows still need an id."""
    tables = paydesk.read_tables_with_specs(spark, data_dir)
    return union_with_label(
        {table.name: identity.sequence_state(df, table) for table, df in tables.items()}
    )


def assign_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing payment ids sequentially after the current maximum, and store the new high-water mark."""
    order_by = ["paid_at", "merchant_id", "amount"]
    payments_with_ids = identity.assign_identity(
        read_table(spark, data_dir, "payments"), "payment_id", order_by
    )
    observed_df, observation = observe_metrics(
        payments_with_ids, identity_value="max(payment_id)"
    )
    target = Workspace(spark, output_dir).table("tables", "payments")
    staged = target.draft(observed_df)
    target.publish(
        staged, replace=True, identity_column="payment_id", **observation.get
    )
    return staged.rows.select("payment_id", "assigned", *order_by)
