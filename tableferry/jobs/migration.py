"""Jobs that migrate entire databases, table folders and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog.model import VIEW, Catalog, of_database
from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.errors import MigrationError
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_by_name, read_table, read_tables
from tableferry.operators.views import create_views, create_view_session
from tableferry.plans import folder_copy, view_stage, work_list
from tableferry.plans.migration import Migration, MigrationOptions
from tableferry.sources.store import Workspace
from tableferry.sources.table_folder import TableFolder

STAR_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)

ACTIVE_TOTALS_VIEWS = {
    "v_active_totals": """
        SELECT merchant_id, currency, trade_name, total FROM v_open_merchants JOIN v_totals USING (merchant_id)""",
    "v_open_merchants": "SELECT merchant_id, trade_name FROM merchants WHERE status = 'active'",
    "v_totals": "SELECT merchant_id, currency, sum(amount) AS total FROM payments GROUP BY merchant_id, currency",
}


def migrate_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full migration of paydesk from its configuration and catalog, and return a per-table report.

    The target starts empty, so its schema is created even if the configuration specifies a data-only migration.
    """
    folder = TableFolder(spark, data_dir)
    options = MigrationOptions(only=paydesk.TABLE_NAMES)
    catalog = Catalog.from_folder(folder).with_settings(migrate_only_data="false")
    return Migration(
        catalog, paydesk.DB_NAME, folder, Workspace(spark, output_dir), options
    ).run()


def plan_work_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write paydesk's work list: one item per selected table, with its fields, exact row count and size."""
    catalog_dfs, row_counts = run_concurrently(
        spark,
        lambda: read_tables(
            spark, data_dir, "job_configs", "catalog_tables", "catalog_columns"
        ),
        lambda: map_concurrently(
            spark, TableFolder(spark, data_dir).count, paydesk.TABLE_NAMES
        ),
    )
    work_table = Workspace(spark, output_dir).table("work_list")
    work_list.plan_work_items(
        *(of_database(df, paydesk.DB_NAME) for df in catalog_dfs),
        row_counts,
        work_table,
    )
    return work_list.read_work_items(work_table).drop("id")


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the requested tables in a folder, and whether each table exists and has rows."""
    table_names = [*STAR_TABLES, "documents", "embeddings", "archive"]
    return folder_copy.discover_tables(TableFolder(spark, data_dir), table_names)


def migrate_table_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy and reconcile a folder of tables without a catalog, applying an exclude list and a table rename."""
    return folder_copy.copy_folder(
        TableFolder(spark, data_dir),
        Workspace(spark, output_dir),
        include=[*STAR_TABLES, "documents", "pages", "archive"],
        exclude=["pages"],
        renames={"orders": "order_heads"},
    )


def migrate_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate paydesk's views over its tables, count their rows, and record any views that fail."""
    views_df = of_database(
        read_table(spark, data_dir, "catalog_tables"), paydesk.DB_NAME
    ).filter(VIEW)
    session, definitions = run_concurrently(
        spark,
        lambda: _create_session_with_tables(spark, data_dir, *paydesk.TABLE_NAMES),
        lambda: dict(views_df.select("table_name", "create_view").collect()),
    )
    failed_views = Workspace(spark, output_dir).table("failed_views")
    return view_stage.migrate_views(
        session, paydesk.DB_NAME, definitions, paydesk.TABLE_NAMES, failed_views
    )


def materialize_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the active merchant totals view, which depends on two other views, as a table."""
    session = _create_session_with_tables(spark, data_dir, "merchants", "payments")
    if errors := {
        name: error
        for name, (error, _) in create_views(session, ACTIVE_TOTALS_VIEWS).items()
        if error
    }:
        raise MigrationError(f"the views could not be created: {errors}")
    return (
        Workspace(spark, output_dir)
        .table("v_active_totals")
        .replace(session.table("v_active_totals"))
    )


def _create_session_with_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> SparkSession:
    session = create_view_session(spark)
    for name, df in read_by_name(session, data_dir, *names).items():
        df.createOrReplaceTempView(name)
    return session
