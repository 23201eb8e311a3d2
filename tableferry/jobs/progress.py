"""Jobs that use the run ledger to report progress, remaining work and load time forecasts across databases."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog.model import BASE_TABLE, TABLE_KEY
from tableferry.jobs.inputs import read_table, read_tables
from tableferry.operators import forecast, history
from tableferry.sources.store import Workspace

TEST_PERIOD_START = date(2025, 3, 15)


def ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ledger state of each stage for every table and database."""
    return history.ledger_state(read_table(spark, data_dir, "run_ledger"))


def remaining_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the work that a restarted migration must still complete in each database."""
    return history.remaining_work(
        *read_tables(spark, data_dir, "job_configs", "catalog_tables", "run_ledger")
    )


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each run: completed, failed and unfinished steps, tables and rows loaded, and total duration."""
    report_df = history.run_report(read_table(spark, data_dir, "run_ledger"))
    return Workspace(spark, output_dir).table("runs").replace(report_df)


def forecast_load_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_PERIOD_START,
) -> DataFrame:
    """Forecast every table's load time from the loads logged before ``test_from``.

    The model's error on later loads is written to ``load_time_model``, with the model saved as a table property.
    """
    ledger_df, tables_df = read_tables(spark, data_dir, "run_ledger", "catalog_tables")
    train_df, test_df = forecast.split_examples(ledger_df, tables_df, test_from)
    model = forecast.fit(train_df)
    if model is None:
        return tables_df.filter(BASE_TABLE).selectExpr(
            *TABLE_KEY, "double(NULL) AS predicted_seconds"
        )
    Workspace(spark, output_dir).table("load_time_model").replace(
        model.evaluate(test_df), model=asdict(model)
    )
    return model.predict(tables_df.filter(BASE_TABLE)).select(
        *TABLE_KEY, "predicted_seconds"
    )
