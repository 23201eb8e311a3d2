"""Discover and copy the tables in a folder that has no catalog."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tableferry.concurrency import map_concurrently
from tableferry.errors import MigrationError
from tableferry.frames import create_local_df, observe_metrics, summary_rows, union_all
from tableferry.functions.sql import literal, quoted
from tableferry.functions.text import NUL
from tableferry.operators.conform import columns_of_type, strip_nul_characters
from tableferry.plans.ledger import Ledger
from tableferry.plans.load import write_verified
from tableferry.sources.store import StoredTable, Workspace
from tableferry.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

COLUMNS_SCHEMA = """
    table_name string, ordinal_position int, column_name string, data_type string, table_exists boolean,
    has_rows boolean"""
REPORT_SCHEMA = """
    table_name string, target_table string, column_count int, source_rows bigint, loaded_rows bigint,
    cleaned_values bigint, reconciled boolean"""

_METRIC_COLUMNS = ("column_count", "source_rows", "loaded_rows", "cleaned_values")


def discover_tables(folder: TableFolder, table_names: Sequence[str]) -> DataFrame:
    """Return the columns of the requested tables, and whether each table exists and has rows."""
    table_dfs = folder.read_many(
        *(name for name in table_names if name in folder.table_names)
    )
    missing_tables = [
        (name, None, None, None, False, False)
        for name in table_names
        if name not in table_dfs
    ]
    metadata_dfs = [create_local_df(folder.spark, missing_tables, COLUMNS_SCHEMA)]
    for name, df in table_dfs.items():
        column_exprs = (
            (
                literal(name),
                str(position),
                literal(column),
                literal(data_type),
                "true",
                "count(*) > 0",
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        )
        metadata_dfs.append(summary_rows(df.limit(1), column_exprs, COLUMNS_SCHEMA))
    return union_all(metadata_dfs)


def copy_folder(
    folder: TableFolder,
    target: Workspace,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the selected tables, stripping NUL characters from text, and return one ``REPORT_SCHEMA`` row per table.

    An empty ``include`` selects all tables, and ``exclude`` takes precedence. A copy is published only if its row
    count and checksum match the source. A failed table is reported as not reconciled, with its error recorded in
    the ledger, and does not block the others. A rerun skips completed tables.
    """
    selected = [
        name
        for name in folder.table_names
        if (not include or name in include) and name not in exclude
    ]
    target_names = {name: (renames or {}).get(name, name) for name in selected}
    if len(set(target_names.values())) < len(selected):
        raise MigrationError("the renames give several tables the same name")
    ledger = Ledger(folder.spark, target.location("control", "ledger"), "folder")

    def copy_and_report(name: str) -> tuple:
        table = target.table("tables", target_names[name])
        try:
            ledger.run_step("load", name, lambda: _copy_table(folder.read(name), table))
        except Exception:
            log.exception("%s was not copied", name)
        properties = table.properties
        return (
            name,
            target_names[name],
            *(properties.get(metric) for metric in _METRIC_COLUMNS),
            bool(properties),
        )

    largest_first = sorted(selected, key=folder.stored_bytes, reverse=True)
    report_df = create_local_df(
        folder.spark,
        map_concurrently(folder.spark, copy_and_report, largest_first).values(),
        REPORT_SCHEMA,
    )
    return target.table("control", "report").replace(report_df)


def _copy_table(df: DataFrame, table: StoredTable) -> int:
    nul_counts = (
        f"count_if(contains({quoted(name)}, {NUL}))"
        for name in columns_of_type(df, StringType)
    )
    observed_df, metrics = observe_metrics(
        df, source_rows="count(*)", cleaned_values=" + ".join(["0L", *nul_counts])
    )
    staged, loaded_count = write_verified(strip_nul_characters(observed_df), table)
    table.publish(
        staged,
        replace=True,
        column_count=len(df.columns),
        loaded_rows=loaded_count,
        **metrics.get,
    )
    return loaded_count
