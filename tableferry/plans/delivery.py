"""Export validated rows as bulk-load (COPY) files and generate the statements that load them.

A single invalid row makes the database reject the whole file, so invalid rows are quarantined first.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from tableferry.concurrency import run_concurrently
from tableferry.errors import ReconciliationError
from tableferry.operators.conform import Conversion
from tableferry.operators.strict_types import split_by_type_validity
from tableferry.plans.load import write_counted, write_verified
from tableferry.sources.copy_files import CopyTextTable, encode_rows
from tableferry.sources.store import StoredTable
from tableferry.specs import TableSpec


def export_table(
    source: DataFrame,
    table: TableSpec,
    target: CopyTextTable,
    quarantine: StoredTable,
    keep_nul_cols: Collection[str],
) -> None:
    """Overwrite a table's COPY files and quarantine after verifying the checksum and reconciling row counts.

    NUL characters are stripped from text, except in ``keep_nul_cols``, where they cause the row to be rejected.
    """
    column_specs = {
        column.name: column for column in table.declared_among(source.columns)
    }
    valid_df, rejected_df = split_by_type_validity(
        source, column_specs, Conversion(source, table).refusals, keep_nul_cols
    )
    (staged_export, exported_count), (staged_rejects, rejected_count), source_count = (
        run_concurrently(
            target.spark,
            lambda: write_verified(encode_rows(valid_df, table), target),
            lambda: write_counted(rejected_df, quarantine),
            source.count,
        )
    )
    if exported_count + rejected_count != source_count:
        raise ReconciliationError(
            f"{table.name} has {source_count} rows, but {exported_count} were delivered and {rejected_count} refused"
        )
    quarantine.publish(staged_rejects, replace=True)
    target.publish(
        staged_export,
        replace=True,
        columns=[table.column(name).target_name for name in source.columns],
    )


def copy_statements(
    schema: str, table: TableSpec, copy_table: CopyTextTable
) -> Iterator[str]:
    """Yield a COPY statement for each file of an exported table."""
    columns = ",".join(map(_quote_identifier, copy_table.properties["columns"]))
    for uri in sorted(copy_table.read().inputFiles()):
        path = unquote(urlsplit(uri).path if uri.startswith("file:") else uri).replace(
            "'", "''"
        )
        yield (
            f"COPY {_quote_identifier(schema)}.{_quote_identifier(table.target_name)} ({columns}) FROM '{path}' "
            "WITH (FORMAT text, DELIMITER E'\\t', ENCODING 'UTF8');"
        )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
