"""Publish a completed migration from its folder to a PostgreSQL database: DDL, then data, then constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from tableferry.catalog.statements import EXECUTION_ORDER, STRUCTURE_KINDS
from tableferry.concurrency import map_concurrently
from tableferry.errors import StatementError, TargetError
from tableferry.frames import create_local_df
from tableferry.operators.conform import with_infinite_dates
from tableferry.operators.strict_types import split_by_type_validity
from tableferry.plans.database_copy import fill_table, require_empty
from tableferry.plans.ledger import Ledger
from tableferry.plans.migration import Migration
from tableferry.plans.parents_first import plan_load_waves
from tableferry.sources.jdbc import Database
from tableferry.specs import TableSpec

SKIPPED_SCHEMA = (
    "kind string, table_name string, object_name string, statement string, error string"
)


def adopt_preset_tables(migration: Migration, database: Database) -> None:
    """Create the migration's target tables from the schemas of the existing database tables (data-only mode)."""
    for table in migration.database.tables:
        existing_df = database.query(
            f"SELECT * FROM {_qualified(migration, database, table)}"
        )
        migration.target_table(table).create(existing_df.schema)


def publish(migration: Migration, database: Database) -> DataFrame:
    """Publish a completed migration to the database and return the skipped statements, each with its ``error``.

    A statement is skipped, without failing the run, if it is blocked, violated by the data or rejected by the database.
    Parent tables are loaded before child tables, since pre-existing tables may have foreign keys.
    Rows with invalid JSON or geometry go to ``unpublished/<table>``. A rerun resumes where the last run stopped.
    """
    ledger = migration.begin_run()
    migrated_tables = {table.name for table in migration.database.tables}
    statements = migration.script().orderBy(*EXECUTION_ORDER).collect()
    statements = [
        row
        for row in statements
        if row.table_name in migrated_tables or row.kind in ("schema", "view")
    ]
    structure_statements = [row for row in statements if row.kind in STRUCTURE_KINDS]
    if blocked := {
        row.table_name: row.blocked_by for row in structure_statements if row.blocked_by
    }:
        raise TargetError(f"these tables can't be created: {blocked}")
    skipped_table = migration.target.table("control", "skipped_statements")

    def create_structure() -> None:
        for row in structure_statements:
            database.execute(row.statement)

    def add_constraints() -> None:
        errors = _execute_all(
            database, [row for row in statements if row.kind not in STRUCTURE_KINDS]
        )
        skipped = [
            (row.kind, row.table_name, row.object_name, row.statement, error)
            for row, error in errors.items()
        ]
        skipped_table.replace(create_local_df(migration.spark, skipped, SKIPPED_SCHEMA))

    ledger.run_step("publish_structure", None, create_structure)
    publish_table = partial(_publish_rows, migration, database, ledger)
    tables = {table.target_name: table for table in migration.database.tables}
    for wave in plan_load_waves(
        migration.spark, tables, migration.database.foreign_keys
    ):
        map_concurrently(
            migration.spark,
            publish_table,
            map(tables.get, wave),
            migration.options.parallel_tables,
        )
    ledger.run_step("publish_constraints", None, add_constraints)
    return skipped_table.read()


def _publish_rows(
    migration: Migration, database: Database, ledger: Ledger, table: TableSpec
) -> None:
    qualified_name = _qualified(migration, database, table)
    stored_table = migration.target_table(table)

    def load_rows() -> int:
        df = with_infinite_dates(stored_table.read())
        column_specs = dict(
            zip(
                df.columns, map(table.column, migration.source.read(table.name).columns)
            )
        )
        valid_df, invalid_df = split_by_type_validity(df, column_specs)
        invalid_count = (
            migration.target.table("unpublished", table.name)
            .replace(invalid_df)
            .count()
        )
        # The table was empty at the claim step, so any existing rows come from an interrupted attempt.
        database.execute(f"DELETE FROM {qualified_name}")
        return fill_table(
            valid_df,
            stored_table.properties["loaded_rows"] - invalid_count,
            database,
            qualified_name,
        )

    ledger.run_step(
        "publish_claim", table.name, lambda: require_empty(database, qualified_name)
    )
    ledger.run_step("publish_rows", table.name, load_rows)


def _execute_all(database: Database, statements: Sequence[Row]) -> dict[Row, str]:
    """Execute the accepted, unblocked statements and return the error for each skipped or failed statement."""
    errors = {}
    for row in statements:
        if row.blocked_by or not row.accepted:
            errors[row] = (
                f"blocked by {row.blocked_by}"
                if row.blocked_by
                else "the loaded rows break it"
            )
            continue
        try:
            database.execute(row.statement)
        except StatementError as error:
            errors[row] = str(error)
    return errors


def _qualified(migration: Migration, database: Database, table: TableSpec) -> str:
    return database.quote(migration.database.target_schema, table.target_name)
