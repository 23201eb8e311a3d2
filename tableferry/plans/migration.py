"""Restartable migration of a whole database: schema, data, constraints, foreign keys and views.

The target folder contains ``tables/<schema>/<table>``, ``indexes/<table>``, ``quarantine/<source table>`` and
``control``, which holds the ledger, work list, constraint validation results, stored and failed views, and reports.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row

from tableferry.catalog.describe import describe_database
from tableferry.catalog.model import Catalog
from tableferry.catalog.script import migration_script
from tableferry.catalog.view_translation import translate_views
from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.errors import MigrationError, ReconciliationError, summarise_error
from tableferry.frames import with_sql_columns, create_local_df, lookup_join
from tableferry.operators import checks
from tableferry.operators.conform import Conversion, with_infinite_dates
from tableferry.operators.history import run_report
from tableferry.plans import load
from tableferry.plans.index_stage import build_indexes
from tableferry.plans.ledger import Ledger, read_ledger
from tableferry.plans.view_stage import store_views
from tableferry.plans.work_list import plan_work_items, read_work_items
from tableferry.sources.store import IdempotencyKey, StoredTable, Workspace
from tableferry.specs import DatabaseSpec, TableSpec
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeMap

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    table_name string, target_table string, source_rows bigint, loaded_rows bigint, rejected_rows bigint,
    keys_refused bigint, foreign_keys_refused bigint, identity_value bigint"""
VERDICT_SCHEMA = (
    "table_name string, kind string, constraint_name string, violations bigint"
)

_WRITER = "migration"


class Source(Protocol):
    """A source of table data, such as a ``TableFolder`` or a ``DatabaseSource``."""

    def read(self, name: str) -> DataFrame:
        """Return the named table as a lazy DataFrame."""

    def portions(self, name: str, start: int = 0) -> Iterable[DataFrame]:
        """Return the named table in batches, from batch ``start`` onward. Each must be deterministic across scans."""

    def count(self, name: str) -> int:
        """Return the exact row count of the named table."""


@dataclass(frozen=True)
class MigrationOptions:
    """Options that supplement the database configuration. ``only`` filters the selected tables and sets their order."""

    only: Sequence[str] | None = None
    parallel_tables: int = 4
    type_map: TypeMap = field(default_factory=lambda: DEFAULT_TYPE_MAP)
    index_map: Mapping[str, str] = field(default_factory=lambda: DEFAULT_INDEX_MAP)


class Migration:
    """Migrates one database into a target folder. A rerun skips completed steps."""

    def __init__(
        self,
        catalog: Catalog,
        db_name: str,
        source: Source,
        target: Workspace,
        options: MigrationOptions | None = None,
    ) -> None:
        self.db_name = db_name
        self.target = target
        self.spark = target.spark
        self._fleet = catalog
        self.source = source
        self.options = options or MigrationOptions()
        self._work_list = target.table("control", "work_list")

    @cached_property
    def catalog(self) -> Catalog:
        """The configuration and catalog metadata for this database."""
        return self._fleet.fetch_database(self.db_name)

    @cached_property
    def database(self) -> DatabaseSpec:
        """The selected tables, keys and views."""
        options = self.options
        return describe_database(
            self.catalog,
            self.db_name,
            options.only,
            options.type_map,
            options.index_map,
        )

    def target_table(self, table: TableSpec) -> StoredTable:
        """Return the target table that stores the converted rows."""
        return self.target.table(
            "tables", self.database.target_schema, table.target_name
        )

    def quarantine(self, table: TableSpec) -> StoredTable:
        """Return the quarantine table that stores the rejected rows."""
        return self.target.table("quarantine", table.name)

    def index_home(self, table: TableSpec) -> Workspace:
        """Return the workspace that stores the table's indexes and per-file key ranges."""
        return Workspace(self.spark, self.target.location("indexes", table.target_name))

    def run(self) -> DataFrame:
        """Run the remaining migration steps and return the report, one ``REPORT_SCHEMA`` row per table.

        Key violations and failed views are reported but are not fatal. A failed table load does not block other
        tables, but the run then raises an error before the stages that require all tables.
        """
        ledger = self.begin_run()
        if not ledger.is_done("report"):
            ledger.run_step("structure", None, self._build_structure)
            run_concurrently(
                self.spark,
                partial(self._move_tables, ledger, constrain=True),
                lambda: self._views,
            )
            if not self.database.data_only:
                ledger.run_step("foreign_keys", None, self._judge_foreign_keys)
                ledger.run_step("views", None, self.store_views)
            ledger.run_step("report", None, self._write_reports)
        return self.target.table("control", "report").read()

    def load_tables(self) -> None:
        """Run only the stages that create and load the tables."""
        ledger = self.begin_run()
        ledger.run_step("structure", None, self._build_structure)
        self._move_tables(ledger, constrain=False)

    def begin_run(self) -> Ledger:
        """Open the ledger for a new run."""
        return Ledger(
            self.spark, self.target.location("control", "ledger"), self.db_name
        )

    def history(self) -> DataFrame:
        """Return the ledger entries for all runs."""
        return read_ledger(self.spark, self.target.location("control", "ledger"))

    def script(self) -> DataFrame:
        """Return the target database's statements, each marked ``accepted`` unless the loaded data violates it."""
        violated_df = (
            self.target.table("control", "verdicts")
            .read()
            .filter("NOT accepted")
            .drop("violations")
            .distinct()
        )
        script_df = migration_script(
            self.catalog, self.options.type_map, self.options.index_map
        )
        return with_sql_columns(
            lookup_join(script_df, violated_df, ["table_name", "kind", "object_name"]),
            accepted="accepted IS NULL",
        )

    def require_distinct_names(self) -> None:
        """Raise ``MigrationError`` if renames map multiple tables to the same target name."""
        if len({table.target_name for table in self.database.tables}) < len(
            self.database.tables
        ):
            raise MigrationError(
                f"the renames of {self.db_name} give several tables the same name"
            )

    def constrain(self, table: TableSpec) -> None:
        """Validate a loaded table's key constraints, store the results and rebuild its indexes."""
        target = self.target_table(table)
        if self.database.data_only:
            id_column = load.identity_column(
                table, self.source.read(table.name).columns, target.schema.names
            )
            load.store_identity_value(target, id_column)
            return
        df = restore_source_names(with_infinite_dates(target.read()), table)
        declared_checks = checks.declared_checks(table, df.columns)
        key_checks = [
            check for check in declared_checks if isinstance(check, checks.UniqueKey)
        ]
        key_results = checks.run_checks(
            self.spark, {table.name: df}, key_checks
        ).collect()
        # Rows that violate an enum or not-null constraint have already been quarantined.
        results = [
            (check.kind, check.column, 0)
            for check in declared_checks
            if check not in key_checks
        ]
        results.extend(
            (row.kind, row.constraint_name, row.violations) for row in key_results
        )
        target.set_properties(constraints=results)
        build_indexes(
            table,
            target,
            {row.constraint_name for row in key_results if row.violations},
            self.index_home(table),
        )

    def store_views(self, run: bool = False) -> None:
        """Recreate the stored views over the loaded tables for ``open_target``. With ``run``, test-run them first."""
        store_views(self.database, self._views, self.target, run)

    @cached_property
    def _views(self) -> list[Row]:
        translated = (
            translate_views(self.catalog.configs, self.catalog.tables).collect()
            if self.database.views
            else []
        )
        return sorted(translated, key=lambda view: view.view_name)

    def _build_structure(self) -> None:
        database, catalog = self.database, self.catalog
        self.require_distinct_names()

        def create_table(table: TableSpec) -> None:
            schema = Conversion(self.source.read(table.name), table).accepted().schema
            self.target_table(table).create(schema, comment=table.comment)

        def build_work_list() -> None:
            row_counts = map_concurrently(
                self.spark, self.source.count, [table.name for table in database.tables]
            )
            plan_work_items(
                catalog.configs,
                catalog.tables,
                catalog.columns,
                row_counts,
                self._work_list,
            )

        tables_to_create = () if database.data_only else database.tables
        run_concurrently(
            self.spark,
            build_work_list,
            *(partial(create_table, table) for table in tables_to_create),
        )

    def _move_tables(self, ledger: Ledger, constrain: bool) -> None:
        work_items = sorted(
            read_work_items(self._work_list)
            .select("id", "table_name", "rows_cnt")
            .collect()
        )
        tables = {table.name: table for table in self.database.tables}
        if changed := tables.keys() ^ {item.table_name for item in work_items}:
            raise MigrationError(
                f"the selection of {sorted(changed)} has changed since the migration was planned"
            )

        def migrate_table(item: Row) -> str | None:
            table = tables[item.table_name]
            try:
                ledger.run_step(
                    "load", table.name, partial(self._load, table, item.rows_cnt)
                )
                if constrain:
                    ledger.run_step(
                        "constraints", table.name, partial(self.constrain, table)
                    )
            except Exception as error:
                log.exception("%s: %s failed", self.db_name, table.name)
                return summarise_error(error)
            return None

        errors = map_concurrently(
            self.spark, migrate_table, work_items, self.options.parallel_tables
        )
        if failed := {
            item.table_name: error for item, error in errors.items() if error
        }:
            raise MigrationError(
                f"{self.db_name} is incomplete; run it again once these tables can load: {failed}"
            )

    def _load(self, table: TableSpec, planned_count: int) -> int:
        """Load a table in batches. A restart skips committed batches unless the source row count has changed.

        A load that fails row count reconciliation is rolled back, so the next run reloads the table from scratch.
        """
        target = self.target_table(table)
        quarantine = self.quarantine(table)
        if (
            quarantine.holds(IdempotencyKey(_WRITER))
            and self.source.count(table.name) != planned_count
        ):
            self._withdraw(table)
        start_batch = target.next_delivery(_WRITER).number
        for batch_id, batch_df in enumerate(
            self.source.portions(table.name, start_batch), start_batch
        ):
            load.load_table(
                batch_df,
                table,
                target,
                quarantine,
                delivery=IdempotencyKey(_WRITER, batch_id),
                by_position=self.database.data_only,
                verify_content=True,
            )
        read_count = target.properties["source_rows"]
        loaded_count = target.properties["loaded_rows"]
        if read_count != planned_count and read_count != (
            source_count := self.source.count(table.name)
        ):
            self._withdraw(table)
            raise ReconciliationError(
                f"{table.name} has {source_count} rows, but {read_count} were read; stop its writers"
            )
        return loaded_count

    def _withdraw(self, table: TableSpec) -> None:
        self.target_table(table).withdraw(_WRITER)
        self.quarantine(table).withdraw(_WRITER)

    def _judge_foreign_keys(self) -> None:
        targets = {
            table.target_name: self.target_table(table)
            for table in self.database.tables
        }
        loaded_dfs = map_concurrently(
            self.spark, lambda name: with_infinite_dates(targets[name].read()), targets
        )
        results = checks.validate_foreign_keys(
            self.spark, loaded_dfs, self.database.foreign_keys
        ).collect()
        for child in {row.target_table for row in results}:
            targets[child].set_properties(
                foreign_keys=[
                    row.asDict() for row in results if row.target_table == child
                ]
            )

    def _write_reports(self) -> None:
        report_rows, constraint_rows = [], []
        for table in self.database.tables:
            properties = self.target_table(table).properties
            results = _get_constraint_results(properties)
            failed_kinds = [kind for kind, _, violations in results if violations != 0]
            failure_counts = len(failed_kinds) - failed_kinds.count(
                "foreign_key"
            ), failed_kinds.count("foreign_key")
            row_counts = (properties[name] for name in load.COUNTS)
            report_rows.append(
                (
                    table.name,
                    table.target_name,
                    *row_counts,
                    *failure_counts,
                    properties.get("identity_value"),
                )
            )
            constraint_rows.extend((table.name, *result) for result in results)
        reports = {
            "report": create_local_df(self.spark, report_rows, REPORT_SCHEMA),
            "verdicts": with_sql_columns(
                create_local_df(self.spark, constraint_rows, VERDICT_SCHEMA),
                accepted="violations <=> 0",
            ),
            "runs": run_report(self.history().filter("stage <> 'report'")),
        }
        self.target.store_all("control", reports)


def restore_source_names(df: DataFrame, table: TableSpec) -> DataFrame:
    """Rename a loaded table's columns back to their source names."""
    source_names = {column.target_name: column.name for column in table.columns}
    return df.toDF(*(source_names.get(name, name) for name in df.columns))


def _get_constraint_results(
    properties: Mapping[str, Any],
) -> list[tuple[str, str, int | None]]:
    """Return a table's stored constraint and foreign key results as (kind, name, violation count) tuples."""
    fk_results = [
        ("foreign_key", fk["constraint_name"], fk["orphan_rows"])
        for fk in properties.get("foreign_keys", [])
    ]
    return [*properties.get("constraints", []), *fk_results]
