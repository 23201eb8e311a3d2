"""Jobs that run individual stages of a paydesk migration, driven by its configuration and catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.catalog.columns import classify_columns
from tableferry.catalog.dependencies import table_load_order
from tableferry.catalog.model import Catalog
from tableferry.concurrency import map_concurrently, run_concurrently
from tableferry.frames import create_local_df, union_all
from tableferry.functions.numbers import to_plain_string
from tableferry.functions.sql import aliased, array_of, literal, quoted
from tableferry.jobs import paydesk
from tableferry.operators.conform import Conversion, Correction
from tableferry.plans import delivery, index_stage, parents_first, replay
from tableferry.plans.migration import Migration, MigrationOptions, restore_source_names
from tableferry.plans.view_stage import open_target
from tableferry.sources.copy_files import CopyTextTable
from tableferry.sources.store import Workspace
from tableferry.sources.table_folder import TableFolder
from tableferry.specs import TableSpec

_ROW_ID_SCHEMA = "table_name string, merchant_id bigint, row_key bigint"


def apply_indexes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load paydesk, build the indexes declared in its catalog, and report the size of each."""
    migration = _build_migration(spark, data_dir, output_dir, "catalog_indexes")
    migration.load_tables()
    map_concurrently(spark, migration.constrain, migration.database.tables)
    report_dfs = []
    for table in migration.database.tables:
        target = migration.target_table(table)
        index_location = migration.index_home(table)
        for index in target.properties["indexes"]:
            null_stats_df = spark.range(1).selectExpr(
                "NULL AS entries", "NULL AS keys", "NULL AS largest"
            )
            stats_df = (
                index_stage.compute_index_stats(index, target, index_location)
                if index["built"]
                else null_stats_df
            )
            labels = table.name, index["name"], index["method"], index["built"]
            report_dfs.append(stats_df.selectExpr(*map(literal, labels), "*"))
    schema = """table_name string, key_name string, index_method string, built boolean,
        entries bigint, distinct_keys bigint, largest_key_entries bigint"""
    return _union_by_position(spark, report_dfs, schema)


def publish_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish paydesk's catalog and report views with its tables, and read their rows back in a new session."""
    migration = _build_migration(spark, data_dir, output_dir, more_views="report_views")
    migration.load_tables()
    migration.store_views(run=True)

    session = open_target(spark, migration.target.path)
    target = Workspace(session, migration.target.path)
    report_dfs = [
        target.table("control", "failed_views")
        .read()
        .selectExpr("view_name", "false", "NULL", "NULL")
    ]
    for (name,) in (
        target.table("control", "views").read().select("view_name").collect()
    ):
        view_df = session.table(quoted(name))
        if view_df.isEmpty():
            report_dfs.append(
                session.range(1).selectExpr(literal(name), "true", "NULL", "NULL")
            )
        else:
            values_sql = ", ".join(
                to_plain_string(f"hex({quoted(c)})" if t == "binary" else quoted(c))
                for c, t in view_df.dtypes
            )
            report_dfs.append(
                view_df.selectExpr(
                    literal(name),
                    "true",
                    array_of(view_df.columns),
                    f"array({values_sql})",
                )
            )
    schema = "view_name string, stored boolean, column_names array<string>, row_values array<string>"
    return _union_by_position(session, report_dfs, schema)


def deliver_copy_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export paydesk's valid rows as bulk-load files with COPY statements, and list every line and rejected row."""
    migration = _build_migration(spark, data_dir, output_dir, "catalog_key_usage")
    catalog = migration.catalog
    output = migration.target
    database = migration.database
    classified_df = classify_columns(catalog.configs, catalog.columns)
    nul_columns = (
        classified_df.filter("value_class = 'text' AND NOT strips_nul")
        .select("table_name", "column_name")
        .collect()
    )
    files = {
        table: CopyTextTable(spark, output.location("files", table.target_name))
        for table in database.tables
    }

    def export_table(table: TableSpec) -> None:
        df = migration.source.read(table.name)
        table_nul_columns = [
            name for table_name, name in nul_columns if table_name == table.name
        ]
        delivery.export_table(
            df, table, files[table], migration.quarantine(table), table_nul_columns
        )

    migration.require_distinct_names()
    _, levels = run_concurrently(
        spark,
        lambda: map_concurrently(spark, export_table, files),
        lambda: dict(
            table_load_order(catalog.tables, catalog.key_usage)
            .select("table_name", "load_level")
            .collect()
        ),
    )
    script, report_dfs = [], []
    for table in sorted(files, key=lambda table: levels[table.name]):
        for statement in delivery.copy_statements(
            database.target_schema, table, files[table]
        ):
            script.append(
                (len(script) + 1, levels[table.name], table.target_name, statement)
            )
        labels = [
            *map(literal, (table.name, table.target_name, levels[table.name])),
            *_row_id_expressions(table)[1:],
        ]
        columns = enumerate(migration.source.read(table.name).columns, 1)
        field_exprs = (
            aliased(f"try_cast(split_part(line, '\\t', {pos}) AS bigint)", name)
            for pos, name in columns
        )
        report_dfs.append(
            files[table]
            .read()
            .selectExpr("line", *field_exprs)
            .selectExpr(*labels, "line", "array()")
        )
        report_dfs.append(
            migration.quarantine(table).read().selectExpr(*labels, "NULL", "reasons")
        )
    script_schema = (
        "position int, load_level int, target_table string, statement string"
    )
    output.table("control", "copy_statements").replace(
        create_local_df(spark, script, script_schema)
    )
    schema = """table_name string, target_table string, load_level int, merchant_id bigint, row_key bigint,
        line string, reasons array<string>"""
    return _union_by_position(spark, report_dfs, schema)


def load_parents_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load paydesk into pre-created tables that enforce its foreign keys, and report each row's outcome."""
    migration = _build_migration(
        spark,
        data_dir,
        output_dir,
        "catalog_key_usage",
        "catalog_ref_rules",
        all_tables=True,
    )
    sources = {
        table: migration.source.read(table.name) for table in migration.database.tables
    }
    migration.require_distinct_names()
    destinations, report_dfs = {}, []
    for table, df in sources.items():
        target = migration.target_table(table)
        orphan_table = migration.target.table("orphans", table.name)
        target.create(Conversion(df, table).accepted().schema[: len(df.columns)])
        destinations[table.target_name] = parents_first.Destination(
            target, migration.quarantine(table), orphan_table
        )
    parents_first.load_parents_first(
        sources, migration.database.foreign_keys, destinations
    )

    for table, df in sources.items():
        for outcome, output_table in zip(
            ("loaded", "rejected", "orphaned"), destinations[table.target_name]
        ):
            renamed_df = output_table.read().toDF(
                *df.columns, *output_table.schema.names[len(df.columns) :]
            )
            commit_no = literal(output_table.properties.get("commit_no"))
            report_dfs.append(
                renamed_df.selectExpr(
                    *_row_id_expressions(table), literal(outcome), commit_no
                )
            )
    return _union_by_position(
        spark, report_dfs, f"{_ROW_ID_SCHEMA}, outcome string, commit_no bigint"
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    widenings: Mapping[str, str] = replay.DEFAULT_WIDENINGS,
    corrections: Sequence[Correction] = (replay.likely_enum_member,),
) -> DataFrame:
    """Recover quarantined paydesk rows that become valid after widening column types and correcting enum values.

    Paydesk is loaded first, unless the output folder already contains it.
    """
    migration = _build_migration(spark, data_dir, output_dir)
    migration.load_tables()

    def replay_table(table: TableSpec) -> list[DataFrame]:
        target = migration.target_table(table)
        quarantine = migration.quarantine(table)
        replay.replay_quarantine(
            replay.widened(table, widenings), target, quarantine, corrections
        )
        return [
            restore_source_names(replay.recovered_rows(target), table).selectExpr(
                *_row_id_expressions(table), "true", "array()"
            ),
            quarantine.read().selectExpr(
                *_row_id_expressions(table), "false", "reasons"
            ),
        ]

    report_dfs = (
        df
        for dfs in map_concurrently(
            spark, replay_table, migration.database.tables
        ).values()
        for df in dfs
    )
    return _union_by_position(
        spark, report_dfs, f"{_ROW_ID_SCHEMA}, recovered boolean, reasons array<string>"
    )


def _build_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *more_parts: str,
    more_views: str | None = None,
    all_tables: bool = False,
) -> Migration:
    """Build a migration from paydesk's settings, tables and columns, plus the catalog tables in ``more_parts``."""
    folder = TableFolder(spark, data_dir)
    catalog = Catalog.from_parts(
        folder, "job_configs", "catalog_tables", "catalog_columns", *more_parts
    )
    filter_overrides = dict.fromkeys(
        ["include_tables", "exclude_tables"] if all_tables else [],
        "CAST(NULL AS array<string>)",
    )
    catalog = catalog.with_settings(migrate_only_data="false", **filter_overrides)
    if more_views:
        catalog = catalog.with_views(folder.read(more_views))
    options = MigrationOptions(only=paydesk.TABLE_NAMES)
    return Migration(
        catalog, paydesk.DB_NAME, folder, Workspace(spark, output_dir), options
    )


def _row_id_expressions(table: TableSpec) -> list[str]:
    return [literal(table.name), "merchant_id", paydesk.ROW_KEYS[table.name]]


def _union_by_position(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union DataFrames whose columns match ``schema`` by position. ``frames`` may be empty."""
    column_names = StructType.fromDDL(schema).names
    return union_all(
        [create_local_df(spark, [], schema), *(df.toDF(*column_names) for df in frames)]
    )
