"""Plan the migration of a fleet of databases from their configs and catalogs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import (
    columns,
    dependencies,
    foreign_keys,
    indexes,
    naming,
    readiness,
    script,
    statements,
)
from tableferry.catalog.model import COLUMN_KEY, TABLE_KEY, Catalog
from tableferry.catalog.statements import EXECUTION_ORDER
from tableferry.catalog.view_translation import translate_views
from tableferry.frames import materialise
from tableferry.jobs.inputs import read_table, read_tables
from tableferry.sources.store import Workspace
from tableferry.sources.table_folder import TableFolder
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeMap


def select_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each database's tables and views, and resolve their target schema and name."""
    selected = naming.select_relations(
        *read_tables(spark, data_dir, "job_configs", "catalog_tables")
    )
    return selected.select(*TABLE_KEY, "table_type", "target_schema", "target_table")


def resolve_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the configured renames to every column, and map each target table back to its source."""
    configs, source_columns = read_tables(
        spark, data_dir, "job_configs", "catalog_columns"
    )
    return naming.with_reverse_mapped_table(
        naming.with_target_names(source_columns.select(*COLUMN_KEY), configs), configs
    )


def map_column_types(
    spark: SparkSession, data_dir: str, type_map: TypeMap = DEFAULT_TYPE_MAP
) -> DataFrame:
    """Map every declared type to its target type, or to null if it has no mapping."""
    mapped = columns.with_target_type(
        read_table(spark, data_dir, "catalog_columns"), type_map
    )
    return mapped.select(*COLUMN_KEY, "target_type")


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every column by the normalisation its values need."""
    return columns.classify_columns(
        *read_tables(spark, data_dir, "job_configs", "catalog_columns")
    )


def enum_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the allowed values of every enum and set declaration."""
    return columns.enum_members(read_table(spark, data_dir, "catalog_columns"))


def resolve_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every column default into a target SQL expression."""
    resolved = columns.with_target_default(
        read_table(spark, data_dir, "catalog_columns")
    )
    return resolved.select(*COLUMN_KEY, "default_sql")


def default_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which column defaults are invalid in the target, and why, before any data is loaded."""
    return columns.validate_defaults(read_table(spark, data_dir, "catalog_columns"))


def identity_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's auto-increment column and generate its target sequence name."""
    return columns.identity_specs(
        *read_tables(spark, data_dir, "job_configs", "catalog_columns")
    ).drop("column_name")


def index_specs(
    spark: SparkSession, data_dir: str, index_map: Mapping[str, str] = DEFAULT_INDEX_MAP
) -> DataFrame:
    """Aggregate catalog index rows into one target index per key."""
    specs = indexes.index_specs(
        *read_tables(spark, data_dir, "job_configs", "catalog_indexes"), index_map
    )
    return specs.drop("parts", "key_no", "target_schema", "target_table")


def foreign_key_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one spec per catalog or manually declared foreign key, using target names."""
    input_names = (
        "job_configs",
        "catalog_columns",
        "catalog_key_usage",
        "catalog_ref_rules",
    )
    return foreign_keys.foreign_key_specs(*read_tables(spark, data_dir, *input_names))


def foreign_key_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which foreign keys the target will reject, and why, using only catalog metadata."""
    input_names = (
        "job_configs",
        "catalog_tables",
        "catalog_columns",
        "catalog_indexes",
        "catalog_key_usage",
    )
    return foreign_keys.preflight_foreign_keys(
        *read_tables(spark, data_dir, *input_names)
    )


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target identifiers that collide because of renames, generated names or the target's length limit."""
    input_names = "job_configs", "catalog_tables", "catalog_columns", "catalog_indexes"
    return readiness.identifier_collisions(*read_tables(spark, data_dir, *input_names))


def column_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in the same table whose target names collide because of renames or the length limit."""
    return readiness.column_collisions(
        *read_tables(spark, data_dir, "job_configs", "catalog_columns")
    )


def fleet_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per database: discovered and selected objects, size, and migration blockers."""
    input_names = "job_configs", "catalog_tables", "catalog_columns", "catalog_indexes"
    return readiness.fleet_readiness(*read_tables(spark, data_dir, *input_names))


def migrate_structure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate the target DDL for each selected table.

    Stores each database's statements in execution order, and the columns that have no target type.
    """
    configs, tables, source_columns = read_tables(
        spark, data_dir, "job_configs", "catalog_tables", "catalog_columns"
    )
    table_ddl = statements.table_definitions(
        statements.target_columns(configs, tables, source_columns)
    )
    definitions = materialise(table_ddl, "definitions")
    ordered = (
        statements.structure_statements(definitions)
        .repartition("db_name")
        .sortWithinPartitions(*EXECUTION_ORDER)
    )
    unmapped = definitions.selectExpr(*TABLE_KEY, "inline(unmapped)")
    Workspace(spark, output_dir).store_all(
        "structure", {"statements": ordered, "unmapped_columns": unmapped}
    )
    return definitions.selectExpr(
        *TABLE_KEY, "ddl", "column_count", "bigint(size(unmapped)) AS unmapped_columns"
    )


def comment_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate safely quoted statements that migrate table and column comments."""
    configs, tables, source_columns = read_tables(
        spark, data_dir, "job_configs", "catalog_tables", "catalog_columns"
    )
    target_tables = statements.target_tables(configs, tables)
    return statements.comment_statements(
        target_tables, statements.target_columns(configs, tables, source_columns)
    )


def constraint_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the enum check, not-null, default, identity and foreign key DDL for every created table."""
    input_names = (
        "job_configs",
        "catalog_tables",
        "catalog_columns",
        "catalog_key_usage",
        "catalog_ref_rules",
    )
    configs, tables, source_columns, key_usage, ref_rules = read_tables(
        spark, data_dir, *input_names
    )
    target_columns = materialise(
        statements.target_columns(configs, tables, source_columns), "target-columns"
    )
    defined_tables = statements.defined_tables(target_columns)
    identity_ddl = statements.identity_statements(
        configs, tables, source_columns
    ).filter("kind = 'identity'")
    column_ddl = (
        statements.column_statements(target_columns)
        .union(identity_ddl)
        .join(defined_tables, TABLE_KEY, "semi")
    )
    specs = foreign_keys.foreign_key_specs(
        configs, source_columns, key_usage, ref_rules
    )
    foreign_key_ddl = statements.foreign_key_statements(specs, defined_tables)
    return column_ddl.selectExpr(
        *TABLE_KEY, "kind", "object_name", "statement AS constraint_sql"
    ).union(
        foreign_key_ddl.selectExpr(
            *TABLE_KEY, "origin || '_key'", "constraint_name", "key_sql"
        )
    )


def index_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the primary key and index DDL for every created table."""
    input_names = "job_configs", "catalog_tables", "catalog_columns", "catalog_indexes"
    configs, tables, source_columns, source_indexes = read_tables(
        spark, data_dir, *input_names
    )
    defined_tables = statements.defined_tables(
        statements.target_columns(configs, tables, source_columns)
    )
    index_ddl = statements.index_statements(
        configs, source_columns, source_indexes.join(defined_tables, TABLE_KEY, "semi")
    )
    return index_ddl.select(*TABLE_KEY, "key_name", "index_sql")


def translate_view_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the selected views as target statements, with target quoting, schemas and names."""
    translated = translate_views(
        *read_tables(spark, data_dir, "job_configs", "catalog_tables")
    )
    return translated.select(
        "db_name", "view_name", "target_schema", "view_sql", "problem"
    )


def migration_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every statement that builds each target database, with its step and any blocker."""
    return script.migration_script(Catalog.from_folder(TableFolder(spark, data_dir)))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each database's tables into load waves, parents first, and identify dependency cycles."""
    return dependencies.table_load_order(
        *read_tables(spark, data_dir, "catalog_tables", "catalog_key_usage")
    )


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each database into groups of tables that must be migrated together."""
    return dependencies.cutover_groups(
        *read_tables(spark, data_dir, "catalog_tables", "catalog_key_usage")
    )


def view_creation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort views in dependency order, and flag those that can't be created."""
    return dependencies.view_creation_order(
        read_table(spark, data_dir, "catalog_tables")
    )
