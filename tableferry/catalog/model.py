"""The six DataFrames that hold source database metadata and migration configs."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.concurrency import run_concurrently
from tableferry.frames import with_sql_columns, create_local_df
from tableferry.functions.sql import literal
from tableferry.session import fork_session
from tableferry.sources.table_folder import TableFolder

BASE_TABLE = "table_type = 'BASE TABLE'"
VIEW = "table_type = 'VIEW'"

TABLE_KEY = ["db_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]

# Stored table name and schema of each DataFrame, in the order of Catalog's fields.
SCHEMAS = {
    "job_configs": """
        db_name string, source_charset string, target_schema string,
        include_tables array<string>, exclude_tables array<string>,
        migrate_only_data boolean, enable_extra_config boolean,
        renames array<struct<old_name string, new_name string,
            column_renames array<struct<old_name string, new_name string>>>>,
        extra_keys array<struct<constraint_name string, table_name string, column_name string,
            referenced_table_name string, referenced_column_name string, update_rule string, delete_rule string>>""",
    "catalog_tables": """
        db_name string, table_name string, table_type string, table_rows bigint, data_length bigint,
        table_comment string, create_view string""",
    "catalog_columns": """
        db_name string, table_name string, ordinal_position int, column_name string, column_type string,
        is_nullable string, column_default string, extra string, column_comment string""",
    "catalog_indexes": """
        db_name string, table_name string, key_name string, seq_in_index int, listing_no int, column_name string,
        prefix_length int, key_expression string, non_unique int, index_type string""",
    "catalog_key_usage": """
        db_name string, table_name string, constraint_name string, ordinal_position int, column_name string,
        referenced_db_name string, referenced_table_name string, referenced_column_name string""",
    "catalog_ref_rules": "db_name string, constraint_name string, update_rule string, delete_rule string",
}

# On a single database's metadata, adaptive replanning and code generation take longer than running the query.
_SINGLE_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.shuffle.partitions": "1",
}


class Catalog(NamedTuple):
    """Configs and catalog metadata for any number of databases; see ``SCHEMAS`` for the columns."""

    configs: DataFrame
    tables: DataFrame
    columns: DataFrame
    indexes: DataFrame
    key_usage: DataFrame
    ref_rules: DataFrame

    @classmethod
    def from_folder(
        cls, folder: TableFolder, configs: DataFrame | None = None
    ) -> Catalog:
        """Load a catalog from a folder. If given, ``configs`` replaces the stored configs."""
        if configs is None:
            return cls(*folder.read_many(*SCHEMAS).values())
        return cls(configs, *folder.read_many(*list(SCHEMAS)[1:]).values())

    @classmethod
    def from_parts(cls, folder: TableFolder, *names: str) -> Catalog:
        """Load the named catalog tables from a folder, using empty DataFrames for the rest."""
        empty_dfs = {
            name: create_local_df(folder.spark, [], schema)
            for name, schema in SCHEMAS.items()
        }
        return cls(*(empty_dfs | folder.read_many(*names)).values())

    def with_views(self, views: DataFrame) -> Catalog:
        """Return a copy with ``views`` (``db_name, view_name, create_view``) added, skipping existing names."""
        views_df = views.selectExpr(
            "db_name", "view_name AS table_name", "'VIEW' AS table_type", "create_view"
        )
        new_views_df = views_df.join(self.tables, TABLE_KEY, "anti")
        return self._replace(
            tables=self.tables.unionByName(new_views_df, allowMissingColumns=True)
        )

    def with_settings(self, **settings: str) -> Catalog:
        """Return a copy with the given settings overridden by SQL expressions for every database."""
        return self._replace(configs=with_sql_columns(self.configs, **settings))

    def of_database(self, db_name: str) -> Catalog:
        """Filter the catalog to a single database."""
        return Catalog(*(of_database(df, db_name) for df in self))

    def fetch_database(self, db_name: str) -> Catalog:
        """Materialize :meth:`of_database` in a session configured to run each query as a single small job."""
        session = fork_session(self.configs.sparkSession, _SINGLE_JOB_CONF)

        def materialize(df: DataFrame) -> DataFrame:
            return session.createDataFrame(df.toArrow(), df.schema)

        return Catalog(
            *run_concurrently(
                session, *(partial(materialize, df) for df in self.of_database(db_name))
            )
        )


def of_database(df: DataFrame, db_name: str) -> DataFrame:
    """Filter a DataFrame to a single database."""
    return df.filter(f"db_name = {literal(db_name)}")
