"""Run a migration from a single config, as loaded from a JSON file by the CLI."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.catalog.model import SCHEMAS, Catalog
from tableferry.errors import MigrationError
from tableferry.frames import create_local_df
from tableferry.plans.migration import Migration, MigrationOptions
from tableferry.plans.publish import adopt_preset_tables, publish
from tableferry.sources import mysql
from tableferry.sources.jdbc import Database
from tableferry.sources.store import Workspace
from tableferry.sources.table_folder import TableFolder
from tableferry.typemap import DEFAULT_INDEX_MAP, DEFAULT_TYPE_MAP, TypeRule

_REQUIRED_KEYS = {"db_name", "source", "target"}
_OPTIONAL_KEYS = {"parallel_tables", "type_map", "index_map"}


def migrate(spark: SparkSession, config: Mapping[str, Any]) -> DataFrame:
    """Migrate the configured database to the target folder, then publish it to the target ``url`` if one is set.

    In addition to the ``job_configs`` columns, the config has a ``source`` (a ``folder`` of exports and catalog
    tables, or a ``url``), a ``target``, and optional ``parallel_tables``, ``type_map`` and ``index_map`` overrides.
    """
    config_columns = StructType.fromDDL(SCHEMAS["job_configs"]).names
    missing_keys = _REQUIRED_KEYS - config.keys()
    unknown_keys = config.keys() - {*config_columns, *_REQUIRED_KEYS, *_OPTIONAL_KEYS}
    if missing_keys or unknown_keys:
        raise MigrationError(
            f"settings missing: {sorted(missing_keys)}; settings unknown: {sorted(unknown_keys)}"
        )
    job_configs = create_local_df(
        spark, [[config.get(name) for name in config_columns]], SCHEMAS["job_configs"]
    )
    db_name = config["db_name"]
    target_config = config["target"]
    if "url" in config["source"]:
        source_db = _connect(spark, config["source"])
        catalog = mysql.read_catalog(source_db, job_configs, [db_name])
        source = mysql.DatabaseSource(source_db, catalog, db_name)
    else:
        source = TableFolder(spark, config["source"]["folder"])
        catalog = Catalog.from_folder(source, job_configs)
    target_db = _connect(spark, target_config) if "url" in target_config else None

    migration = Migration(
        catalog,
        db_name,
        source,
        Workspace(spark, target_config["folder"]),
        _parse_options(config),
    )
    if target_db and migration.database.data_only:
        adopt_preset_tables(migration, target_db)
    report = migration.run()
    if target_db:
        publish(migration, target_db)
    return report


def _connect(spark: SparkSession, settings: Mapping[str, Any]) -> Database:
    """Create a database client and verify the connection.

    The password is read from the environment variable named by ``password_variable``, if given.
    """
    options = dict(settings.get("options", {}))
    if "password_variable" in settings:
        options["password"] = os.environ[settings["password_variable"]]
    limits = {
        name: settings[name]
        for name in ("max_connections", "batch_rows")
        if name in settings
    }
    database = Database(spark, settings["url"], options, **limits)
    database.check_connection()
    return database


def _parse_options(config: Mapping[str, Any]) -> MigrationOptions:
    type_overrides = {
        base_type: TypeRule(**rule)
        for base_type, rule in config.get("type_map", {}).items()
    }
    return MigrationOptions(
        parallel_tables=config.get("parallel_tables", MigrationOptions.parallel_tables),
        type_map={**DEFAULT_TYPE_MAP, **type_overrides},
        index_map={**DEFAULT_INDEX_MAP, **config.get("index_map", {})},
    )
