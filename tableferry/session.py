"""Helpers for Spark sessions and the shared folder that stores intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tableferry.errors import MigrationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    # Joins on skewed keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, which codegen would otherwise produce when converting a wide table.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A migration runs many small queries; these two settings reduce the per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit sets it."""
    conf = (
        SparkConf()
        .setAppName("tableferry")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the caller's SQL config plus ``settings``, and isolated temporary views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL config to ``value``, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode can fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise MigrationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _process_temp_folder()


@cache
def _process_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tableferry-')}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/tableferry/{prefix}-{uuid.uuid4().hex}"
