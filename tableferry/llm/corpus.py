"""Shared Spark helpers for corpus operators: document keys and checkpointing."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import materialise, observe_metrics
from tableferry.functions.sql import quoted
from tableferry.session import setting


def column(name: str) -> Column:
    """Return the column with this exact name, treating dots as literal characters."""
    return F.expr(quoted(name))


def with_document_key(
    docs: DataFrame, id_column: str, text_column: str, rank_by: Sequence[str] = ()
) -> DataFrame:
    """Return each document as ``key``, ``text`` and ``row``, a struct that nests its columns to avoid name collisions.

    Keys are equal when both ID and text are equal, so joins are correct even with null or duplicate IDs. Keys sort by
    the ``rank_by`` columns and then by ``key.id``, nulls last. Invalid UTF-8 in the text is replaced with U+FFFD.
    """
    doc_id = column(id_column)
    text = column(text_column).cast("string")
    rank_exprs = [
        expr for name in rank_by for expr in (column(name).isNull(), column(name))
    ]
    key = F.struct(
        *(expr.alias(f"rank_{i}") for i, expr in enumerate(rank_exprs)),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    keyed_df = docs.select(
        key.alias("key"),
        F.make_valid_utf8(text).alias("text"),
        F.struct("*").alias("row"),
    )
    # Make all key fields nullable to match checkpointed keys. Otherwise a join adds a cast and loses the partitioning.
    return keyed_df.withColumn(
        "key", F.col("key").cast(keyed_df.schema["key"].dataType.simpleString())
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that removes shuffle files after each action, so they don't accumulate across steps."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint_step(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialise(rows, label)


def checkpoint_with_metrics(
    rows: DataFrame, label: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint_step` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint_step(observed_df, label), observation.get
