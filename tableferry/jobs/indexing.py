"""Emulate the source's indexes with file layouts and derived tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tableferry.concurrency import map_concurrently
from tableferry.frames import aggregate, lookup_join, union_with_label
from tableferry.jobs import paydesk
from tableferry.jobs.inputs import read_table
from tableferry.operators import postings
from tableferry.plans import layout
from tableferry.sources.store import Workspace
from tableferry.sources.table_folder import TableFolder

BUCKETS = 16

# The id column and text column of each table with a full-text index.
INDEXED_TEXTS = {"merchants": ("merchant_id", "about"), "documents": ("doc_id", "text")}


def write_clustered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write payments to balanced files clustered by merchant and time, and return each row's file and position."""
    payments = TableFolder(spark, data_dir).read("payments")
    workspace = Workspace(spark, output_dir)
    cluster_key = ["merchant_id", "paid_at"]
    clustered = layout.write_clustered(
        payments,
        cluster_key,
        layout.estimate_file_count(payments, layout.MIN_FILES),
        workspace.table("tables", "payments"),
        workspace.table("key_ranges", "payments"),
    )
    return clustered.select("file_no", "row_no", "payment_id", *cluster_key)


def write_bucketed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write agreements and payments with matching bucketing, and return the bucket of each key."""
    workspace = Workspace(spark, output_dir)
    suffix = uuid.uuid4().hex[:12]
    key = paydesk.AGREEMENT_KEY

    def write_table(name: str) -> DataFrame:
        table_name = f"{name}_bucketed_{suffix}"
        df = read_table(spark, data_dir, name)
        bucketed = layout.write_bucketed(
            df, key, BUCKETS, table_name, workspace.location(table_name)
        )
        return aggregate(bucketed, [*key, "bucket_no"], row_count="count(*)").select(
            *key, "row_count", "bucket_no"
        )

    return union_with_label(
        map_concurrently(spark, write_table, ["agreements", "payments"])
    )


def text_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index with per-row term frequencies for merchant profiles and documents."""
    folder = TableFolder(spark, data_dir)
    workspace = Workspace(spark, output_dir)

    def build_index(name: str) -> DataFrame:
        word_postings = postings.build_word_postings(
            folder.read(name), *INDEXED_TEXTS[name]
        )
        stored = workspace.table("postings", name).replace(word_postings)
        return lookup_join(
            stored,
            workspace.table("vocabulary", name).replace(
                postings.build_vocabulary(stored)
            ),
            ["word"],
        )

    return union_with_label(map_concurrently(spark, build_index, INDEXED_TEXTS))
