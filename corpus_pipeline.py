"""From raw documents to a plan of packed training sequences.

Each stage takes a SparkSession, the previous stage's output documents, and the input data directory. All stages except
the last preserve the input columns, including any extra ones. The first stage filters out null and empty texts; later
stages pass them through if they receive any. The second stage removes duplicate rows. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import with_sql_columns
from tableferry.jobs.inputs import read_table
from tableferry.llm.contamination import decontaminate
from tableferry.llm.corpus import shuffle_cleanup
from tableferry.llm.jobs import build_language_model, build_packing_plan
from tableferry.llm.language import filter_by_language
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.repeats import deduplicate_passages
from tableferry.session import build_session
from tableferry.sources.store import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or can't be confidently classified as one of the labeled languages."""
    return filter_by_language(docs, build_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages (keeping the first), drop documents left empty, and recompute ``n_chars``."""
    deduped_docs = deduplicate_passages(docs)
    return (
        with_sql_columns(deduped_docs, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else deduped_docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is written as Parquet under its stage's name, in the shared directory by default, and then read back.
    Rerunning with the same ``output_dir`` resumes the pipeline after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, output_dir)
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            stage_table = workspace.table(name)
            docs = (
                stage_table.read()
                if stage_table.exists()
                else stage_table.replace(stage(spark, docs, sf_dir))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    given = parser.parse_args()
    run(build_session(), given.data_dir, given.output_dir)
