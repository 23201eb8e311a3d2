"""Preconfigured jobs that run the operators on a corpus. Each takes a Spark session and the corpus data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.frames import with_sql_columns
from tableferry.jobs.inputs import read_table, read_tables
from tableferry.llm.contamination import find_contamination
from tableferry.llm.html_text import extract_main_text
from tableferry.llm.language import LanguageModel, detect_language, train_language_model
from tableferry.llm.link_graph import build_host_mirror_edges
from tableferry.llm.near_duplicates import find_near_duplicate_groups
from tableferry.llm.neighbours import build_index, find_nearest_neighbours
from tableferry.llm.packing import SequenceCapacity, pack_pieces
from tableferry.llm.quality import fit_rule_ensemble, score_quality
from tableferry.llm.repeats import remove_duplicate_spans
from tableferry.llm.tokens import tokenize_into_pieces
from tableferry.llm.url_filter import UrlRule, classify_urls, label_seed_hosts

# Contains a DuckDB query, ``<job>.sql``, for each job whose result is fully specified.
SQL_FOLDER = Path(__file__).with_name("sql")

NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
MIN_QUALITY = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Host name keywords that indicate adult, advertising, gambling and drug spam.
BLOCKED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0")
    return find_nearest_neighbours(
        build_index(vectors, NUM_NEIGHBOURS), queries, NUM_NEIGHBOURS
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's propagated trust and distrust scores."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        URL_RULES,
        label_seed_hosts(pages, URL_RULES, BLOCKED_TERMS),
        more_links=build_host_mirror_edges(pages),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    prediction = detect_language(F.col("text"), build_language_model(docs)).alias(
        "found"
    )
    scored = docs.select("doc_id", _is_language_holdout().alias("held_out"), prediction)
    return scored.select("doc_id", "held_out", "found.*")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that appear earlier in the corpus, and report each document's removed spans."""
    deduplicated = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    return with_sql_columns(
        deduplicated,
        n_removed_chars="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching items."""
    return find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return with_sql_columns(articles, n_chars="bigint(length(text))")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. The labels of a fifth of the documents are held out to measure accuracy."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    is_holdout = _in_fold(0, of=5)
    scored = score_quality(docs, fit_rule_ensemble(docs, labels.filter(~is_holdout)))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return train_language_model(docs.filter(~_is_language_holdout()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, adding a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    capacity = SequenceCapacity()
    pieces = tokenize_into_pieces(
        docs, path, end_id=EOS_TOKEN_ID, max_tokens=capacity.tokens, word_by_word=True
    )
    return pack_pieces(
        with_sql_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), capacity
    )


def _is_language_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes to ``fold``, given ``of`` folds in total. Null ids belong to no fold."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
