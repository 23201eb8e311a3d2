"""Tests for text statistics, quality rules and rule weights. The low-quality text is synthetic."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import jobs, quality
from tableferry.llm.quality import (
    Condition,
    RuleEnsemble,
    TrainingConfig,
    fit_rule_ensemble,
    score_quality,
    parse_tree_paths,
)
from tableferry.llm.text_statistics import compute_statistics
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
)
from tests.support import to_multiset, physical_plan, read_records, count_shuffled_rows

LABEL_SCHEMA = "doc_id long, quality int"

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2
  If (feature 1 <= 1.0E2)
   If (feature 1 <= 7.5)
    Predict: 0.0
   Else (feature 1 > 7.5)
    Predict: 1.0
  Else (feature 1 > 1.0E2)
   Predict: 1.0
"""


def test_statistics_match_hand_computed_values():
    ratios = [2 / 19, 1 / 19, 1 / 19, 2 / 19, 4 / 19, 4 / 6, 2 / 6, 2 / 6, 2 / 3, 1 / 3]
    assert compute_statistics("Go gO 7 a.\né#\né#\n".encode()) == pytest.approx(
        (19, 6, 13 / 6, 2, *ratios)
    )
    assert set(compute_statistics(b"")) == {0}


def test_parses_path_to_each_tree_node_as_rule():
    assert list(parse_tree_paths(TREE_DEBUG_STRING)) == [
        (("words", "<=", 100),),
        (("words", "<=", 7.5),),
        (("words", "<=", 100), ("words", ">", 7.5)),
        (("words", ">", 100),),
    ]


def test_compiled_rules_match_python_scores_on_edge_cases(frame):
    empty_rule = (Condition("size", "<=", 0.5),)
    word_count_rule = (Condition("words", ">", 3), Condition("words", "<=", 1e5))
    scored_df = score_quality(
        frame(DOCUMENT_SCHEMA, *EDGE_CASE_DOCUMENTS),
        RuleEnsemble(0.25, {empty_rule: -2.0, word_count_rule: 1.5}),
    )
    rows = scored_df.collect()
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS)
        and physical_plan(scored_df).count("ArrowEvalPython") == 1
    )
    for row in rows:
        text = row.text or ""
        log_odds = 0.25 - 2 * (not text) + 1.5 * (3 < len(text.split()) <= 1e5)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_fits_sparse_ensemble_on_bounded_sample(frame):
    texts = [
        generate_prose(40 + n, n) if n % 3 else "BUY!! NOW!! " * (20 + n)
        for n in range(150)
    ]
    docs = frame(DOCUMENT_SCHEMA, *documents(*enumerate(texts)), *EDGE_CASE_DOCUMENTS)
    labels = frame(
        LABEL_SCHEMA,
        *((n, int(n % 3 > 0)) for n in range(120)),
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (901, 0),
    )
    model = fit_rule_ensemble(
        docs, labels, TrainingConfig(max_rows=60, trees=4, penalty=0.02)
    )
    assert 0 < len(model.weights) <= 12
    held_out_rows = score_quality(
        docs.filter("doc_id BETWEEN 120 AND 150"), model
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in held_out_rows)


def test_sampling_avoids_shuffling_a_full_sample_per_partition(spark):
    labelled_df = spark.range(0, 40_000, 1, 8).selectExpr("id", "id % 2 AS label")
    hash_col = F.xxhash64("id")
    sample_df = quality._sample_by_lowest_hash(labelled_df, hash_col, 500)
    assert to_multiset(sample_df) == to_multiset(
        labelled_df.orderBy(hash_col).limit(500)
    )
    assert (
        count_shuffled_rows(
            spark, lambda: sample_df.write.save(format="noop", mode="overwrite")
        )
        < 1500
    )


@pytest.mark.parametrize(
    "labels, score",
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0), (3, 0)], 2 / 5)],
)
def test_falls_back_to_prior_without_training_signal(frame, labels, score):
    docs = frame(DOCUMENT_SCHEMA, *documents((1, "same"), (2, "same"), (3, "same")))
    model = fit_rule_ensemble(docs, frame(LABEL_SCHEMA, *labels))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 3
    )
    assert score_quality(frame(DOCUMENT_SCHEMA), model).collect() == []


def test_accuracy_on_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(medium_dir, "labels")
    }
    predictions = jobs.classify_quality(spark, medium_dir).collect()
    assert len(predictions) == len(read_records(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
