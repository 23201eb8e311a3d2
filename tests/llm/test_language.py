"""Tests for PPM code lengths against a reference coder, and language ID on held-out and edge-case documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import jobs, ppm
from tableferry.llm.language import (
    filter_by_language,
    detect_language,
    train_language_model,
)
from tests.llm.texts import EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA, documents
from tests.support import to_multiset, read_records

NGRAM_ORDER = 3
TRAINING_SAMPLES = [
    ("en", "the cat and the hat"),
    ("en", "that"),
    ("en", "that"),
    ("de", "die Kätzin und der Hut"),
    ("de", "d"),
    ("de", ""),
    ("fr", None),
    (None, "sans nom"),
]


def reference_code_length(samples, text):
    context_counts = defaultdict(Counter)
    for sample in samples:
        for pos, byte in enumerate(sample):
            for length in range(min(NGRAM_ORDER, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(NGRAM_ORDER, pos), -1, -1):
            counts = context_counts[text[pos - length : pos]]
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string").coalesce(2),
        order=NGRAM_ORDER,
    )


@pytest.mark.parametrize("stretch", [5, 1000])
def test_code_lengths_match_reference_for_any_slice_size(model, monkeypatch, stretch):
    monkeypatch.setattr(ppm, "SLICE_BYTES", stretch)
    rng = random.Random(1)
    fragments = ["the ", "at", "und", "ä", "d", "\0", "z"]
    texts = ["".join(rng.choices(fragments, k=size % 9)).encode() for size in range(60)]
    assert model.keys() == {"de", "en"}
    for language, tree in model.items():
        samples = [
            text.encode() for label, text in TRAINING_SAMPLES if label == language
        ]
        expected = [reference_code_length(samples, text) for text in texts]
        assert ppm.compute_code_lengths([tree], texts)[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"", b"t", b"the", b"zat", b"qqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = ppm.compute_code_lengths(
        [model["en"]], [context, *(context + bytes([byte]) for byte in range(256))]
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_filtered_out(model, frame):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *documents((1, "12 + 3 😀"), (2, "der Hut"), (3, "the hat")),
    ]
    docs = frame(DOCUMENT_SCHEMA, *rows)
    predictions = dict(
        docs.select("text", detect_language(F.col("text"), model)).collect()
    )
    non_alpha_texts = {None, "", " \t\r\n", "12 + 3 😀"}
    assert {
        text
        for text, prediction in predictions.items()
        if prediction == ("und", 0, None)
    } == non_alpha_texts
    assert (predictions["der Hut"].lang_pred, predictions["the hat"].lang_pred) == (
        "de",
        "en",
    )
    assert to_multiset(filter_by_language(docs, model, min_score=0)) == to_multiset(
        row for row in rows if row[1] not in non_alpha_texts
    )
    assert to_multiset(
        filter_by_language(docs.filter("doc_id < 9"), model, ["de"])
    ) == to_multiset(documents((2, "der Hut")))


def test_tie_breaks_alphabetically_and_falls_below_min_score(frame):
    docs = frame("lang string, text string", ("b", "same"), ("a", "same"))
    tied_model = train_language_model(docs)
    assert docs.select(detect_language(F.col("text"), tied_model)).first()[0][:2] == (
        "a",
        0.5,
    )
    assert filter_by_language(docs, tied_model).isEmpty()


def test_model_trained_on_empty_table_predicts_undetermined(frame):
    docs = frame(DOCUMENT_SCHEMA, *documents((1, "word"), (2, "7")))
    empty_model = train_language_model(frame(DOCUMENT_SCHEMA))
    assert to_multiset(
        docs.select(detect_language(F.col("text"), empty_model).lang_pred)
    ) == {("und",): 2}
    assert to_multiset(filter_by_language(docs, empty_model)) == to_multiset(
        documents((1, "word"))
    )


def test_model_size_respects_max_grams(spark, small_dir):
    trees = train_language_model(
        spark.read.parquet(f"{small_dir}/documents.parquet"), max_grams=2000
    )
    assert len(trees) == 4 and 500 < sum(map(len, trees.values())) <= 2000


def test_filter_drops_unknown_scripts_but_keeps_unseen_words(spark, frame, medium_dir):
    trees = train_language_model(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    texts = (
        "The quick brown fox jumps over the lazy dog.",
        "Съешь же ещё этих мягких булок.",
        "敏捷的棕色狐狸跳过了懒狗",
    )
    assert to_multiset(
        filter_by_language(frame("text string", *zip(texts)), trees)
    ) == {texts[:1]: 1}


def test_held_out_documents_are_excluded_from_training(frame):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    docs = frame(
        "doc_id long, text string, lang string",
        (held_out_id, "secret", "xx"),
        (None, "plain", "en"),
    )
    assert jobs.build_language_model(docs).keys() == {"en"}


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(medium_dir, "documents")
    }
    predictions = jobs.identify_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
