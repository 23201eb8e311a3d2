"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import jobs, wu_manber
from tableferry.llm.contamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from tableferry.llm.words import Words
from tableferry.llm.wu_manber import WuManberSearch, WindowMatcher
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    generate_words,
)
from tests.support import to_multiset, physical_plan, read_records

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items, window=13):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    patterns = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            patterns[words[start : start + window]].add(item_id)
    lengths = set(map(len, patterns))
    for doc_id, text in docs:
        words, hits, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in patterns:
                    hits.update(range(start, start + length))
                    matched_ids.update(patterns[words[start : start + length]])
        spans = list(
            zip(
                sorted(n for n in hits if n - 1 not in hits),
                sorted(n + 1 for n in hits if n + 1 not in hits),
            )
        )
        yield doc_id, len(words), len(hits), spans, sorted(
            map(str, matched_ids - {None})
        ), 20 * len(hits) >= len(words) > 0


@pytest.mark.parametrize("portion_bytes", [150, 10_000])
def test_finds_all_matches_with_single_or_multiple_benchmark_chunks(
    frame, portion_bytes
):
    rng = random.Random(6)

    def random_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "c", "É", "é"]) + rng.choice(" _,\n")
            for _ in range(count)
        )

    items = [
        *enumerate(map(random_text, [2, 3, 3, 4, 5, 9, 20, 30, 40, 40, 40, 40])),
        (3, random_text(7)),
        (None, "b b"),
        (50, None),
    ]
    items += [(51, "--"), (52, "single"), (52, "single")]
    docs = [
        *enumerate(random_text(rng.choice([0, 1, 3, 8, 30, 400])) for _ in range(200)),
        (500, "A SINGLE one"),
    ]
    rule = ContaminationRule(window=4, portion_bytes=portion_bytes)
    result = find_contamination(
        frame("doc_id long, text string", *docs), frame(ITEM_SCHEMA, *items), rule
    )
    assert to_multiset(result) == to_multiset(
        brute_force_contamination(docs, items, window=4)
    )


def test_report_matches_brute_force_without_shuffle(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_records(medium_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, _, ids, contaminated in brute_force_contamination(
            docs, items
        )
    ]
    report = jobs.report_contamination(spark, medium_dir)
    assert to_multiset(report) == to_multiset(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in physical_plan(report)


def test_decontaminate_drops_at_five_percent_overlap_and_keeps_edge_cases(frame):
    item = generate_words(13, "item")
    at_threshold, below_threshold = documents(
        (1, " ".join(generate_words(247, 1) + item)),
        (2, " ".join(generate_words(248, 2) + item)),
    )
    benchmark = frame(ITEM_SCHEMA, (1, " ".join(item)), (2, VERY_LONG_TEXT[-300:]))
    docs = frame(DOCUMENT_SCHEMA, *EDGE_CASE_DOCUMENTS, at_threshold, below_threshold)
    assert to_multiset(decontaminate(docs, benchmark)) == to_multiset(
        [*EDGE_CASE_DOCUMENTS, below_threshold]
    )
    assert to_multiset(
        find_contamination(docs, benchmark).filter("n_hit > 0").select("doc_id")
    ) == to_multiset([(1,), (2,), (905,)])


def test_empty_tables_have_no_hits(frame):
    assert (
        find_contamination(
            frame(DOCUMENT_SCHEMA), frame(ITEM_SCHEMA, (1, "word"))
        ).collect()
        == []
    )
    result = find_contamination(
        frame(DOCUMENT_SCHEMA, *documents((1, "two words"))), frame(ITEM_SCHEMA)
    )
    assert to_multiset(result) == to_multiset([(1, 2, 0, [], [], False)])


def test_window_shared_by_many_items_is_verified_once_per_position(monkeypatch):
    prefix = " ".join(generate_words(20, "opening"))
    candidate_counts = []
    original_confirmed = WuManberSearch._confirmed
    items = [
        *((str(n), f"{prefix} question{n}".encode()) for n in range(2000)),
        ("chant", b"la " * 500),
    ]
    monkeypatch.setattr(
        WuManberSearch,
        "_confirmed",
        lambda *args: candidate_counts.append(len(args[-1]))
        or original_confirmed(*args),
    )
    prefix_match, repeated_match = WindowMatcher(items, 13)(
        pa.array([prefix, "la " * 3000])
    ).to_pylist()
    assert sorted(prefix_match["items"]) == sorted(
        map(str, range(2000))
    ) and repeated_match["items"] == ["chant"]
    assert sum(candidate_counts) == (20 - 12) + (3000 - 12)


def test_hash_collisions_do_not_merge_distinct_windows(monkeypatch):
    monkeypatch.setattr(
        wu_manber,
        "_run_hashes",
        lambda words, ends, length: np.zeros(len(ends), np.uint64),
    )
    matcher = WindowMatcher([("1", b"a b c"), ("2", b"a c b"), ("3", b"A, c, b")], 3)
    assert [
        sorted(row["items"])
        for row in matcher(pa.array(["a b c", "a c b"])).to_pylist()
    ] == [["1"], ["2", "3"]]


def test_unrelated_text_is_mostly_skipped(monkeypatch):
    search = WuManberSearch(
        Words([" ".join(generate_words(40, "item")).encode()]), np.arange(28), 13
    )
    lookup_counts = []
    original_slots = search._slots
    monkeypatch.setattr(
        search,
        "_slots",
        lambda text, ends: lookup_counts.append(len(ends))
        or original_slots(text, ends),
    )
    search.stops(Words([" ".join(generate_words(10_000, "other")).encode()]))
    assert sum(lookup_counts) < 1200
