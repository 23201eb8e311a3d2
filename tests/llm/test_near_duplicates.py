"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tableferry.frames import with_sql_columns
from tableferry.llm import jobs, near_duplicates
from tableferry.llm.minhash import MinHash, sign
from tableferry.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    generate_prose,
    generate_words,
)
from tests.support import to_multiset, read_records


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 4 * len(shingles[a]) >= 3 * len(shingles[b]) >= 2 * len(shingles[a])
            else 0
        )
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def borderline():
    """Return texts near the Jaccard threshold: a large sparse group, a long chain, shared boilerplate and boundary cases."""
    rng, texts = random.Random(2), []
    for variant in range(120):
        edited = generate_words(100, "group")
        for pos in rng.sample(range(100), rng.randint(1, 4)):
            edited[pos] = f"edit{variant}"
        texts.append(edited)
    texts += [
        generate_words(400, "chain")[start : start + 74] for start in range(0, 300, 10)
    ]
    texts += [
        generate_words(60, "boilerplate") + generate_words(11, page)
        for page in range(40)
    ]
    texts += [
        generate_words(64, "core") + generate_words(n_extra, f"page{n_extra}")
        for n_extra in range(0, 30, 2)
    ]
    texts += [generate_words(count, "exact") for count in (7, 8)] + [
        generate_words(count, "below") for count in (78, 104)
    ]
    texts += [["a", "b"], ["A\t\nB"], ["b", "a"], ["a", "b", "c"], ["É"], ["é"], [], []]
    return dict(zip(rng.sample(range(-50, 900), len(texts)), map(" ".join, texts)))


def test_tiling_posting_lists_preserves_all_edges(frame, borderline):
    docs = frame("doc_id long, text string", *borderline.items())
    assert to_multiset(
        find_near_duplicate_groups(docs, block_weight=30_000)
    ) == to_multiset(brute_force_near_duplicates(borderline))


def test_merging_posting_lists_finds_all_edges_without_head_pass(
    frame, borderline, monkeypatch
):
    original_around_heads = near_duplicates._around_heads
    monkeypatch.setattr(
        near_duplicates,
        "_around_heads",
        lambda prefixes: original_around_heads(prefixes.limit(0)),
    )
    docs = frame("doc_id long, text string", *borderline.items())
    assert to_multiset(
        find_near_duplicate_groups(docs, block_weight=50_000)
    ) == to_multiset(brute_force_near_duplicates(borderline))


def test_corpus_groups_match_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    assert to_multiset(jobs.group_near_duplicates(spark, medium_dir)) == to_multiset(
        brute_force_near_duplicates(texts)
    )


@pytest.mark.parametrize(
    "side, sharable", [("least(id, 3)", "100"), ("id", "if(id < 3, 100, 85)")]
)
def test_posting_list_skewed_by_one_component_or_template_has_linear_cost(
    spark, side, sharable
):
    postings = with_sql_columns(
        spark.range(5000),
        list="7",
        node="id",
        n_shingles="100",
        side=side,
        sharable=sharable,
    )
    tiles = near_duplicates._tiles(
        with_sql_columns(postings, component="side"), MinHash(), block_weight=200_000
    )
    tile_sizes = [
        row["count"]
        for row in tiles.groupBy("row_block", "column_block").count().collect()
    ]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 5200


def test_sparse_group_is_merged_once_across_shared_posting_lists(frame, monkeypatch):
    rng = random.Random(3)
    texts = {}
    row_counts = []
    original_tiles = near_duplicates._tiles
    for variant in range(300):
        edited = generate_words(150, "group")
        for pos in rng.sample(range(150), 3):
            edited[pos] = f"edit{variant}"
        texts[variant] = " ".join(edited)

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    assert to_multiset(
        find_near_duplicate_groups(frame("doc_id long, text string", *texts.items()))
    ) == to_multiset(brute_force_near_duplicates(texts))
    assert 0 < row_counts[-1] <= 3 * len(texts)


def test_large_components_sharing_only_an_external_node_are_not_pooled(spark):
    components = spark.range(1, 2001).selectExpr(
        "id % 2 AS list", "id AS node", "1 + id % 2 AS side"
    )
    postings = with_sql_columns(
        components.union(spark.range(2).selectExpr("id", "0", "0")),
        n_shingles="100",
        sharable="100",
    )
    assert to_multiset(
        near_duplicates._merge_overlapping_postings(postings, MinHash())
    ) == to_multiset(with_sql_columns(postings, is_pool="false"))


def test_deduplication_keeps_one_row_per_group_on_edge_cases(frame):
    duplicates = documents(
        (990, VERY_LONG_TEXT + " More."),
        (991, generate_prose(60, "other")),
        (None, generate_prose(60, "one")),
    )
    assert to_multiset(
        drop_near_duplicates(frame(DOCUMENT_SCHEMA, *EDGE_CASE_DOCUMENTS, *duplicates))
    ) == to_multiset(set(EDGE_CASE_DOCUMENTS))


def test_empty_table_has_no_groups(frame):
    assert find_near_duplicate_groups(frame(DOCUMENT_SCHEMA)).collect() == []


def test_minhash_collisions_follow_binomial_distribution():
    config = MinHash()
    texts = pa.array(
        [
            " ".join(generate_words(count, pair))
            for pair in range(2000)
            for count in (34, 44)
        ]
    )
    signatures = np.array(sign(config, texts).field("signature").to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.75, rel=0.01)
    assert collisions.var() == pytest.approx(96 * 0.75 * 0.25, rel=0.15)
    assert collisions.min() > config.min_matches == 50


def test_minhash_rejects_too_few_coordinates():
    with pytest.raises(ValueError, match="too few"):
        MinHash(coordinates=4)
