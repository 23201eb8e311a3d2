"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import jobs
from tableferry.llm.neighbours import (
    NNDescentConfig,
    build_index,
    find_nearest_neighbours,
)
from tableferry.llm.regions import RoutingConfig, divide
from tests.support import to_multiset, read_records

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        scores = (
            np.array([vectors[vec_id] for vec_id in candidate_ids], float).reshape(
                -1, len(vectors[query_id])
            )
            @ vectors[query_id]
        )
        for rank, (neg_score, vec_id) in enumerate(
            sorted(zip(-scores, candidate_ids))[:k], 1
        ):
            yield query_id, rank, vec_id, -neg_score


def recall(actual, expected):
    expected = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert [row.score for row in hits] == pytest.approx(
        [expected[row[0], row[2]] for row in hits], rel=1e-12
    )
    return len(hits) / len(expected)


def test_embedding_search_has_high_recall(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(medium_dir, "embeddings")
    }
    query_ids = [n for n in vectors if n % 20 == 0]
    neighbours = jobs.find_neighbours(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in neighbours) == to_multiset(
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    )
    assert recall(neighbours, brute_force_neighbours(vectors, query_ids, 20)) >= 0.99


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(frame):
    rng = np.random.default_rng(9)
    matrix = (rng.normal(size=(4500, 24)) * rng.lognormal(0, 0.4, (4500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = frame(VECTOR_SCHEMA, *vectors.items())
    index = build_index(vectors_df, 10, NNDescentConfig(degree=12, shard_nodes=1600))
    neighbours = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, beam=32, block_queries=40
    ).collect()
    assert index.shards == 2 and index.nodes.count() == 3001
    assert (
        recall(neighbours, brute_force_neighbours(vectors, range(0, 4500, 50), 10))
        >= 0.95
    )

    nodes = index.nodes.filter("shard % 2 = 0").orderBy("node").collect()
    similarities = np.inner(*[[node.vector for node in nodes]] * 2)
    np.fill_diagonal(similarities, -np.inf)
    assert (
        np.mean(
            [
                nearest in node.links
                for node, nearest in zip(nodes, similarities.argmax(axis=1))
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("clusters", [220, 8000])
def test_recall_on_full_shard_of_clustered_or_unclustered_vectors(spark, clusters):
    rng = np.random.default_rng(14)
    matrix = rng.normal(size=(clusters, 64))[
        rng.permutation(8000) % clusters
    ] + 0.1 * rng.normal(size=(8000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(8000), "embedding": list(matrix)})
    )
    neighbours = find_nearest_neighbours(
        build_index(vectors_df, 20), vectors_df.filter("vec_id % 50 = 0"), 20
    ).collect()
    assert (
        recall(
            neighbours,
            brute_force_neighbours(dict(enumerate(matrix)), range(0, 8000, 50), 20),
        )
        >= 0.95
    )


def test_clustered_queries_probe_few_regions_and_oversized_region_is_split(spark):
    rng = np.random.default_rng(3)
    cluster_ids = np.where(np.arange(6000) % 3, rng.integers(1, 60, 6000), 0)
    matrix = rng.normal(size=(60, 32))[cluster_ids] + 0.2 * rng.normal(size=(6000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(6000), "embedding": list(matrix)})
    )
    index = build_index(vectors_df, 10, NNDescentConfig(degree=10, shard_nodes=200))
    neighbours = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), 10, beam=32, block_queries=16
    ).collect()
    assert (
        recall(
            neighbours,
            brute_force_neighbours(dict(enumerate(matrix)), range(0, 6000, 50), 10),
        )
        >= 0.95
    )
    assert index.regions.visits <= len(index.regions.centres) / 4
    assert (
        index.regions.sizes.max()
        > 250
        > max(size for _, size in index.nodes.groupBy("shard").count().collect())
    )


def test_query_probes_more_regions_until_it_has_enough_candidates(frame):
    vectors = dict(
        enumerate(
            np.random.default_rng(4).integers(1, 99, (64, 6)).astype(float).tolist()
        )
    )
    vectors_df = frame(VECTOR_SCHEMA, *vectors.items())
    index = build_index(vectors_df, 70, NNDescentConfig(shard_nodes=16))
    assert len(index.regions.centres) == 4
    assert to_multiset(
        find_nearest_neighbours(index, vectors_df, 70, visits=1)
    ) == to_multiset(brute_force_neighbours(vectors, vectors, 70))


def test_small_sample_limits_centroids_but_all_vectors_are_assigned(frame):
    vectors = [
        *np.random.default_rng(5).normal(size=(500, 2)).tolist(),
        [1e300, 1e300],
        [1e-300, 0],
        [1, 2, 3],
    ]
    vectors_df = frame("vector array<double>", *zip(vectors))
    assigned_df, regions = divide(
        vectors_df, 10, 5, RoutingConfig(sample_components=128)
    )
    assert 1 < len(regions.centres) <= 4 and np.isfinite(regions.centres).all()
    assert (assigned_df.count(), regions.sizes.sum(), regions.sizes[-1]) == (
        503,
        503,
        1,
    )


def test_search_is_exact_on_small_edge_case_input(frame):
    valid_vectors = {
        -4: [1, 0],
        5: [1, 0],
        6: [1, 0],
        7: [1, 9],
        8: [-1, -1],
        9: [1, 2, 3],
        10: [3, 2, 1],
        11: [7],
    }
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        *valid_vectors.items(),
        (7, [1, 9]),
        (None, [5, 5]),
        *enumerate(invalid_vectors, 20),
    ]
    vectors_df = frame(
        f"{VECTOR_SCHEMA}, id int, vector int, shard int",
        *((*row, 1, 2, 3) for row in rows),
    )
    index = build_index(vectors_df, 20)
    for k in (2, 20):
        assert to_multiset(
            find_nearest_neighbours(index, vectors_df, k)
        ) == to_multiset(brute_force_neighbours(valid_vectors, valid_vectors, k))
    with pytest.raises(ValueError, match="at most 20"):
        find_nearest_neighbours(index, vectors_df, 21)


def test_empty_index_returns_no_neighbours(frame):
    assert (
        find_nearest_neighbours(
            build_index(frame(VECTOR_SCHEMA), 3), frame(VECTOR_SCHEMA, (1, [1.0])), 3
        ).collect()
        == []
    )
