"""Partition vectors into regions by cosine similarity, so a query only searches the graphs of nearby regions.

The number of regions to probe depends on the data: one or two if the vectors are well clustered, most if they are not.
It is therefore calibrated rather than configured, using an exact search over all vectors for a few trial queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, with_sql_columns
from tableferry.llm.batches import as_matrix, sizes_to_offsets
from tableferry.llm.corpus import checkpoint_step, checkpoint_with_metrics

# Minimum and maximum number of sampled vectors per centroid.
_SAMPLES_PER_CENTROID = 16, 1024
_KMEANS_ITERATIONS = 10
_ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class RoutingConfig:
    """Routing settings. Queries probe enough regions to reach a recall of ``coverage`` on ``trial_queries`` indexed vectors.

    Centroids are fitted on a sample of at most ``sample_components`` scalar values, which also bounds their total size.
    """

    coverage: float = 0.98
    trial_queries: int = 256
    sample_components: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            not 0 < self.coverage <= 1
            or min(self.trial_queries, self.sample_components) < 1
        ):
            raise ValueError(
                "coverage must be above 0 and at most 1, and the sample and the trials not empty"
            )


@dataclass(frozen=True)
class Regions:
    """A partitioning of vectors by nearest centroid, with one extra region for vectors of any other dimension.

    ``sizes`` holds the vector count per region, and ``visits`` is the number of regions a query should probe.
    """

    centres: np.ndarray
    sizes: np.ndarray
    visits: int

    def near(self, vector: Column, num_probes: int, min_vectors: int) -> Column:
        """Select the ``num_probes`` nearest regions, dropping empty ones and adding more to reach ``min_vectors``."""
        centroids, sizes = self.centres, self.sizes

        def select_regions(vectors: pa.Array) -> pa.Array:
            region_lists = []
            for similarities in _iter_centroid_similarities(centroids, vectors):
                order = np.argsort(-similarities, kind="stable")
                below_minimum = (
                    np.cumsum(sizes[order], axis=1) - sizes[order] < min_vectors
                )
                is_eligible = np.isfinite(
                    np.take_along_axis(similarities, order, axis=1)
                ) & (sizes[order] > 0)
                selected = is_eligible & (
                    below_minimum | (np.arange(len(sizes)) < num_probes)
                )
                region_lists.append(
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(selected.sum(axis=1)),
                        order[selected].astype(np.int32),
                    )
                )
            return pa.concat_arrays(region_lists)

        return F.arrow_udf(select_regions, "array<int>")(vector)


def divide(
    df: DataFrame, region_size: int, k: int, config: RoutingConfig
) -> tuple[DataFrame, Regions]:
    """Assign a ``region`` to rows with distinct ``vector`` values, and calibrate the probe count for ``k`` neighbours."""
    df, metrics = checkpoint_with_metrics(
        df, "vectors", count="count(*)", width="coalesce(mode(size(vector), true), 1)"
    )
    num_vectors = metrics["count"]
    dim = metrics["width"]
    target_regions, (min_samples, max_samples) = (
        num_vectors // region_size + 1,
        _SAMPLES_PER_CENTROID,
    )
    sample = _sample_vectors(
        df,
        num_vectors,
        dim,
        max(1, min(config.sample_components // dim, max_samples * target_regions)),
    )
    centroids = fit_centroids(
        sample, min(target_regions, -(-len(sample) // min_samples))
    )

    def assign_regions(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    chunk.argmax(axis=1)
                    for chunk in _iter_centroid_similarities(centroids, vectors)
                ]
            ),
            pa.int32(),
        )

    assigned_df = checkpoint_step(
        df.withColumn("region", F.arrow_udf(assign_regions, "int")("vector")), "regions"
    )
    sizes = np.zeros(len(centroids) + 1, np.int64)
    for region, size in aggregate(assigned_df, ["region"], size="count(*)").collect():
        sizes[region] = size
    region_ranks = _neighbour_region_ranks(
        assigned_df, centroids, sample[: config.trial_queries], k
    )
    num_probes = (
        int(np.quantile(region_ranks, config.coverage, method="higher")) + 1
        if len(region_ranks)
        else 1
    )
    return assigned_df, Regions(centroids, sizes, num_probes)


def fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first rows of a shuffled sample."""
    points = _l2_normalise(sample)
    centroids = points[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        for start in range(0, len(points), _ROWS_PER_STEP):
            chunk = points[start : start + _ROWS_PER_STEP]
            np.add.at(cluster_sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = _l2_normalise(
            np.where(cluster_sums.any(axis=1, keepdims=True), cluster_sums, centroids)
        )
    return centroids


def _sample_vectors(
    df: DataFrame, num_vectors: int, dim: int, sample_size: int
) -> np.ndarray:
    """Return at most ``sample_size`` of the ``num_vectors`` vectors, sampled and shuffled by hash."""
    sampled_df = df.filter(
        f"size(vector) = {dim} AND pmod(xxhash64(vector, 0), {num_vectors // sample_size + 1}) = 0"
    )
    vectors = (
        sampled_df.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    return as_matrix(vectors) if len(vectors) else np.empty((0, dim))


def _neighbour_region_ranks(
    assigned_df: DataFrame, centroids: np.ndarray, trials: np.ndarray, k: int
) -> np.ndarray:
    """For each trial query's ``k`` exact neighbours, return their regions' zero-based ranks by similarity to the query."""
    vectors_df = assigned_df.filter(f"size(vector) = {centroids.shape[1]}").select(
        "region", "vector"
    )
    candidates = vectors_df.mapInArrow(
        partial(_exact_knn_search, trials=trials, k=k),
        "trial long, region long, score double",
    )
    ranked_df = with_sql_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY trial ORDER BY score DESC, region)",
    )
    neighbours = ranked_df.filter(f"rank <= {k}").toArrow()
    region_ranks = np.argsort(
        np.argsort(-_l2_normalise(trials) @ centroids.T, kind="stable")
    )
    return region_ranks[neighbours["trial"].to_numpy(), neighbours["region"].to_numpy()]


def _exact_knn_search(
    batches: Iterable[pa.RecordBatch], trials: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``region, score`` for each trial query's ``k`` nearest neighbours in a partition, excluding self-matches."""
    queries = _l2_normalise(trials)
    trial_indices = {trial.tobytes(): index for index, trial in enumerate(trials)}
    scores = np.full((len(trials), k), -np.inf)
    regions = np.zeros((len(trials), k), np.int64)
    for chunk in (
        batch.slice(start, _ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
    ):
        vectors = as_matrix(chunk["vector"])
        dot_products = np.nan_to_num(queries @ vectors.T)
        for row in np.flatnonzero(np.isin(vectors[:, 0], trials[:, 0])):
            dot_products[trial_indices.get(vectors[row].tobytes(), []), row] = -np.inf
        scores = np.hstack([scores, dot_products])
        regions = np.hstack(
            [regions, np.broadcast_to(chunk["region"].to_numpy(), dot_products.shape)]
        )
        top_k = np.argpartition(-scores, k - 1)[:, :k]
        scores = np.take_along_axis(scores, top_k, axis=1)
        regions = np.take_along_axis(regions, top_k, axis=1)
    is_valid = np.isfinite(scores)
    yield pa.record_batch(
        {
            "trial": is_valid.nonzero()[0],
            "region": regions[is_valid],
            "score": scores[is_valid],
        }
    )


def _iter_centroid_similarities(
    centroids: np.ndarray, vectors: pa.Array
) -> Iterator[np.ndarray]:
    """Yield vector-to-region similarities in chunks, with ``-inf`` for regions that cannot contain a neighbour."""
    for start in range(0, len(vectors), _ROWS_PER_STEP):
        chunk = vectors.slice(start, _ROWS_PER_STEP)
        matches_dim = (chunk.value_lengths().to_numpy() == centroids.shape[1]) & (
            len(centroids) > 0
        )
        similarities = np.full((len(chunk), len(centroids) + 1), -np.inf)
        similarities[~matches_dim, -1] = 0
        if matches_dim.any():
            similarities[matches_dim, :-1] = (
                _l2_normalise(as_matrix(chunk.filter(matches_dim))) @ centroids.T
            )
        yield similarities


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
