"""Executor-side near-duplicate detection: compute MinHash signatures, count collisions and verify candidate pairs.

A signature is a list of tokens. Each token packs a coordinate-value pair into one integer: the minimum hash, with its
coordinate index in the lowest byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from xxhash import xxh3_128_digest

from tableferry.llm.batches import as_bytes, iter_sorted_groups, split_text_batches
from tableferry.llm.words import GOLDEN_RATIO_64, Words, mix64

TILE_KEY = ("list", "row_block", "column_block")

_COORDINATE_MASK = 0xFF
_SHINGLES_PER_STEP = 1024
_ROWS_PER_BATCH = 512
_PAIRED_MEMBERS_SCHEMA = pa.schema(
    dict.fromkeys((*TILE_KEY, "node", "component"), pa.int64())
    | {"partners": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    ``miss_rate`` bounds the false negative rate at exactly that threshold; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= _COORDINATE_MASK + 1
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100, and coordinates from 1 to 256"
            )
        if not self.min_matches:
            raise ValueError(
                "these coordinates are too few to keep the miss rate at this similarity"
            )

    def links(
        self, overlap: ArrayLike, size: ArrayLike, other_size: ArrayLike
    ) -> ArrayLike:
        """Return whether sets of these sizes with ``overlap`` common shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def sign(settings: MinHash, texts: pa.Array) -> pa.Array:
    """Compute each text's ``n_shingles``, shingle set ``digest`` and ``signature``; the last two are null for an empty set."""
    coordinates = np.arange(settings.coordinates, dtype=np.uint64)
    permutations = (mix64((coordinates + 1) * GOLDEN_RATIO_64) | 1)[:, None]
    rows = []
    for shingles in _shingle_hashes(Words(as_bytes(texts)), settings.shingle_words):
        if not len(shingles):
            rows.append((0, None, None))
            continue
        chunks = (
            shingles[start : start + _SHINGLES_PER_STEP]
            for start in range(0, len(shingles), _SHINGLES_PER_STEP)
        )
        min_hashes = np.minimum.reduce(
            [(permutations * chunk).min(axis=1) for chunk in chunks]
        )
        rows.append(
            (
                len(shingles),
                xxh3_128_digest(shingles),
                (min_hashes >> 8 << 8 | coordinates).view(np.int64),
            )
        )
    fields = {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
    return pa.array(rows, pa.struct(fields))


def list_shingles(
    batches: Iterable[pa.RecordBatch], settings: MinHash
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``text`` into one row per distinct ``shingle`` hash."""
    for batch in split_text_batches(batches):
        shingle_sets = list(
            _shingle_hashes(Words(as_bytes(batch["text"])), settings.shingle_words)
        )
        repeated = batch.drop_columns("text").take(
            np.repeat(np.arange(len(batch)), list(map(len, shingle_sets)))
        )
        yield repeated.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def count_collisions(
    batches: Iterable[pa.RecordBatch], settings: MinHash
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs per tile: members on different sides with enough collisions and ``sharable`` shingles.

    Input must be sorted by tile and then ``block``, with ``tokens`` ordered rarest first. Only paired members are
    emitted, and the earlier member of each pair lists the later one in ``partners``. A pooled list (``is_pool``)
    checks all of its pairs; other lists skip pairs that also share a rarer token.
    """
    min_matches = settings.min_matches
    tiles = iter_sorted_groups(batches, TILE_KEY)
    paired_rows = (
        row
        for tile in tiles
        for row in _find_candidate_pairs(tile, settings, min_matches)
    )
    for rows in batched(paired_rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_PAIRED_MEMBERS_SCHEMA)


def confirm_pairs(
    batches: Iterable[pa.RecordBatch], settings: MinHash
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs by exact Jaccard similarity and yield edges ``a, b`` between their components.

    Pairs already connected by earlier edges in the tile are skipped, so a tile yields fewer edges than it has members.
    """
    edges = (
        edge
        for tile in iter_sorted_groups(batches, TILE_KEY)
        for edge in _spanning_edges(tile, settings)
    )
    for rows in batched(edges, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), names=["a", "b"])


def shingle_set(text: bytes, size: int) -> set[bytes]:
    """Return the distinct shingles of ``size`` words. A shorter text becomes a single shingle."""
    words = text.lower().split()
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def _shingle_hashes(words: Words, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    # Zero-pad after each text so that shingles never cross text boundaries and short texts still fill one shingle.
    pad_offsets = size * np.arange(len(words.first))
    padded = np.zeros(len(words) + pad_offsets[-1], np.uint64)
    padded[np.arange(len(words)) + np.repeat(pad_offsets[:-1], words.counts)] = (
        words.hashes
    )
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    for start, count in zip((words.first + pad_offsets).tolist(), counts.tolist()):
        text_hashes = np.sort(hashes[start : start + count])
        yield np.concatenate(
            [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
        )


def _find_candidate_pairs(
    tile: pa.RecordBatch, settings: MinHash, min_matches: int
) -> list[tuple]:
    key = token, row_block, column_block = [tile[name][0].as_py() for name in TILE_KEY]
    blocks, sides, nodes, components = (
        tile[name].to_numpy() for name in ("block", "side", "node", "component")
    )
    sizes = tile["n_shingles"].to_numpy()
    max_overlap = tile["sharable"].to_numpy()
    tokens = tile["tokens"].flatten().to_numpy()
    row_indices = tile["tokens"].value_parent_indices().to_numpy()

    # Coordinates whose value is unique to one text get a sentinel that never collides.
    signatures = (
        np.arange(len(tile))[:, None] << 8 | np.arange(settings.coordinates) ^ 1
    )
    signatures[row_indices, tokens & _COORDINATE_MASK] = tokens
    frequency_rank = np.zeros_like(signatures)
    frequency_rank[row_indices, tokens & _COORDINATE_MASK] = np.arange(len(tokens))

    partners = {}
    is_paired = np.zeros(len(tile), bool)
    first_column = np.searchsorted(blocks, column_block)
    is_pool = tile["is_pool"][0].as_py()
    for row in np.flatnonzero(blocks[:-1] == row_block).tolist():
        start = max(row + 1, first_column)
        can_match = settings.links(
            np.minimum(max_overlap[start:], max_overlap[row]), sizes[start:], sizes[row]
        )
        candidates = start + np.flatnonzero(can_match & (sides[start:] != sides[row]))
        collisions = signatures[candidates] == signatures[row]
        is_match = collisions.sum(axis=1) >= min_matches
        if not is_pool:
            is_rarer = (
                frequency_rank[row] < frequency_rank[row, token & _COORDINATE_MASK]
            )
            is_match &= ~(collisions & is_rarer).any(axis=1)
        if is_match.any():
            partners[row] = nodes[candidates[is_match]]
            is_paired[row] = is_paired[candidates[is_match]] = True
    return [
        (*key, nodes[i], components[i], partners.get(i, nodes[:0]))
        for i in np.flatnonzero(is_paired).tolist()
    ]


def _spanning_edges(tile: pa.RecordBatch, settings: MinHash) -> list[tuple[int, int]]:
    row_by_node = {node: row for row, node in enumerate(tile["node"].to_pylist())}
    components = tile["component"].to_pylist()
    parents = dict(zip(components, components))

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return shingle_set(
            tile["text"][row].as_buffer().to_pybytes(), settings.shingle_words
        )

    def find_root(component: int) -> int:
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component

    for left_row, partners in enumerate(tile["partners"]):
        for right_row in map(row_by_node.get, partners.values.to_numpy().tolist()):
            roots = find_root(components[left_row]), find_root(components[right_row])
            if roots[0] != roots[1]:
                left = get_shingles(left_row)
                right = get_shingles(right_row)
                if settings.links(len(left & right), len(left), len(right)):
                    parents[max(roots)] = min(roots)
    return [
        (component, find_root(component))
        for component in parents
        if parents[component] != component
    ]
