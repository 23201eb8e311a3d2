"""Byte-level prediction by partial matching (PPM) with static counts, escape method C and exclusion.

A gram is a byte n-gram packed into one integer after a leading 1 bit. This makes ``gram >> 8`` its context and 1 the
empty context, and lets grams of all lengths share one table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    sizes_to_offsets,
    split_text_batches,
)

MAX_ORDER = 6
BYTE_VALUES = 256

_MAX_BUFFERED_COUNTS = 1_000_000


class ContextTree:
    """PPM model for one language, storing each context's code lengths in bits for observed bytes and for the escape.

    In a context seen ``n`` times with ``d`` distinct bytes, a byte seen ``c`` times has probability ``c / (n + d)``
    and the escape has ``d / (n + d)``. An escape excludes those bytes from the next lower-order context. Since counts
    are static, this rescales that context's probabilities by a constant, which is included in the escape cost.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        """``grams`` must be distinct and include all of their suffixes."""
        self.order = order
        self._grams = pd.Index(grams)
        contexts, context_ids = np.unique(grams >> 8, return_inverse=True)
        self._contexts = pd.Index(contexts)
        distinct_counts = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + distinct_counts
        self._gram_bits = np.log2(totals[context_ids] / counts)

        # Probability mass left in the lower-order context after exclusion. The empty context falls back to uniform.
        remaining_mass = np.maximum(BYTE_VALUES - distinct_counts, 1) / BYTE_VALUES
        for length in range(2, order + 2):
            gram_ids = np.flatnonzero(grams >> 8 * length == 1)
            suffix_ids = self._grams.get_indexer(suffix(grams[gram_ids], length - 1))
            excluded_mass = np.bincount(
                context_ids[gram_ids],
                counts[suffix_ids] / totals[context_ids[suffix_ids]],
            )
            remaining_mass[context_ids[gram_ids]] = (
                1 - excluded_mass[context_ids[gram_ids]]
            )
        self._escape_bits = np.log2(totals / distinct_counts * remaining_mass)

    def __len__(self) -> int:
        return len(self._grams)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte."""
        bits = np.zeros(len(grams))
        positions = np.arange(len(grams))
        for length in range(self.order + 1, 0, -1):
            is_current_order = grams >> 8 * length == 1
            gram_ids = self._grams.get_indexer(grams)
            is_coded = is_current_order & (gram_ids >= 0)
            bits[positions[is_coded]] += self._gram_bits[gram_ids[is_coded]]
            grams = grams[~is_coded]
            positions = positions[~is_coded]
            is_current_order = is_current_order[~is_coded]
            context_ids = self._contexts.get_indexer(grams >> 8)
            is_escaped = is_current_order & (context_ids >= 0)
            bits[positions[is_escaped]] += self._escape_bits[context_ids[is_escaped]]
            grams = np.where(is_current_order, suffix(grams, length - 1), grams)
        bits[positions] += np.log2(BYTE_VALUES)
        return bits


def suffix(grams: np.ndarray, length: int) -> np.ndarray:
    """Truncate each gram to its last ``length`` bytes."""
    leading_bit = 1 << 8 * length
    return grams & (leading_bit - 1) | leading_bit


def compute_code_lengths(
    trees: Sequence[ContextTree], texts: Sequence[bytes]
) -> np.ndarray:
    """Return the total code length in bits of each text (rows) under each tree (columns)."""
    totals = np.zeros((len(texts), len(trees)))
    for grams, offsets in _iter_longest_grams(texts, trees[0].order):
        codes, unique_grams = pd.factorize(grams)
        text_indices = np.flatnonzero(np.diff(offsets))
        for tree_index, tree in enumerate(trees):
            totals[text_indices, tree_index] += np.add.reduceat(
                tree.bits(unique_grams)[codes], offsets[text_indices]
            )
    return totals


def count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``lang, text`` rows into partial counts ``lang, gram, n`` of the longest gram ending at each byte."""
    buffer: list[pa.Table] = []
    for batch in split_text_batches(batches, 8 * SLICE_BYTES):
        for language in batch["lang"].unique():
            for grams, _ in _iter_longest_grams(
                as_bytes(batch["text"].filter(pc.equal(batch["lang"], language))), order
            ):
                unique_grams, counts = np.unique(grams, return_counts=True)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(unique_grams)),
                            "gram": unique_grams,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from _sum_gram_counts(buffer)
                    buffer = []
    if buffer:
        yield from _sum_gram_counts(buffer)


def _sum_gram_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        totals.select(["lang", "gram", "n_sum"])
        .rename_columns(["lang", "gram", "n"])
        .to_batches()
    )


def _iter_longest_grams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of the concatenated texts, yield the longest gram ending at each byte and the text offsets in the slice."""
    data = b"".join([bytes(7), *texts])
    offsets = sizes_to_offsets([len(text) for text in texts])
    for start in range(0, offsets[-1], SLICE_BYTES):
        size = min(SLICE_BYTES, offsets[-1] - start)
        grams = suffix(
            np.ndarray(size, ">i8", data, start, (1,)).astype(np.int64), order + 1
        )
        for length in range(order, 0, -1):
            to_truncate = offsets - start + length - 1
            to_truncate = to_truncate[(to_truncate >= 0) & (to_truncate < size)]
            grams[to_truncate] = suffix(grams[to_truncate], length)
        yield grams, np.clip(offsets - start, 0, size)
