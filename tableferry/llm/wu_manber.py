"""Wu-Manber multi-pattern matching over words instead of characters.

Identical windows are deduplicated, so a prefix shared by thousands of items is compared only once per occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tableferry.llm.batches import as_bytes, slice_by_size, ragged_ranges
from tableferry.llm.words import GOLDEN_RATIO_64, NOT_ALPHANUMERIC, Words, mix64

BLOCK_WORDS = 2

# The scan is vectorized: many cursors advance together, each covering this many words.
_LANE_WORDS = 128
_COMPARISONS_PER_STEP = 1 << 18


class WindowMatcher:
    """Finds n-grams of ``window`` words from ``items`` in texts. A shorter item is matched as a single pattern."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self._names = [name for name, _ in items]
        words = Words([text for _, text in items], NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        # The shortest pattern caps the shift distance, so build separate tables for each pattern length.
        self._searches = [
            WuManberSearch(
                words,
                ragged_ranges(
                    words.first[:-1][lengths == n], words.counts[lengths == n] - n + 1
                ),
                n,
            )
            for n in np.unique(lengths[lengths > 0]).tolist()
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, matched word ``spans`` and the names of the matching ``items``."""
        words = Words(as_bytes(texts), NOT_ALPHANUMERIC)
        # Pad each text by one position so that spans from adjacent texts don't merge.
        text_offsets = words.first + np.arange(len(words.first))
        covered = np.zeros(text_offsets[-1], bool)
        matched_items: list[set[str | None]] = [set() for _ in words.counts]
        for search in self._searches:
            patterns_by_text: dict[int, set[int]] = defaultdict(set)
            for positions, patterns in search.occurrences(words):
                text_ids = words.text_of(positions)
                for offset in range(search.length):
                    covered[positions + text_ids + offset] = True
                for text_id, pattern in zip(text_ids.tolist(), patterns.tolist()):
                    patterns_by_text[text_id].add(pattern)
            for text_id, matches in patterns_by_text.items():
                matched_items[text_id].update(
                    self._names[item]
                    for item in search.texts_with(list(matches)).tolist()
                )

        starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
        base_offsets = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        return pa.StructArray.from_arrays(
            [
                words.counts,
                pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), spans),
                pa.array(
                    [list(names - {None}) for names in matched_items],
                    pa.list_(pa.string()),
                ),
            ],
            ["n_words", "spans", "items"],
        )


class WuManberSearch:
    """Shift table and suffix buckets for the equal-length patterns that begin at ``starts`` in ``words``."""

    def __init__(self, words: Words, starts: np.ndarray, length: int) -> None:
        self._words, self.length = words, length
        first_starts = _find_first_occurrences(words, starts, length)
        self._held_patterns, self._holders = np.divmod(
            np.unique(first_starts << 32 | words.text_of(starts)), 1 << 32
        )
        starts = starts[first_starts == starts]

        self._block = 1 if length <= BLOCK_WORDS else BLOCK_WORDS
        self._slot_bits = (8 * min(len(words), length * len(starts))).bit_length()

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(words, starts + length - shift)] = shift

        buckets = self._buckets(words, starts)
        order = np.argsort(buckets)
        self._sorted_buckets = buckets[order]
        self._starts = starts[order]

    def occurrences(self, text: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of match offsets in ``text`` and the corresponding pattern offsets in ``words``."""
        positions = self.stops(text) - self.length
        positions = positions[
            text.text_of(positions) == text.text_of(positions + self.length - 1)
        ]
        buckets = self._buckets(text, positions)
        lower_bounds = np.searchsorted(self._sorted_buckets, buckets)
        sizes = np.searchsorted(self._sorted_buckets, buckets, "right") - lower_bounds
        for batch in slice_by_size(sizes, _COMPARISONS_PER_STEP):
            patterns = self._starts[ragged_ranges(lower_bounds[batch], sizes[batch])]
            yield self._confirmed(
                text, np.repeat(positions[batch], sizes[batch]), patterns
            )

    def texts_with(self, patterns: Sequence[int]) -> np.ndarray:
        """Return the indices of texts in ``words`` that contain any of the given patterns from :meth:`occurrences`."""
        lower_bounds = np.searchsorted(self._held_patterns, patterns)
        sizes = np.searchsorted(self._held_patterns, patterns, "right") - lower_bounds
        return np.unique(self._holders[ragged_ranges(lower_bounds, sizes)])

    def stops(self, text: Words) -> np.ndarray:
        """Return the end positions of candidate matches. Other positions cost at most one shift table lookup."""
        cursors = np.arange(self.length, len(text) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _confirmed(
        self, text: Words, positions: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for offset in range(self.length):
            same_hash = (
                text.hashes[positions + offset] == self._words.hashes[patterns + offset]
            )
            positions = positions[same_hash]
            patterns = patterns[same_hash]
        pairs = zip(positions.tolist(), patterns.tolist())
        is_match = np.fromiter(
            (
                text.run(a, self.length) == self._words.run(b, self.length)
                for a, b in pairs
            ),
            bool,
        )
        return positions[is_match], patterns[is_match]

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return _run_hashes(words, ends, self._block) >> (64 - self._slot_bits)

    def _buckets(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Compute bucket keys from both the suffix and the first word, since many patterns share a common suffix."""
        return (
            mix64(_run_hashes(words, starts + self.length, self._block))
            ^ words.hashes[starts]
        )


def _find_first_occurrences(
    words: Words, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each window to the start offset of the first identical window."""
    _, first, inverse = np.unique(
        _run_hashes(words, starts + length, length),
        return_index=True,
        return_inverse=True,
    )
    first_starts = starts[first[inverse]]
    for i in np.flatnonzero(first_starts != starts).tolist():
        if words.run(starts[i], length) != words.run(first_starts[i], length):
            first_starts[i] = starts[i]
    return first_starts


def _run_hashes(words: Words, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` words preceding each end offset."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes[ends - offset]
    return hashes
