"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tableferry.llm.batches import sizes_to_offsets, ragged_ranges

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch, with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``first[t]`` up to ``first[t + 1]``.
    ``raw`` holds the original texts at the same offsets, separated by newlines.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        # Pad the buffer so an 8-byte read from any offset in a word stays in bounds.
        self.raw = b"\n".join([b"", *texts, b" " * 8])
        self.data = self.raw.translate(
            bytes.maketrans(separators, b" " * len(separators)).lower()
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = self._eight_bytes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        block_offsets = 8 * ragged_ranges(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = mix64(
            self._eight_bytes(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.first, positions, "right") - 1

    def run(self, position: int, count: int) -> list[bytes]:
        """Return ``count`` consecutive words starting at ``position``."""
        return self.data[
            self.starts[position] : self.ends[position + count - 1]
        ].split()

    def _eight_bytes(self, offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (
            mix64(strided_view[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )
