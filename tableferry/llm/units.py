"""Executor-side functions for substring deduplication: hash text units and remove the duplicates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tableferry.llm.batches import as_bytes, sizes_to_offsets, split_text_batches
from tableferry.llm.words import WHITE_SPACE, Words

_WORDS_PER_ANCHOR = 4
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE.decode()}]+")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class DedupUnits:
    """Defines the text units to deduplicate. Units are lowercased and whitespace-normalised before hashing.

    A unit is a line or, with ``paragraphs``, a block delimited by blank lines. With ``passages``, the shortest window
    of ``min_words`` before and after each sentence boundary is also a unit. This detects duplicates longer than twice
    ``min_words`` even if they start mid-line or span several short lines.
    Windows under ``min_words`` are ignored, since short phrases repeat by chance. Lines and paragraphs have their own
    minimum, ``min_line_words``, which defaults to ``min_words``. Lower it to remove short boilerplate lines.
    """

    min_words: int = 25
    paragraphs: bool = False
    passages: bool = True
    min_line_words: int | None = None

    def __post_init__(self) -> None:
        if min(self.min_words, self.line_floor) < 1:
            raise ValueError("a unit has at least one word")

    @property
    def line_floor(self) -> int:
        """The minimum word count for a line or paragraph to count as a unit."""
        return self.min_words if self.min_line_words is None else self.min_line_words


def hash_units(
    batches: Iterable[pa.RecordBatch], units: DedupUnits
) -> Iterator[pa.RecordBatch]:
    """Explode ``key, text`` rows into one row per unit, with a 96-bit hash ``digest, check`` and word range ``first, end``.

    Overlapping units that all occurred earlier in the same text are always removed. They are merged into one row with
    the first unit's digest, so highly repetitive texts add very little shuffle data.
    """
    for batch in split_text_batches(batches):
        words = Words(as_bytes(batch["text"]))
        if not len(words):
            continue
        original_case = _normalise_whitespace(words)
        lowercased = pc.utf8_lower(original_case)
        has_capital = pc.not_equal(original_case, lowercased).to_numpy(
            zero_copy_only=False
        )
        first, end = _unit_ranges(words, has_capital, units)

        _, offsets, data = lowercased.buffers()
        offsets, data = np.frombuffer(offsets, np.int64), data.to_pybytes()
        digests = b"".join(
            [
                xxh3_128_digest(data[a:b])
                for a, b in zip(offsets[first].tolist(), offsets[end].tolist())
            ]
        )
        digest = np.frombuffer(digests, np.int64)[::2]
        check = np.frombuffer(digests, np.int32)[2::4]
        doc_indices = words.text_of(first)
        keep_mask, end = _merge_internal_duplicates(
            pd.DataFrame({"owner": doc_indices, "digest": digest, "check": check}),
            first,
            end,
        )
        doc_offsets = words.first[doc_indices[keep_mask]]
        yield pa.record_batch(
            {
                "digest": digest[keep_mask],
                "check": check[keep_mask],
                "key": batch["key"].take(doc_indices[keep_mask]),
                "first": (first[keep_mask] - doc_offsets).astype(np.int32),
                "end": (end[keep_mask] - doc_offsets).astype(np.int32),
            }
        )


def cut_units(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove sorted word ranges, returning each remaining ``text`` and removed code point ``spans`` (null for null ranges)."""
    results = [
        _remove_ranges(text.as_py(), doc_ranges.values) if doc_ranges.is_valid else None
        for text, doc_ranges in zip(texts, ranges)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}))


def _merge_internal_duplicates(
    unit_keys: pd.DataFrame, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping duplicates among the sorted units, returning a keep mask and every unit's updated end."""
    keep_mask = ~unit_keys.duplicated().to_numpy()
    end = end.copy()
    duplicates = np.flatnonzero(~keep_mask)
    run_starts = np.flatnonzero(
        first[duplicates] >= np.append(0, np.maximum.accumulate(end[duplicates]))[:-1]
    )
    keep_mask[duplicates[run_starts]], end[duplicates[run_starts]] = (
        True,
        np.maximum.reduceat(end[duplicates], run_starts),
    )
    return keep_mask, end


def _normalise_whitespace(words: Words) -> pa.Array:
    """Return each word in its original case, followed by a single space."""
    buffer = np.frombuffer(words.raw, np.uint8).copy()
    buffer[words.ends] = ord(" ")
    keep_mask = np.frombuffer(words.data, np.uint8) != ord(" ")
    keep_mask[words.ends] = True
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    return pa.LargeStringArray.from_buffers(
        len(words), pa.py_buffer(offsets), pa.py_buffer(buffer[keep_mask])
    )


def _unit_ranges(
    words: Words, has_capital: np.ndarray, units: DedupUnits
) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(words.raw, np.uint8)
    line_starts = np.searchsorted(words.starts, np.flatnonzero(raw == ord("\n")))
    paragraph_starts = line_starts[1:][np.diff(line_starts) == 0]
    boundaries = np.union1d(
        words.first, paragraph_starts if units.paragraphs else line_starts
    )
    packed_ranges = [_pack_ranges(boundaries[:-1], boundaries[1:], units.line_floor)]
    if units.passages:
        # Ignoring line breaks matches duplicates regardless of wrapping; using them handles unpunctuated lines.
        for breaks in (words.first, line_starts):
            boundaries = _find_sentence_boundaries(words, has_capital, breaks)
            forward_ends = _run_ends(boundaries, units.min_words)
            backward_starts = -_run_ends(-boundaries[::-1], units.min_words)[::-1]
            anchors = _find_long_sentence_anchors(
                words, boundaries, 2 * units.min_words
            )
            anchors = np.concatenate(
                [anchors, anchors[anchors >= units.min_words] - units.min_words]
            )
            windows = (
                (boundaries, forward_ends),
                (backward_starts, boundaries),
                (anchors, anchors + units.min_words),
            )
            packed_ranges += [
                _pack_ranges(first, end, units.min_words) for first, end in windows
            ]
    ranges = np.sort(np.concatenate(packed_ranges))
    ranges = ranges[np.diff(ranges, prepend=-1) > 0]
    first, end = ranges >> 32, ranges & 0xFFFFFFFF
    in_same_doc = words.text_of(first) == words.text_of(end - 1)
    return first[in_same_doc], end[in_same_doc]


def _pack_ranges(first: np.ndarray, end: np.ndarray, min_words: int) -> np.ndarray:
    """Pack each range of at least ``min_words`` into a single integer that sorts by start position."""
    return (first << 32 | end)[end - first >= min_words]


def _run_ends(boundaries: np.ndarray, min_words: int) -> np.ndarray:
    """Return where the shortest sentence window from each boundary reaches ``min_words``, truncating long sentences."""
    last = np.minimum(
        np.searchsorted(boundaries, boundaries + min_words), len(boundaries) - 1
    )
    is_long = 2 * (boundaries[last] - boundaries[last - 1]) > min_words
    return np.where(
        is_long, np.minimum(boundaries + min_words, boundaries[last]), boundaries[last]
    )


def _find_sentence_boundaries(
    words: Words, has_capital: np.ndarray, breaks: np.ndarray
) -> np.ndarray:
    """Return word indices of possible sentence starts. Favours recall, since a false positive only adds a unit."""
    last_bytes = np.frombuffer(words.raw, np.uint8)[words.ends - 1]
    is_boundary = np.append(True, np.isin(last_bytes, list(b".!?"))) | np.append(
        has_capital, True
    )
    is_boundary[breaks] = True
    return np.flatnonzero(is_boundary)


def _find_long_sentence_anchors(
    words: Words, boundaries: np.ndarray, max_words: int
) -> np.ndarray:
    """Find content-defined anchors in sentences over ``max_words``: words with the minimum hash in a lookahead window."""
    lengths = np.diff(boundaries)
    anchors = np.flatnonzero(np.repeat(lengths > max_words, lengths))
    for offset in range(1, _WORDS_PER_ANCHOR):
        anchors = anchors[
            words.hashes[anchors] <= words.hashes.take(anchors + offset, mode="clip")
        ]
    return anchors


def _remove_ranges(
    text: str, ranges: pa.StructArray
) -> tuple[str, list[tuple[int, int]]]:
    merged: list[list[int]] = []
    for first, end in zip(*(field.to_numpy().tolist() for field in ranges.flatten())):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])

    word_spans = np.fromiter(
        map(re.Match.span, _WORD_PATTERN.finditer(text)), (np.int64, 2)
    )
    spans = []
    for first, end in merged:
        start, stop = word_spans[first][0], word_spans[end - 1][1]
        prev_end = word_spans[first - 1][1] if first else 0
        next_start = word_spans[end][0] if end < len(word_spans) else len(text)
        # Keep the whitespace on the side with more line breaks as the separator between the remaining words.
        if not first or end == len(word_spans):
            spans.append((prev_end, next_start))
        elif text.count("\n", stop, next_start) > text.count("\n", prev_end, start):
            spans.append((prev_end, stop))
        else:
            spans.append((start, next_start))
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        "".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ),
        spans,
    )
