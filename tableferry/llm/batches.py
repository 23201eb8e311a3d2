"""Utilities for splitting Arrow batches into slices that fit in a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert element sizes to start offsets, followed by the end offset of the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Some vectors of one length, as rows in double precision."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``limit`` bytes in its ``text`` column, or a single oversized row."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _slice_by_text_bytes(batch["text"], limit)
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_text_bytes(texts, SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(text)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal integer keys, as a low-overhead grouped map for many small groups."""

    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, stop - start)

    for _, group in groupby(iter_runs(), itemgetter(0)):
        parts = [part for _, part in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _slice_by_text_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
