"""Bounding boxes of well-known binary (WKB) geometry.

Spark cannot read bytes as doubles, so this function runs as a Python UDF, vectorised over Arrow batches.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOUNDS_SCHEMA = "shape string, point_count bigint, min_x double, min_y double, max_x double, max_y double"

# WKB type codes and sizes in bytes.
POINT, LINESTRING, POLYGON = 1, 2, 3
SHAPE_NAMES = {POINT: "point", LINESTRING: "linestring", POLYGON: "polygon"}
HEADER_SIZE, COUNT_SIZE, PAIR_SIZE = 5, 4, 16


def geometry_bounds(wkb: Column | str) -> Column:
    """Return a struct column with the shape, point count and bounding box of each geometry.

    The shape is ``unsupported`` for types other than point, linestring and polygon, and ``malformed``
    for truncated input, trailing bytes or non-finite coordinates. In both cases the numeric fields are null.
    """
    return F.arrow_udf(measure_batch, BOUNDS_SCHEMA)(wkb)


class _GeometryBatch:
    """A contiguous buffer of WKB geometries, with vectorised readers that take one byte offset per row."""

    def __init__(self, values: pa.Array) -> None:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = values.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.start, self.end = offsets[:-1], offsets[1:]
        # Pad the buffer so that a header or count can be read before it is bounds-checked.
        self._data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(PAIR_SIZE, np.uint8)]
        )
        self.order = self._data[self.start]

    def read(self, rows: np.ndarray, offsets: np.ndarray, dtype: str) -> np.ndarray:
        strided_view = np.ndarray(
            (len(self._data) - 7,), dtype, self._data, strides=(1,)
        )
        values = strided_view[offsets]
        return np.where(self.order[rows] == 1, values, values.byteswap())

    def count(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.read(rows, offsets, "<u4").astype(np.int64)


def measure_batch(values: pa.Array) -> pa.Array:
    """Compute :func:`geometry_bounds` for one Arrow batch."""
    batch = _GeometryBatch(values)
    num_rows = len(values)
    has_header = (batch.end - batch.start >= HEADER_SIZE) & (batch.order <= 1)
    type_codes = np.where(
        has_header, batch.count(np.arange(num_rows), batch.start + 1), 0
    )
    supported = np.isin(type_codes, list(SHAPE_NAMES))

    rows, offsets, fully_parsed = _locate_coordinates(batch, type_codes)
    x = batch.read(rows, offsets, "<f8")
    y = batch.read(rows, offsets + PAIR_SIZE // 2, "<f8")
    finite = np.isfinite(x) & np.isfinite(y)
    valid = supported & fully_parsed
    valid[rows[~finite]] = False

    point_count = np.bincount(rows, minlength=num_rows)
    shape = np.select(
        [
            has_header & ~supported,
            *(valid & (type_codes == code) for code in SHAPE_NAMES),
        ],
        ["unsupported", *SHAPE_NAMES.values()],
        "malformed",
    )
    columns = {
        "shape": pa.array(shape, pa.string()),
        "point_count": pa.array(point_count, pa.int64(), mask=~valid),
    }
    for prefix, ufunc, identity in (
        ("min", np.minimum, np.inf),
        ("max", np.maximum, -np.inf),
    ):
        for axis, coordinates in (("x", x), ("y", y)):
            bound = np.full(num_rows, identity)
            ufunc.at(bound, rows[finite], coordinates[finite])
            columns[f"{prefix}_{axis}"] = pa.array(
                bound, mask=~valid | (point_count == 0)
            )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _locate_coordinates(
    batch: _GeometryBatch, type_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan all geometries ring by ring, treating a linestring as one ring and a point as one ring without a count.

    Returns the row index and byte offset of every coordinate pair, and a mask of the rows that parsed with no
    missing or trailing bytes.
    """
    cursor = batch.start + HEADER_SIZE
    remaining_rings = np.isin(type_codes, (POINT, LINESTRING)).astype(np.int64)
    polygons = np.flatnonzero(type_codes == POLYGON)
    remaining_rings[polygons] = batch.count(polygons, cursor[polygons])
    cursor[polygons] += COUNT_SIZE

    pair_rows = [np.empty(0, np.int64)]
    pair_offsets = [np.empty(0, np.int64)]
    rows = np.arange(len(type_codes))
    while len(
        rows := rows[(remaining_rings[rows] > 0) & (cursor[rows] <= batch.end[rows])]
    ):
        has_count = type_codes[rows] != POINT
        pair_counts = np.where(has_count, batch.count(rows, cursor[rows]), 1)
        start_offsets = cursor[rows] + has_count * COUNT_SIZE
        cursor[rows] = start_offsets + pair_counts * PAIR_SIZE
        remaining_rings[rows] -= 1
        pair_counts[cursor[rows] > batch.end[rows]] = 0
        index_in_ring = np.arange(pair_counts.sum()) - np.repeat(
            np.cumsum(pair_counts) - pair_counts, pair_counts
        )
        pair_rows.append(np.repeat(rows, pair_counts))
        pair_offsets.append(
            np.repeat(start_offsets, pair_counts) + index_in_ring * PAIR_SIZE
        )
    return (
        np.concatenate(pair_rows),
        np.concatenate(pair_offsets),
        (remaining_rings == 0) & (cursor == batch.end),
    )
