"""Pack document pieces into training sequences using best-fit vector bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed in one task, longest piece first.
Every group reflects the corpus's length distribution, so partitioning costs about one extra sequence per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tableferry.frames import aggregate, with_sql_columns
from tableferry.llm.corpus import checkpoint_with_metrics

GROUP_PIECES = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the heuristic for choosing among the sequences that can fit a piece.

    A piece consumes its length in ``tokens``, one of the ``documents``, and its length squared in ``attention``, which
    defaults to the cost of one full-length piece. Each dimension is normalised by its capacity and weighted.
    ``residual_norm`` picks the sequence with the least capacity remaining after placement; ``dot_product`` picks the
    one whose load vector is most aligned with the piece's demand.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    choose_by: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or self.choose_by not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "capacities must be positive, and the choice by residual_norm or dot_product"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The token, document and attention limits."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum length of a piece, in tokens."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, replacing existing columns with those names.

    Every row, including duplicates, is assigned exactly once, and a null length counts as zero. A piece too long for
    any sequence raises an error. Equal-length pieces are packed in input order, and ties between sequences go to the
    earlier one. Empty input produces no sequences. Each task holds about ``group_pieces`` full rows in memory.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.expr("coalesce(bigint(length), 0) AS length"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows, metrics = checkpoint_with_metrics(
        rows, "pieces", count="count(*)", least="min(length)", most="max(length)"
    )
    if (
        metrics["count"]
        and not 0 <= metrics["least"] <= metrics["most"] <= capacity.longest_piece
    ):
        raise ValueError(
            f"pieces must have between 0 and {capacity.longest_piece} tokens"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        sequence_ids, offsets = pack_best_fit(group["length"].to_numpy(), capacity)
        sequence_ids += group["group"][0].as_py() << 32
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    bucketed = with_sql_columns(
        rows, group=f"pmod(xxhash64(number), {metrics['count'] // group_pieces + 1})"
    )
    schema = (
        StructType([rows.schema["row"]])
        .toNullable()
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        bucketed.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` of its pieces, and their ``doc_ids`` and ``lengths``."""
    sequences = aggregate(
        packed,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, length, doc_id, ids)))",
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence id and offset of each."""
    limits = np.array(capacity.limits)
    scale = np.array(capacity.weights) / limits / limits
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            residual = (remaining[:, candidates] - demand).astype(float)
            best = candidates[
                np.argmin(
                    scale
                    @ (
                        residual
                        * (
                            residual
                            if capacity.choose_by == "residual_norm"
                            else demand
                        )
                    )
                )
            ]
        else:
            best = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = best, capacity.tokens - remaining[0, best]
        remaining[:, best] -= demand[:, 0]
    return sequence_ids, offsets
