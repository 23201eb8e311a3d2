"""Traverse the parent links of a self-referencing table to any depth using pointer jumping.

Each row tracks the segment of its ancestor chain traversed so far. An iteration joins it to the following
segments, quadrupling its length, so a chain of a million rows takes ten iterations. Rows leave the active set
once their chains are resolved. Each iteration is materialised to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.frames import (
    aggregate,
    lookup_join,
    materialise,
    materialise_measuring,
    union_all,
)
from tableferry.functions.sql import literal

JUMPS_PER_PASS = 4

_STATE_COLUMNS = ("node", "ancestor", "covered", "last", "distance")


def resolve_ancestors(
    parent_links: DataFrame, missing_mark: int | None = None
) -> DataFrame:
    """Resolve the ancestor chains of ``node, parent, mark`` rows, where ``node`` is unique and ``mark`` is null or >= 0.

    A missing parent is treated as a terminal node with ``missing_mark``. The result has, per ``node``:

    - ``distance``: the minimum of a mark plus the number of hops to it; null if the chain has no mark.
    - ``ancestor``: null once the chain has ended, or no later mark can reduce the distance.
      Otherwise the chain leads into a cycle, and this is a node further along it.
    - ``covered`` and ``last``: the number of nodes visited, including the node itself, and the last one visited.
    """
    active_rows = parent_links.selectExpr(
        "node",
        "if(mark = 0, NULL, parent) AS ancestor",
        "1L AS covered",
        "node AS last",
        "bigint(mark) AS distance",
    )
    all_rows = active_rows
    resolved_dfs = []
    max_depth = 1
    while True:
        segments = all_rows.toDF(*(f"next_{name}" for name in _STATE_COLUMNS))
        for _ in range(JUMPS_PER_PASS - 1):
            active_rows = _jump_pointers(active_rows, segments, missing_mark)
        max_depth *= JUMPS_PER_PASS
        # A chain has rows at every depth, so if none reached its end or a mark at max_depth, none will later.
        state, metrics = materialise_measuring(
            active_rows,
            "chains",
            open_rows="count(ancestor)",
            frontier=f"count_if(covered = {max_depth} AND (ancestor IS NULL OR distance IS NOT NULL))",
        )
        all_rows = union_all([*resolved_dfs, state])
        if not (metrics["open_rows"] and metrics["frontier"]):
            return all_rows
        resolved_dfs.append(state.filter("ancestor IS NULL"))
        active_rows = state.filter("ancestor IS NOT NULL")


def _jump_pointers(
    df: DataFrame, segments: DataFrame, missing_mark: int | None
) -> DataFrame:
    # Resolved rows join to themselves and ignore the match, to avoid skew on a null join key.
    joined = lookup_join(
        df.selectExpr("*", "coalesce(ancestor, node) AS probe"), segments, ["probe"]
    )
    candidate_distance = (
        f"covered + if(next_covered IS NULL, {literal(missing_mark)}, next_distance)"
    )
    visited_count = "if(ancestor IS NULL, covered, covered + coalesce(next_covered, 1))"
    distance = f"if(ancestor IS NULL, distance, least(distance, {candidate_distance}))"
    return joined.selectExpr(
        "node",
        f"if(ancestor IS NULL OR {distance} <= {visited_count}, NULL, next_ancestor) AS ancestor",
        f"{visited_count} AS covered",
        "if(ancestor IS NULL, last, coalesce(next_last, ancestor)) AS last",
        f"{distance} AS distance",
    )


def find_cycle_nodes(resolved: DataFrame) -> DataFrame:
    """Return the nodes on a cycle, given the result of :func:`resolve_ancestors` on rows without marks.

    Repeatedly drops nodes with no incoming pointer and doubles the jump length, until every remaining node has one.
    """
    pointers = resolved.filter("ancestor IS NOT NULL").select("node", "ancestor")
    while True:
        referenced = lookup_join(
            pointers, pointers.select("ancestor").distinct(), ["node"], "semi"
        )
        if (
            aggregate(referenced, [], closed="count(*) = count(DISTINCT ancestor)")
            .first()
            .closed
        ):
            return referenced.select("node")
        doubled = lookup_join(
            referenced, pointers.toDF("node", "further"), ["ancestor"]
        )
        pointers = materialise(
            doubled.selectExpr("node", "further AS ancestor"), "cycles"
        )
