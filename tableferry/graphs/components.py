"""Join-based connected components, for graphs of any size and nodes of any orderable type.

Each iteration makes a node's smallest neighbour its parent and moves every edge one step up the resulting forest
(Liu and Tarjan's connect, shortcut and alter). The edge count never grows, path lengths halve, and each component
converges to a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.frames import (
    aggregate,
    keeping_only_its_result,
    lookup_join,
    materialise_measuring,
)


@keeping_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``: the smallest connected node, ignoring edge direction.

    The last two columns of ``edges`` are the endpoints. Any preceding columns identify the graph and are preserved.
    """
    graph_key = edges.columns[:-2]
    input_edges = edges.toDF(*graph_key, "a", "b").selectExpr(
        *graph_key, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    input_edges, metrics = materialise_measuring(
        input_edges, "edges", moved="count_if(high <> low)"
    )
    edges = input_edges.filter("high <> low")
    while metrics["moved"]:
        parents = aggregate(edges, [*graph_key, "high"], parent="min(low)")
        joined = lookup_join(
            edges,
            parents.withColumnRenamed("parent", "above_high"),
            [*graph_key, "high"],
        )
        joined = lookup_join(
            joined,
            parents.withColumnRenamed("parent", "above_low"),
            [*graph_key, "low"],
        )
        endpoints = "if(low = above_high, high, above_high), coalesce(above_low, low)"
        updated_edges = joined.selectExpr(
            *graph_key,
            f"greatest({endpoints}) AS high",
            f"least({endpoints}) AS low",
            "low <> above_high OR above_low IS NOT NULL AS moved",
        )
        distinct_edges = aggregate(
            updated_edges.filter("high <> low"),
            [*graph_key, "high", "low"],
            moved="bool_or(moved)",
        )
        edges, metrics = materialise_measuring(
            distinct_edges, "edges", moved="count_if(moved)"
        )
        edges = edges.drop("moved")
    endpoints = edges.union(input_edges.filter("high = low")).selectExpr(
        *graph_key, "explode(array(high, low)) AS node", "low"
    )
    return aggregate(endpoints, [*graph_key, "node"], component="min(low)")
