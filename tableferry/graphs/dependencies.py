"""Topologically sort many graphs at once using joins. Edges have three string columns: graph, dependent, dependency.

Strongly connected components are condensed into single nodes, and levels are computed on the resulting DAG. Both
steps use label propagation, in which a node is updated from its neighbours and from the end of its longest known
path. That shortcut doubles in length each iteration, so graphs of any depth need few iterations. Each iteration is
materialised to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    keeping_only_its_result,
    lookup_join,
    materialise,
    materialise_measuring,
    union_all,
)


@keeping_only_its_result
def dependency_order(edges: DataFrame) -> DataFrame:
    """Return one row per node in ``edges``: ``graph, node, group_name, on_cycle, level, reaches_cycle``.

    Each strongly connected component forms a group, named after its smallest node. A group's level is 0 if it has
    no external dependencies, and otherwise one more than the highest level among them.
    """
    nodes, edges = _assign_node_ids(
        materialise(edges.toDF("graph", "dependent", "needed").distinct(), "edges")
    )
    members = with_sql_columns(
        lookup_join(nodes, _strongly_connected_components(edges), ["node"]),
        label="coalesce(label, node)",
    )
    members = materialise(members, "groups")

    group_edges = lookup_join(
        edges, members.selectExpr("node", "label AS own"), ["source"]
    )
    group_edges = lookup_join(
        group_edges, members.selectExpr("node", "label AS other"), ["target"]
    )
    group_edges = materialise(
        group_edges.selectExpr("own AS source", "other AS target").distinct(),
        "group-links",
    )
    endpoints = group_edges.selectExpr(
        "explode(array(source, target)) AS node", "source = target AS inner"
    )
    groups = aggregate(endpoints, ["node"], on_cycle="bool_or(inner)")
    labels = _propagate_labels(
        group_edges.filter("source <> target"),
        groups.selectExpr("node", "NOT on_cycle AS label"),
        levels=True,
    )
    group_levels = groups.join(
        labels.selectExpr("node", "int(level) AS level", "NOT label AS reaches_cycle"),
        "node",
    )
    named_groups = lookup_join(
        aggregate(members, ["label"], group_name="min(name)"), group_levels, ["label"]
    )
    return lookup_join(
        members.selectExpr("graph", "name AS node", "label"), named_groups, ["label"]
    ).drop("label")


def _assign_node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign node ids in an order independent of the edges. Return ``graph, name, node`` and the edges as id pairs."""
    nodes = edges.selectExpr(
        "graph", "explode(array(dependent, needed)) AS name"
    ).distinct()
    nodes = with_sql_columns(
        nodes.sortWithinPartitions(F.xxhash64("graph", "name")),
        node="monotonically_increasing_id()",
    )
    nodes = materialise(nodes, "nodes")
    edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["graph", "dependent"]
    )
    edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "target"), ["graph", "needed"]
    )
    return nodes, materialise(edges.select("source", "target"), "edges")


def _strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label``, with one label per strongly connected component. Single-node components may be omitted.

    Nodes in a component share the same smallest reachable node forwards and the same one backwards. If the two are
    equal, the component is resolved. Of the remaining edges, only those between nodes with the same label pair can
    still be on a cycle, so only they are searched again.
    """
    components = [edges.toDF("node", "label").limit(0)]
    while (edges := _trim_edges(edges.filter("source <> target"))) is not None:
        # Search the reversed graph in the same iterations, using the bitwise complement of each node id.
        combined_edges = edges.selectExpr(
            "stack(2, source, target, ~target, ~source) AS (source, target)"
        )
        nodes = combined_edges.selectExpr(
            "explode(array(source, target)) AS node"
        ).distinct()
        min_labels = _propagate_labels(
            combined_edges,
            with_sql_columns(nodes, label="greatest(node, ~node)"),
            levels=False,
        )
        label_pairs = aggregate(
            min_labels.selectExpr(
                "greatest(node, ~node) AS node", "node >= 0 AS forward", "label"
            ),
            ["node"],
            ahead="min(label) FILTER (WHERE forward)",
            behind="min(label) FILTER (WHERE NOT forward)",
        )
        components.append(
            label_pairs.filter("ahead = behind").selectExpr("node", "ahead AS label")
        )
        unresolved = label_pairs.filter("ahead <> behind")
        edges = lookup_join(
            lookup_join(edges, unresolved, ["source"], "inner"),
            unresolved,
            ["target", "ahead", "behind"],
            "semi",
        )
        edges = edges.drop("ahead", "behind")
    return union_all(components)


def _trim_edges(edges: DataFrame) -> DataFrame | None:
    """Drop the edges of source and sink nodes, repeating while the edge count halves. Return None if none remain."""
    previous_count = float("inf")
    while True:
        endpoints = edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, leaves)"
        )
        internal_nodes = (
            aggregate(endpoints, ["node"], mixed="bool_or(leaves) <> bool_and(leaves)")
            .filter("mixed")
            .drop("mixed")
        )
        internal_edges = lookup_join(
            lookup_join(edges, internal_nodes, ["source"], "semi"),
            internal_nodes,
            ["target"],
            "semi",
        )
        edges, metrics = materialise_measuring(
            internal_edges, "edges", edges="count(*)"
        )
        if not 0 < 2 * metrics["edges"] <= previous_count:
            return edges if metrics["edges"] else None
        previous_count = metrics["edges"]


def _propagate_labels(edges: DataFrame, labels: DataFrame, levels: bool) -> DataFrame:
    """Compute each node's smallest reachable ``label`` and its ``level``, the length of the longest path found from it.

    With ``levels``, iteration continues until the true longest path is found, so the graph must be acyclic.
    """
    state = with_sql_columns(labels, level="0D", path_end="node")
    weighted_edges = with_sql_columns(edges, length="1D")
    changed_expr = "min(label) < min(label) FILTER (WHERE held)"
    if levels:
        changed_expr += " OR max(level) > max(level) FILTER (WHERE held)"
    while True:
        hops = weighted_edges.union(state.select("node", "path_end", "level"))
        messages = lookup_join(hops, state, ["target"]).selectExpr(
            "source", "label", "length + level", "path_end"
        )
        next_state = aggregate(
            with_sql_columns(state, held="true").union(
                with_sql_columns(messages, held="false")
            ),
            ["node"],
            label="min(label)",
            level="max(level)",
            path_end="max_by(path_end, level)",
            changed=changed_expr,
        )
        materialised, metrics = materialise_measuring(
            next_state, "paths", changes="count_if(changed)"
        )
        state = materialised.drop("changed")
        if not metrics["changes"]:
            return state
