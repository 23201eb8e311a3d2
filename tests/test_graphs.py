"""Test graph operators against a brute-force reference implementation."""

import random
from functools import cache

import pytest

from tableferry.graphs import components, dependencies
from tableferry.graphs.components import connected_components
from tableferry.graphs.dependencies import dependency_order
from tests.support import to_multiset


def brute_force_topological_order(edges):
    nodes = {node for edge in edges for node in edge}
    reachable = {
        node: {target for source, target in edges if source == node} for node in nodes
    }
    for intermediate in nodes:
        for node in nodes:
            if intermediate in reachable[node]:
                reachable[node] |= reachable[intermediate]
    scc = {
        node: min(
            {node} | {other for other in reachable[node] if node in reachable[other]}
        )
        for node in nodes
    }

    @cache
    def get_level(component):
        prerequisites = {
            scc[target] for source, target in edges if scc[source] == component
        } - {component}
        return max((get_level(other) + 1 for other in prerequisites), default=0)

    cyclic_nodes = {node for node in nodes if node in reachable[node]}
    return [
        (
            n,
            scc[n],
            n in cyclic_nodes,
            get_level(scc[n]),
            bool(reachable[n] & cyclic_nodes),
        )
        for n in nodes
    ]


def random_edges(rng, num_nodes, num_edges):
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


@pytest.fixture(scope="module")
def graphs():
    rng = random.Random(3)
    chain = rng.sample([f"c{i}" for i in range(12)], 12)
    random_graphs = {
        f"g{i}": random_edges(rng, 10, rng.randint(1, 16)) for i in range(540)
    }
    return {
        **random_graphs,
        "chain": list(zip(chain, chain[1:])),
        "scripts": [("😀", "�"), ("�", "😀"), ("", "😀")],
    }


@pytest.fixture
def edge_rows(graphs, frame):
    return frame(
        "db string, a string, b string",
        *((name, *edge) for name, edges in graphs.items() for edge in edges),
    )


def test_dependency_order_matches_brute_force(graphs, edge_rows):
    expected = (
        (name, *row)
        for name, edges in graphs.items()
        for row in brute_force_topological_order(edges)
    )
    assert to_multiset(dependency_order(edge_rows)) == to_multiset(expected)


def test_connected_components_match_brute_force(graphs, edge_rows):
    undirected = {
        name: edges + [edge[::-1] for edge in edges] for name, edges in graphs.items()
    }
    expected = (
        (name, *row[:2])
        for name, edges in undirected.items()
        for row in brute_force_topological_order(edges)
    )
    assert to_multiset(connected_components(edge_rows)) == to_multiset(expected)


def count_passes(monkeypatch, module):
    passes = []
    original = module.materialise_measuring
    monkeypatch.setattr(
        module,
        "materialise_measuring",
        lambda *args, **kwargs: passes.append(1) or original(*args, **kwargs),
    )
    return passes


def test_level_propagation_converges_quickly_on_deep_chain(spark, monkeypatch):
    passes = count_passes(monkeypatch, dependencies)
    chain = spark.range(40000).selectExpr("id + 1 AS source", "id AS target")
    nodes = spark.range(40001).selectExpr("id AS node", "id AS label")
    assert (
        dependencies._propagate_labels(chain, nodes, levels=True)
        .filter("level <> node OR label <> 0")
        .isEmpty()
    )
    assert len(passes) < 20


def test_connected_components_converge_quickly_on_deep_chain(spark, monkeypatch):
    passes = count_passes(monkeypatch, components)
    result = connected_components(
        spark.range(5000).selectExpr("xxhash64(id)", "xxhash64(id + 1)")
    )
    assert (
        result.selectExpr("count(*)", "max(component) = min(node)").first()
        == (5001, True)
        and len(passes) < 25
    )
