"""Task-level routines for graph-based nearest-neighbour search. Nodes are indexed from 0 within each shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tableferry.llm.batches import as_matrix, sizes_to_offsets

# Number of vector components gathered per batch.
_GATHER_BATCH_SIZE = 1 << 17
_QUERIES_PER_STEP = 256
_EXPANSIONS_PER_STEP = 8
_LONG_RANGE_LINKS = 4


def refine_neighbours(nodes: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Select each node's ``degree`` nearest neighbours from its one-hop (``via``) and two-hop (``further``) candidates.

    The new ``links`` contain those neighbours, the reverse of the ``degree`` nearest one-way incoming edges, a few
    random long-range links to escape tight clusters, and the next node by index, which keeps every node reachable.
    ``gained`` counts the selected neighbours that the node was not already linked to.
    """
    vectors = as_matrix(nodes.sort_by("node")["vector"])
    candidates = candidates.sort_by("node")
    one_hop = candidates["via"].to_numpy()
    two_hop = candidates["further"].combine_chunks()
    row_offsets = np.searchsorted(
        candidates["node"].to_numpy(), np.arange(len(vectors) + 1)
    )
    two_hop_ids = two_hop.values.to_numpy()
    two_hop_offsets = two_hop.offsets.to_numpy()[row_offsets]

    neighbours, scores, new_link_counts = [], [], []
    for node, vector in enumerate(vectors):
        linked_ids = one_hop[row_offsets[node] : row_offsets[node + 1]]
        candidate_ids = np.sort(
            np.concatenate(
                [
                    linked_ids,
                    two_hop_ids[two_hop_offsets[node] : two_hop_offsets[node + 1]],
                ]
            )
        )
        candidate_ids = candidate_ids[
            (candidate_ids != node) & (np.diff(candidate_ids, prepend=-1) > 0)
        ]
        similarities = vectors[candidate_ids] @ vector
        top_k = np.argpartition(-similarities, min(degree, len(candidate_ids)) - 1)[
            :degree
        ]
        neighbours.append(candidate_ids[top_k])
        scores.append(similarities[top_k])
        new_link_counts.append(
            len(set(neighbours[-1].tolist()).difference(linked_ids.tolist()))
        )

    links = _add_reverse_links(neighbours, np.concatenate(scores), degree)
    node_ids = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "shard": nodes["shard"],
            "node": node_ids,
            "links": links,
            "gained": pa.array(new_link_counts, pa.int32()),
        }
    )


def search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return each query's ``k`` approximate nearest neighbours in one shard, as a row of ``query_id, ids, scores``."""
    if not len(nodes) or not len(queries):
        ids = pa.array([], pa.list_(nodes["ids"].type))
        scores = pa.array([], pa.list_(pa.float64()))
        return pa.table(
            {"query_id": queries["query_id"][:0], "ids": ids, "scores": scores}
        )
    nodes = nodes.sort_by("node")
    vectors = as_matrix(nodes["vector"])
    query_vectors = as_matrix(queries["vector"])
    links = _pad_adjacency_lists(nodes["links"])
    batches = (
        query_vectors[start : start + _QUERIES_PER_STEP]
        for start in range(0, len(query_vectors), _QUERIES_PER_STEP)
    )
    neighbours = np.concatenate(
        [greedy_search(vectors, links, batch, beam_width)[:, :k] for batch in batches]
    )
    # Sum sequentially so that a pair's score doesn't depend on the machine or on the rest of the batch.
    scores = [
        np.cumsum(vectors[node_ids] * query, axis=1)[:, -1].copy()
        for node_ids, query in zip(neighbours, query_vectors)
    ]
    ids = nodes["ids"].combine_chunks().take(neighbours.ravel())
    ids = pa.ListArray.from_arrays(
        neighbours.shape[1] * np.arange(len(neighbours) + 1), ids
    )
    return pa.table(
        {"query_id": queries["query_id"], "ids": ids, "scores": pa.array(scores)}
    )


def greedy_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Run a batched beam search and return each query's beam, nearest first, with ties broken by node index.

    Each search keeps the ``beam_width`` nearest visited nodes and repeatedly expands the nearest few unexpanded ones,
    until none remain.
    """
    beam_width = min(beam_width, len(vectors))
    active = np.arange(len(queries))
    entry_points = np.arange(beam_width) * len(vectors) // beam_width
    beam_nodes = np.tile(entry_points, (len(queries), 1))
    beam_scores = np.nan_to_num(queries @ vectors[entry_points].T)
    unexpanded = np.ones(beam_nodes.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_points] = True
    while len(active):
        frontier_scores = np.where(unexpanded[active], beam_scores[active], -np.inf)
        to_expand = np.argsort(-frontier_scores)[:, :_EXPANSIONS_PER_STEP]
        unexpanded[active[:, None], to_expand] = False
        candidates = np.sort(
            links[beam_nodes[active[:, None], to_expand]].reshape(len(active), -1)
        )
        is_new = ~visited[active[:, None], candidates] & (
            np.diff(candidates, prepend=-1) > 0
        )
        visited[active[:, None], candidates] = True
        scores = np.full(candidates.shape, -np.inf)
        scores[is_new] = _dot_products(
            queries, active[is_new.nonzero()[0]], vectors, candidates[is_new]
        )

        top_k = np.argpartition(
            -np.hstack([beam_scores[active], scores]), beam_width - 1
        )[:, :beam_width]
        for state, new_values in (
            (beam_nodes, candidates),
            (beam_scores, scores),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_k, axis=1
            )
        active = active[unexpanded[active].any(axis=1)]
    return np.take_along_axis(
        beam_nodes, np.lexsort((beam_nodes, -beam_scores)), axis=1
    )


def _dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows))
    batch_size = _GATHER_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    # Keep results finite so that even an overflowed product ranks above an unscored candidate (-inf).
    return np.nan_to_num(products)


def _add_reverse_links(
    neighbours: list[np.ndarray], scores: np.ndarray, degree: int
) -> pa.ListArray:
    num_nodes = len(neighbours)
    node_ids = np.arange(len(neighbours))
    sources = np.repeat(node_ids, list(map(len, neighbours)))
    targets = np.concatenate(neighbours).astype(np.int64)
    forward_keys = sources * num_nodes + targets
    reverse_keys = targets * num_nodes + sources
    one_way = np.flatnonzero(~np.isin(reverse_keys, forward_keys, assume_unique=True))
    by_target = one_way[np.lexsort((-scores[one_way], targets[one_way]))]
    rank = np.arange(len(by_target)) - np.searchsorted(
        targets[by_target], targets[by_target]
    )
    extra_targets = np.column_stack(
        [
            (node_ids + 1) % num_nodes,
            np.random.default_rng(0).integers(
                num_nodes, size=(num_nodes, _LONG_RANGE_LINKS)
            ),
        ]
    )
    edge_keys = (
        forward_keys,
        reverse_keys[by_target[rank < degree]],
        (node_ids[:, None] * num_nodes + extra_targets).ravel(),
    )
    link_sources, link_targets = np.divmod(
        np.unique(np.concatenate(edge_keys)), num_nodes
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(link_sources)), link_targets.astype(np.int32)
    )


def _pad_adjacency_lists(links: pa.ChunkedArray) -> np.ndarray:
    """Convert adjacency lists to a fixed-width matrix, padding each row with its own node index."""
    links = links.combine_chunks()
    lengths = links.value_lengths().to_numpy()
    padded = np.repeat(np.arange(len(links))[:, None], lengths.max(), axis=1)
    padded[np.arange(lengths.max()) < lengths[:, None]] = links.flatten().to_numpy()
    return padded
