"""Approximate nearest neighbours by inner product, using greedy search over a k-NN graph built with NN-descent.

Vectors are clustered into regions by direction, and each region is hash-partitioned into shards of bounded size, each
with its own graph. An NN-descent pass self-joins the edges to find neighbours of neighbours, so only node ids fan out
and each vector is shuffled once per pass. Query blocks search the shards of nearby regions, and their top results are
merged. To handle skew, large regions get more shards and frequently queried shards get more blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import (
    OwnSteps,
    aggregate,
    with_sql_columns,
    keeping_only_its_result,
    create_local_df,
    lookup_join,
)
from tableferry.llm.batches import sizes_to_offsets
from tableferry.llm.corpus import column, checkpoint_step, checkpoint_with_metrics
from tableferry.llm.graph_search import refine_neighbours, search_shard
from tableferry.llm.regions import Regions, RoutingConfig, divide

QUERIES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class NNDescentConfig:
    """Graph construction settings. The build converges when a pass updates at most a ``settled`` fraction of the k-NN edges."""

    degree: int = 20
    shard_nodes: int = 8192
    settled: float = 0.05
    max_passes: int = 10


@dataclass(frozen=True)
class GraphIndex:
    """A sharded k-NN graph index that supports searches for up to ``max_k`` neighbours.

    ``nodes`` has one ``shard, node, ids, vector, links`` row per distinct vector. ``layout`` has one
    ``region, first_slot, slots`` row per region, mapping it to a contiguous range of the ``shards``.
    """

    nodes: DataFrame
    regions: Regions
    layout: DataFrame
    shards: int
    max_k: int


def build_index(
    vectors: DataFrame,
    max_k: int,
    descent: NNDescentConfig = NNDescentConfig(),
    routing: RoutingConfig = RoutingConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> GraphIndex:
    """Index every row that has an id and a valid vector: non-null, non-zero, and finite in every component.

    Identical vectors are deduplicated into one node so they can't fill up the neighbour lists. Ties go to smaller ids,
    so each node only needs its smallest ``max_k + 1`` ids. Duplicate rows count once, other columns are ignored,
    and empty input produces an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    capped = with_sql_columns(
        valid_vectors, copy="row_number() OVER (PARTITION BY vector ORDER BY id)"
    ).filter(f"copy <= {max_k + 1}")
    distinct_vectors = aggregate(capped, ["vector"], ids="sort_array(collect_list(id))")
    with OwnSteps() as scope:
        clustered, regions = divide(
            distinct_vectors, descent.shard_nodes, max_k, routing
        )

    slot_counts = -(-regions.sizes // descent.shard_nodes)
    *first_slots, num_shards = sizes_to_offsets(slot_counts).tolist()
    slot_ranges = zip(range(len(slot_counts)), first_slots, slot_counts.tolist())
    layout = create_local_df(
        vectors.sparkSession, slot_ranges, "region int, first_slot long, slots long"
    )
    sharded = with_sql_columns(
        clustered.join(layout, "region"),
        shard=_shard_expr("first_slot + pmod(xxhash64(vector), slots)", num_shards),
    )
    nodes = _linked_nodes(sharded.select("shard", "ids", "vector"), descent)
    scope.remove(vectors.sparkSession)
    return GraphIndex(nodes, regions, layout, num_shards, max_k)


@keeping_only_its_result
def _linked_nodes(sharded: DataFrame, descent: NNDescentConfig) -> DataFrame:
    numbered = with_sql_columns(
        sharded,
        node="row_number() OVER (PARTITION BY shard ORDER BY ids, vector) - 1",
        size="count(*) OVER (PARTITION BY shard)",
    )
    nodes = checkpoint_step(numbered, "nodes")

    def refine_shard(shard_nodes: pa.Table, candidates: pa.Table) -> pa.Table:
        return refine_neighbours(shard_nodes, candidates, descent.degree)

    random_links_expr = f"transform(sequence(1, {descent.degree}), draw -> int(pmod(xxhash64(node, draw), size)))"
    graph = checkpoint_step(
        nodes.selectExpr(
            "shard", "node", f"array_distinct({random_links_expr}) AS links"
        ),
        "graph",
    )
    for _ in range(descent.max_passes):
        edges = graph.selectExpr("shard", "node", "explode(links) AS via")
        candidates = lookup_join(
            edges,
            graph.selectExpr("shard", "node", "links AS further"),
            ["shard", "via"],
            "inner",
        )
        cogrouped = (
            nodes.select("shard", "node", "vector")
            .groupBy("shard")
            .cogroup(candidates.groupBy("shard"))
        )
        refined = cogrouped.applyInArrow(
            refine_shard, "shard long, node int, links array<int>, gained int"
        )
        graph, metrics = checkpoint_with_metrics(
            refined, "graph", gained="coalesce(avg(gained), 0)"
        )
        if metrics["gained"] <= descent.settled * descent.degree:
            break
    return nodes.join(graph, ["shard", "node"]).select(
        "shard", "node", "ids", "vector", "links"
    )


def find_nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 160,
    visits: int | None = None,
    block_queries: int = QUERIES_PER_BLOCK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

    The score is the double-precision inner product, and ties go to the smaller id. Results exclude the query's own id
    and vectors of a different dimension; invalid queries return nothing. An id with multiple vectors gets its best
    score. A wider ``beam`` improves recall but takes longer. So does raising ``visits``, the number of regions probed,
    above the index's calibrated value, which out-of-distribution queries may need.
    """
    if k > index.max_k:
        raise ValueError(f"the index was built for at most {index.max_k} neighbours")
    routed = _route_queries(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        visits or index.regions.visits,
        k,
    )
    block_counts = checkpoint_step(
        aggregate(routed, ["shard"], blocks=f"ceil(count(*) / {block_queries})"),
        "loads",
    )
    query_blocks = lookup_join(routed, block_counts, ["shard"], "inner").selectExpr(
        "shard",
        "pmod(xxhash64(id, vector), blocks) AS block",
        "id AS query_id",
        "vector",
    )
    nodes = with_sql_columns(
        lookup_join(index.nodes, block_counts, ["shard"], "inner"),
        block="explode(sequence(0L, blocks - 1))",
    )

    def search_block(shard_nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return search_shard(shard_nodes, query_block, k + 1, max(beam, k + 1))

    dtypes = dict(query_blocks.dtypes + nodes.dtypes)
    schema = f"query_id {dtypes['query_id']}, ids array<{dtypes['ids']}>, scores array<double>"
    results = (
        nodes.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_block, schema)
    )
    results = results.selectExpr(
        "query_id", "inline(arrays_zip(ids, scores)) AS (ids, score)"
    )
    neighbours = results.selectExpr(
        "query_id", "explode(ids) AS vec_id", "score"
    ).filter("vec_id <> query_id")
    ranked = with_sql_columns(
        aggregate(neighbours, ["query_id", "vec_id"], score="max(score)"),
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _route_queries(
    index: GraphIndex, queries: DataFrame, visits: int, k: int
) -> DataFrame:
    """Return one ``shard, id, vector`` row for each shard that a query must search."""
    queries = checkpoint_step(
        queries.withColumn(
            "regions", index.regions.near(F.col("vector"), visits, k + 1)
        ),
        "queries",
    )
    query_regions = with_sql_columns(queries, region="explode(regions)").join(
        index.layout, "region"
    )
    query_slots = with_sql_columns(
        query_regions, slot="explode(sequence(first_slot, first_slot + slots - 1))"
    )
    return query_slots.selectExpr(
        f"{_shard_expr('slot', index.shards)} AS shard", "id", "vector"
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        column(id_column).alias("id"), column(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    ).distinct()


def _shard_expr(slot_expr: str, num_shards: int) -> str:
    """Build the SQL expression for the shard id. Vectors of different dimensions never share a shard."""
    return f"bigint(size(vector)) * {num_shards} + {slot_expr}"
