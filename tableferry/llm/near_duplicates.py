"""Group near duplicates using an inverted index on MinHash signature coordinates.

1. Deduplicate texts with identical shingle sets into one node.
2. Index each node by the coordinate-value pairs of its signature and compute posting list lengths. A pair needs
   ``min_matches`` collisions, so it must share a list in a node's prefix: all but its ``min_matches - 1`` longest lists.
   Only prefix lists generate candidates. The long lists, typically boilerplate, are only used to count collisions.
3. Compare each node with the head of each of its prefix lists, which connects a group of any size in linear work.
   Then compare all pairs in the lists that still span multiple components, skipping pairs within a component.
4. Before the all-pairs pass, count each node's shingles that also occur in other components. This is an upper bound on
   its overlap, so pages from the same template, which collide but fall below the threshold, are never compared.
5. Texts in a loosely connected group share most of their lists. Pool these lists so the group is processed only once.
6. Verify pairs with enough collisions against their full shingle sets.

Posting lists are partitioned into tiles of bounded weight, so no task holds a whole list and pairs are never
materialised as rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    keeping_only_its_result,
    lookup_join,
)
from tableferry.graphs.components import connected_components
from tableferry.llm.batches import map_texts
from tableferry.llm.corpus import shuffle_cleanup, with_document_key, checkpoint_step
from tableferry.llm.minhash import (
    TILE_KEY,
    MinHash,
    confirm_pairs,
    count_collisions,
    list_shingles,
    sign,
)

# Target shingles per block. A two-block tile uses about 100 MB during verification.
BLOCK_WEIGHT = 500_000

# Fixed weight added per member to bound the number of pairs in a tile of short texts.
_MEMBER_WEIGHT = 2000
# Sentinel side for all members that have too few sharable shingles to match each other.
_INACTIVE_SIDE = -1


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    block_weight: int = BLOCK_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Words are split
    on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle becomes a single shingle, and one that is
    null or has no words matches nothing. Rows with the same id and text get the same result; null ids sort last.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    groups = _keepers(
        with_document_key(docs, id_column, text_column), settings, block_weight
    )
    return groups.selectExpr(
        "key.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    *,
    block_weight: int = BLOCK_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the representative row of each :func:`find_near_duplicate_groups` group, unchanged and exactly once."""
    rows = with_document_key(docs, id_column, text_column)
    representative_keys = (
        _keepers(rows, settings, block_weight)
        .filter("key = keeper")
        .select("key")
        .distinct()
    )
    return (
        rows.select("key", "row")
        .dropDuplicates(["key"])
        .join(representative_keys, "key", "semi")
        .select("row.*")
    )


@keeping_only_its_result
def _keepers(rows: DataFrame, settings: MinHash, block_weight: int) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its group as ``keeper``."""
    signature_col = map_texts(
        partial(sign, settings),
        F.col("text"),
        "n_shingles long, digest binary, signature array<long>",
    )
    signatures = checkpoint_step(
        rows.select("key", signature_col.alias("signed")).select("key", "signed.*"),
        "signatures",
    )
    nodes = aggregate(
        signatures.filter("n_shingles > 0"),
        ["digest", "n_shingles"],
        key="min(key)",
        signature="any_value(signature)",
    )
    nodes = checkpoint_step(
        with_sql_columns(nodes, node="monotonically_increasing_id()"), "sets"
    )

    with shuffle_cleanup(rows.sparkSession):
        components = _find_connected_components(
            _find_candidates(nodes, rows, settings), settings, block_weight
        )
    members = _with_component(nodes.select("node", "digest", "key"), components)
    representatives = lookup_join(
        members, aggregate(members, ["component"], keeper="min(key)"), ["component"]
    )
    assignments = lookup_join(
        signatures, representatives.select("digest", "keeper"), ["digest"]
    )
    return assignments.selectExpr(
        "key", "n_shingles", "coalesce(keeper, key) AS keeper"
    )


def _find_candidates(nodes: DataFrame, rows: DataFrame, settings: MinHash) -> DataFrame:
    """Return the nodes with enough shared tokens to match, along with those ``tokens`` (rarest first) and a text."""
    postings = nodes.selectExpr("node", "explode(signature) AS token")
    token_counts = aggregate(postings, ["token"], length="count(*)").filter(
        "length > 1"
    )
    shared_postings = lookup_join(postings, token_counts, ["token"], "inner")
    sorted_tokens = aggregate(
        shared_postings,
        ["node"],
        tokens="sort_array(collect_list(struct(length, token))).token",
    )
    eligible = sorted_tokens.filter(f"size(tokens) >= {settings.min_matches}")
    candidates = checkpoint_step(
        eligible.join(nodes.select("node", "key", "n_shingles"), "node"),
        "shared-tokens",
    )
    texts = lookup_join(
        rows.select("key", "text"), candidates.select("key"), ["key"], "semi"
    ).dropDuplicates(["key"])
    return checkpoint_step(candidates.join(texts, "key").drop("key"), "candidates")


def _find_connected_components(
    candidates: DataFrame, settings: MinHash, block_weight: int
) -> DataFrame:
    """Return ``node, component`` for the nodes that match at least one other node."""
    prefix_expr = (
        f"explode(slice(tokens, 1, size(tokens) - {settings.min_matches - 1})) AS list"
    )
    prefixes = candidates.selectExpr("node", "n_shingles", prefix_expr)
    initial_tiles = _tiles(_around_heads(prefixes), settings, block_weight)
    components = connected_components(
        _find_verified_edges(initial_tiles, candidates, settings)
    )
    active_postings = _merge_overlapping_postings(
        _filter_active_postings(
            _with_component(prefixes, components), candidates, settings
        ),
        settings,
    )
    new_edges = _find_verified_edges(
        _tiles(active_postings, settings, block_weight), candidates, settings
    )
    return connected_components(new_edges.union(components))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return with_sql_columns(
        lookup_join(nodes, components, ["node"]), component="coalesce(component, node)"
    )


def _around_heads(prefixes: DataFrame) -> DataFrame:
    """Regroup postings by their list's head node, with the head on side 0 and the other members on side 1."""
    heads = aggregate(
        prefixes, ["list"], head="min(struct(xxhash64(node), node, n_shingles))"
    )
    non_heads = lookup_join(prefixes, heads, ["list"]).filter("node <> head.node")
    unpivot_expr = "stack(2, 0L, head.node, head.n_shingles, 1L, node, n_shingles) AS (side, node, n_shingles)"
    members = checkpoint_step(
        non_heads.selectExpr("head.node AS list", unpivot_expr).distinct(), "followers"
    )
    return with_sql_columns(
        members, component="node", sharable="n_shingles", is_pool="true"
    )


def _filter_active_postings(
    postings: DataFrame, candidates: DataFrame, settings: MinHash
) -> DataFrame:
    """Keep postings that can still produce an edge. ``sharable`` counts a node's shingles found in other components."""
    spans_components = "min(component) <> max(component)"
    shared_lists = (
        aggregate(postings, ["list"], mixed=spans_components)
        .filter("mixed")
        .select("list")
    )
    postings = checkpoint_step(
        lookup_join(postings, shared_lists, ["list"], "semi"), "open-postings"
    )
    nodes = postings.select("node", "component").distinct()
    texts = checkpoint_step(
        nodes.join(candidates.select("node", "text"), "node"), "open-texts"
    )
    shingles = texts.mapInArrow(
        partial(list_shingles, settings=settings),
        "node long, component long, shingle long",
    )
    shared_shingles = (
        aggregate(shingles, ["shingle"], mixed=spans_components)
        .filter("mixed")
        .select("shingle")
    )
    counts = aggregate(
        lookup_join(shingles, shared_shingles, ["shingle"], "semi"),
        ["node"],
        sharable="count(*)",
    )
    active_postings = postings.join(counts, "node").filter(
        f"100 * sharable >= {settings.percent} * n_shingles"
    )
    return with_sql_columns(
        checkpoint_step(active_postings, "open-postings"), side="component"
    )


def _merge_overlapping_postings(postings: DataFrame, settings: MinHash) -> DataFrame:
    """Merge overlapping posting lists into pools, flagged ``is_pool``, where that reduces the number of comparisons.

    Each node is labelled with the smallest node in any of its lists, and each list is pooled by the smallest label
    among its members. A pool contains every member of its lists and reuses the id of one of them.
    """
    heads = aggregate(postings, ["list"], head="min(node)")
    node_labels = aggregate(
        lookup_join(postings, heads, ["list"]), ["node"], head="min(head)"
    )
    pools = aggregate(
        lookup_join(postings, node_labels, ["node"]), ["list"], pool="min(head)"
    )
    postings = checkpoint_step(
        lookup_join(postings, pools, ["list"]), "pooled-postings"
    )

    cost_expr = "double(other_weight) * (other_weight + 2 * main_weight)"
    unmerged_costs = aggregate(
        _aggregate_weights(postings, ["pool", "list"], settings),
        ["pool"],
        name="min(list)",
        pairs=f"sum({cost_expr})",
    )
    merged_weights = _aggregate_weights(
        postings.drop("list").distinct(), ["pool"], settings
    )
    pools_to_merge = (
        merged_weights.join(unmerged_costs, "pool")
        .filter(f"{cost_expr} < pairs")
        .select("pool", "name")
    )
    members = with_sql_columns(
        lookup_join(postings, pools_to_merge, ["pool"]),
        list="coalesce(name, list)",
        is_pool="name IS NOT NULL",
    )
    return checkpoint_step(members.drop("pool", "name").distinct(), "pools")


def _is_inactive(settings: MinHash) -> str:
    return f"{100 + settings.percent} * sharable < {2 * settings.percent} * n_shingles"


def _aggregate_weights(
    members: DataFrame, keys: list[str], settings: MinHash
) -> DataFrame:
    """Compute ``main_weight`` and ``other_weight`` per key. ``main`` is the heaviest side, or the inactive members if heavier."""
    weight_expr = f"n_shingles + {_MEMBER_WEIGHT}"
    inactive_weight_expr = f"if({_is_inactive(settings)}, {weight_expr}, 0)"
    return aggregate(
        aggregate(
            members,
            [*keys, "side"],
            weight=f"sum({weight_expr})",
            inert=f"sum({inactive_weight_expr})",
        ),
        keys,
        main=f"if(sum(inert) > max(weight), {_INACTIVE_SIDE}, max(struct(weight, side)).side)",
        main_weight="greatest(sum(inert), max(weight))",
        other_weight="sum(weight) - greatest(sum(inert), max(weight))",
    )


def _tiles(members: DataFrame, settings: MinHash, block_weight: int) -> DataFrame:
    """Partition each ``list`` into tiles so that every potentially matching pair is compared in exactly one tile.

    Pairs within a side or among inactive members need no comparison. The heaviest such set gets the last block
    numbers, and its blocks are paired only with the other blocks. This keeps the work linear for a list it dominates.
    """
    layouts = _aggregate_weights(members, ["list"], settings).selectExpr(
        "list",
        "main",
        f"ceil(main_weight / {block_weight}) AS main_blocks",
        f"ceil(other_weight / {block_weight}) AS other_blocks",
    )
    with_layout = lookup_join(
        members, layouts.filter("other_blocks > 0"), ["list"], "inner"
    )
    with_block = with_sql_columns(
        with_sql_columns(
            with_layout,
            is_main=f"if(main = {_INACTIVE_SIDE}, {_is_inactive(settings)}, side = main)",
        ),
        block="if(is_main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks))",
    )
    replicated = with_sql_columns(
        with_block,
        met="explode(sequence(0, other_blocks + if(is_main, 0, main_blocks) - 1))",
    )
    tile_exprs = (
        "least(block, met) AS row_block",
        "greatest(block, met) AS column_block",
    )
    return replicated.selectExpr(*members.columns, *tile_exprs, "block")


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, settings: MinHash
) -> DataFrame:
    """Return verified edges between components. Texts are shuffled only to tiles where their signature matched."""
    signatures = lookup_join(
        tiles, candidates.select("node", "tokens"), ["node"], "inner"
    )
    paired_members = _repartition_by_tile(signatures, "block", "node").mapInArrow(
        partial(count_collisions, settings=settings),
        "list long, row_block long, column_block long, node long, component long, partners array<long>",
    )
    texts = lookup_join(
        paired_members, candidates.select("node", "text"), ["node"], "inner"
    )
    return _repartition_by_tile(texts, "node").mapInArrow(
        partial(confirm_pairs, settings=settings), "a long, b long"
    )


def _repartition_by_tile(members: DataFrame, *order: str) -> DataFrame:
    return members.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, *order)
