"""Propagate trust forwards and distrust backwards through the host link graph.

A host endorses another by linking to it or by republishing its articles.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import (
    aggregate,
    with_sql_columns,
    keeping_only_its_result,
    lookup_join,
    union_all,
)
from tableferry.functions.sql import literal
from tableferry.llm.corpus import column, checkpoint_step, checkpoint_with_metrics
from tableferry.llm.html_text import extract_main_text

_SCORE_PREDICATES = {"trust": "trusted", "distrust": "NOT trusted"}

# Captures the host of an anchor's absolute or protocol-relative link. Comments and scripts match with no host.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment; empty if absent."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_host_link_edges(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Build distinct ``source, target`` edges from the hyperlinks between different hosts.

    Edges are deduplicated across pages, so repeating a link does not increase its weight.
    """
    targets = F.array_distinct(
        F.regexp_extract_all(column(html_column), F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(column(url_column)).alias("source"),
        F.explode_outer(targets).alias("target"),
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter("source <> '' AND target <> '' AND source <> target").distinct()


def build_host_mirror_edges(
    pages: DataFrame,
    *,
    min_articles: int = 2,
    min_share: float = 0.25,
    min_lift: float = 3.0,
    min_chars: int = 500,
    order_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build distinct ``source, target`` edges where the source host mirrors articles first published by the target.

    This connects a spam site's mirrors to it even if they never link to it. Occasional reprints are weak evidence and
    accumulate as a crawl grows, so an edge requires at least ``min_articles`` copied articles that make up at least
    ``min_share`` of the source's articles. The count must also reach ``min_lift`` times the number expected if the
    target's articles were copied at the same rate as all others and distributed across hosts in proportion to size.

    The original publisher is the first by ``order_column`` (nulls last), then by host name. Texts under ``min_chars``
    may be boilerplate and are ignored, as are pages without a host. Each copy is paired only with the original.
    """
    host = extract_host(column(url_column))
    text = extract_main_text(column(html_column))
    articles = pages.select(
        column(order_column).alias("place"), host.alias("host"), text.alias("text")
    )
    digests = with_sql_columns(
        articles.filter(f"host <> '' AND length(text) >= {min_chars}"),
        digest="unhex(md5(text))",
    )
    article_hosts = checkpoint_step(
        aggregate(digests, ["digest", "host"], place="min(place)"), "carriers"
    )
    origins = aggregate(
        article_hosts,
        ["digest"],
        target="min(struct(place IS NULL, place, host)).host",
        hosts="count(*)",
    )
    with_origin = lookup_join(article_hosts, origins.filter("hosts > 1"), ["digest"])
    with_origin = with_origin.selectExpr(
        "host AS source", "coalesce(target, host) AS target"
    )
    pair_counts = checkpoint_step(
        aggregate(with_origin, ["source", "target"], articles="count(*)"), "pairs"
    )

    count_exprs = {
        "originals": "sum(if(source = target, articles, 0))",
        "copies": "sum(if(source <> target, articles, 0))",
    }
    edges = pair_counts.filter(f"source <> target AND articles >= {min_articles}")
    edges = lookup_join(
        edges, aggregate(pair_counts, ["source"], carried="sum(articles)"), ["source"]
    )
    edges = lookup_join(
        edges, aggregate(pair_counts, ["target"], **count_exprs), ["target"]
    )
    total_originals, total_copies = (
        total or 0 for total in aggregate(pair_counts, [], **count_exprs).first()
    )
    baseline_copy_rate = (
        f"({total_copies} - copies) / greatest({total_originals} - originals, 1)"
    )
    expected_copies = f"{baseline_copy_rate} * originals * carried / greatest({total_originals + total_copies}, 1)"
    is_mirror = f"articles >= {min_share} * carried AND articles >= {min_lift} * ({expected_copies})"
    return edges.filter(is_mirror).select("source", "target")


class _PropagationState(NamedTuple):
    """Convergence state for one score type (trust or distrust) after an iteration.

    ``moving`` is the mass still propagating, and ``decay`` is its ratio to the previous iteration's.
    ``weight`` scales this iteration's mass to account for all remaining iterations, assuming geometric decay.
    ``unsettled`` is the residual mass that this extrapolation does not explain.
    """

    moving: float
    unsettled: float
    decay: float = 0.0
    weight: float = 1.0

    def advanced(self, active_mass: float, unforeseen: float) -> _PropagationState:
        """Return the next state. ``unforeseen`` is the total deviation from the mass predicted by the current decay."""
        residual, weight = min(
            (active_mass, 1.0), (unforeseen / (1 - self.decay), 1 / (1 - self.decay))
        )
        return _PropagationState(
            active_mass,
            residual,
            active_mass / self.moving if self.moving else 0.0,
            weight,
        )


@keeping_only_its_result
def propagate(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute ``host, trust, distrust`` for the seeds and the hosts that they reach.

    ``seeds`` has the columns ``host`` and ``trusted``, which is false for a blocked host. Trust is personalised PageRank
    from the trusted seeds. Distrust is the same from the blocked seeds over reversed edges, so it flags the hosts that
    link to them. Each seed starts with mass 1, which makes scores comparable across graph sizes. Each iteration
    propagates ``damping`` times the mass received in the previous one. Once all but ``tolerance`` of each score type's
    mass has stopped propagating or only decays geometrically, the remaining iterations are summed as a geometric series;
    on a well-mixed graph this skips most of them.
    ``tolerance`` is in score units, regardless of the number of seeds. It bounds the sum over all hosts, since many small
    residuals can still accumulate on one host. Rows containing nulls are dropped, and duplicate rows count once.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    bidirectional_expr = "stack(2, source, true, target, target, false, source) AS (host, trusted, receiver)"
    transitions = checkpoint_step(
        links.select("source", "target").dropna().distinct(), "links"
    ).selectExpr(bidirectional_expr)
    edge_weights = aggregate(
        transitions, ["host", "trusted"], share=f"{float(damping)}D / count(*)"
    )
    transitions = checkpoint_step(
        lookup_join(transitions, edge_weights, ["host", "trusted"]), "routes"
    )

    initial_mass = seeds.selectExpr("host", "trusted", "1D AS mass").dropna().distinct()
    current_mass, seed_totals = checkpoint_with_metrics(
        initial_mass, "mass", **_score_sum_exprs("mass")
    )
    contributions, states = [], {
        score_type: _PropagationState(seed_totals[score_type], seed_totals[score_type])
        for score_type in _SCORE_PREDICATES
    }
    while any(state.unsettled > tolerance for state in states.values()):
        contributions.append(current_mass)
        next_mass = _step(
            transitions,
            current_mass,
            _select_by_score_type(state.decay for state in states.values()),
        )
        next_mass, metrics = checkpoint_with_metrics(
            next_mass,
            "mass",
            **_score_sum_exprs("mass"),
            **_score_sum_exprs("unforeseen", "unforeseen_"),
        )
        states = {
            score_type: state.advanced(
                metrics[score_type], metrics[f"unforeseen_{score_type}"]
            )
            for score_type, state in states.items()
        }
        current_mass = next_mass.filter("mass > 0").drop("unforeseen")
    tail_mass = with_sql_columns(
        current_mass,
        mass=f"mass * {_select_by_score_type(state.weight for state in states.values())}",
    )
    return aggregate(
        union_all([*contributions, tail_mass]), ["host"], **_score_sum_exprs("mass")
    )


def _step(routes: DataFrame, arrived: DataFrame, decay: str) -> DataFrame:
    """Compute each host's next ``mass`` and its absolute deviation from the current mass scaled by ``decay``."""
    messages = lookup_join(routes, arrived, ["host", "trusted"], "inner")
    messages = messages.selectExpr(
        "receiver AS host", "trusted", "mass * share AS sent", "0D AS foreseen"
    )
    combined = messages.unionByName(
        arrived.selectExpr(
            "host", "trusted", "0D AS sent", f"mass * {decay} AS foreseen"
        )
    )
    return aggregate(
        combined,
        ["host", "trusted"],
        mass="sum(sent)",
        unforeseen="abs(sum(sent - foreseen))",
    )


def _score_sum_exprs(value_expr: str, prefix: str = "") -> dict[str, str]:
    return {
        prefix + score_type: f"coalesce(sum(if({predicate}, {value_expr}, 0)), 0)"
        for score_type, predicate in _SCORE_PREDICATES.items()
    }


def _select_by_score_type(values: Iterable[float]) -> str:
    trust_value, distrust_value = map(literal, values)
    return f"if(trusted, {trust_value}, {distrust_value})"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
