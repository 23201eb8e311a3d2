"""Allow or block pages by URL rules, falling back to the host's link-graph reputation when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import array_of
from tableferry.llm.corpus import column
from tableferry.llm.link_graph import (
    build_host_link_edges,
    extract_host,
    extract_path,
    propagate,
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def label_seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_terms: Sequence[str] = (),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Return ``host, trusted`` for the hosts that can be labelled without the link graph.

    A host is blocked if its hostname contains a token from ``blocked_terms`` or the rules block most of its pages.
    Otherwise it is trusted if the rules allow most of its pages.
    """
    verdict_rates = aggregate(
        _with_matching_rule(pages, rules, url_column),
        ["host"],
        allowed="count_if(rule.verdict = 'allow') / count(*)",
        blocked="count_if(rule.verdict = 'block') / count(*)",
    )
    terms = f"CAST({array_of(blocked_terms)} AS array<string>)"
    is_blocked = f"blocked > 0.5 OR arrays_overlap(split(host, '[^a-z0-9]+'), {terms})"
    return verdict_rates.filter(f"{is_blocked} OR allowed > 0.5").selectExpr(
        "host", f"NOT ({is_blocked}) AS trusted"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame,
    *,
    more_links: DataFrame | None = None,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for each input row.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked when its
    host is blocked in ``seeds``, or its propagated distrust is at least ``min_distrust`` and exceeds its trust.
    A URL that is null or has no ``://`` gets an empty host and path and is not penalised. Null HTML has no links, and
    long HTML is not truncated. Duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows.

    ``more_links`` adds ``source, target`` host edges to those extracted from the pages' anchor tags.
    The propagation residual is at most ``tolerance``, capped at 1% of ``min_distrust`` when that is positive.
    """
    links = build_host_link_edges(pages, url_column=url_column, html_column=html_column)
    if more_links is not None:
        links = links.union(more_links.select("source", "target"))
    if min_distrust > 0:
        tolerance = min(tolerance, min_distrust / 100)
    scores = propagate(links, seeds, damping=damping, tolerance=tolerance)
    pages_with_rules = _with_matching_rule(
        pages, rules, url_column, column(id_column).alias("page_id")
    )
    scored_df = lookup_join(pages_with_rules, scores, ["host"]).fillna(
        0, ["trust", "distrust"]
    )
    scored_df = lookup_join(
        scored_df,
        seeds.filter("NOT trusted").selectExpr("host", "true AS is_blocked").distinct(),
        ["host"],
    )
    host_verdict = f"if(is_blocked OR distrust >= {min_distrust} AND distrust > trust, 'block', 'allow')"
    verdict = f"coalesce(rule.verdict, {host_verdict}) AS verdict"
    return scored_df.selectExpr(
        "page_id", "host", "path", "rule.name AS rule", verdict, "trust", "distrust"
    )


def _with_matching_rule(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str, *extra_columns: Column
) -> DataFrame:
    url = column(url_column)
    host = F.col("host")
    path = F.col("path")
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule)),
        )
    ]
    parsed_df = pages.select(
        *extra_columns, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    return parsed_df.withColumn(
        "rule",
        F.coalesce(
            *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
        ),
    )
