"""Tests for URL rules, link extraction and trust propagation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from tableferry.llm import jobs, link_graph
from tableferry.llm.jobs import BLOCKED_TERMS, URL_RULES
from tableferry.llm.link_graph import (
    build_host_mirror_edges,
    build_host_link_edges,
    propagate,
)
from tableferry.llm.url_filter import UrlRule, classify_urls, label_seed_hosts
from tests.llm.texts import generate_prose
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string, host int, rule int, trust int"
SEED_SCHEMA = "host string, trusted boolean"

URL_CASES = {
    "https://A.Example.ORG/de/7?x=/y#z": ("a.example.org", "/de/7", "org/", "allow"),
    "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
    "http://www.example.org/en/12": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://anexample.org/es/1": ("anexample.org", "/es/1", "org/", "allow"),
    "http://shop.com/de/a://b": ("shop.com", "/de/a://b", "com/de/", "block"),
    "http://shop.com/DE/": ("shop.com", "/DE/", None, "allow"),
    "://com/fr/\n": ("com", "/fr/\n", "com/fr/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://É.org:80/": ("É.org:80", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture
def pages(frame):
    return lambda *rows: frame(PAGE_SCHEMA, *((*row, 1, 2, 3) for row in rows))


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def make_article_html(seed, menu="Home", count=120):
    return f"<nav>{menu}</nav><article><p>{generate_prose(count, seed)}</p></article>"


def test_longest_matching_rule_takes_precedence(pages, frame):
    rows = [(None, url, None) for url in [*URL_CASES, *URL_CASES]]
    classified_df = classify_urls(pages(*rows), URL_RULES, frame(SEED_SCHEMA)).select(
        "host", "path", "rule", "verdict"
    )
    assert to_multiset(classified_df) == to_multiset([*URL_CASES.values()] * 2)


def test_block_rule_takes_precedence_at_equal_length(pages):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "test", "/ab")]
    assert to_multiset(
        label_seed_hosts(pages((1, "http://a.test/abc", "")), rules)
    ) == {("a.test", False): 1}


def test_link_edges_include_only_anchors_to_other_hosts(pages):
    html = """<A class=x HREF = 'HTTP://One.Test/a'> <a href=//two.test> <a href="/own"> <a href="https://home.test/">
        <a data-href="http://no.test"> <abbr href="http://no.test"> <a href="mailto:a@no.test"> <img src="//no.test/i">
        <!-- <a href="http://no.test"> --> <script>"<a href='http://no.test'>"</script>"""
    pages_df = pages(
        (
            1,
            "http://home.test/",
            html + "<a " * 200_000 + make_links_html("last.test") * 2,
        ),
        (2, None, make_links_html("x")),
    )
    assert to_multiset(build_host_link_edges(pages_df)) == to_multiset(
        ("home.test", f"{name}.test") for name in ("one", "two", "last")
    )


def test_scores_match_linear_system_solution(frame):
    adjacency = np.random.default_rng(10).random((30, 30)) < 0.08
    edges = [(str(source), str(target)) for source, target in np.argwhere(adjacency)]
    seeds_df = frame(
        SEED_SCHEMA,
        ("0", True),
        ("1", True),
        ("1", True),
        ("2", False),
        (None, True),
        ("3", None),
    )
    scores_df = propagate(
        frame("source string, target string", *edges, *edges, ("0", None)),
        seeds_df,
        damping=0.3,
    )
    scores_by_host = {int(row.host): row for row in scores_df.collect()}
    for score_column, matrix, seed_hosts in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transitions.T, np.isin(range(30), seed_hosts)
        )
        assert [
            scores_by_host[host][score_column] if host in scores_by_host else 0
            for host in range(30)
        ] == pytest.approx(expected, abs=1e-3)


def test_well_mixed_graph_converges_in_few_iterations(frame, monkeypatch):
    adjacency = np.random.default_rng(11).random((40, 40)) < 0.3
    step_calls = []
    original_step = link_graph._step
    monkeypatch.setattr(
        link_graph,
        "_step",
        lambda *args: step_calls.append(args) or original_step(*args),
    )
    edges_df = frame(
        "source string, target string", *np.argwhere(adjacency).astype(str).tolist()
    )
    scores_by_host = {
        int(row.host): row
        for row in propagate(
            edges_df, frame(SEED_SCHEMA, ("0", True), ("2", False))
        ).collect()
    }
    for score_column, matrix, seed_host in (
        ("trust", adjacency, 0),
        ("distrust", adjacency.T, 2),
    ):
        expected = np.linalg.solve(
            np.eye(40) - 0.85 * matrix.T / matrix.sum(axis=1),
            np.arange(40) == seed_host,
        )
        assert (
            np.abs(
                [scores_by_host[host][score_column] for host in range(40)] - expected
            ).sum()
            < 1e-3 * 0.85 / 0.15
        )
    assert len(step_calls) <= 10


def test_mirror_edges_point_to_first_host_of_each_article(pages):
    rows = [
        (5, "http://first.test/", make_article_html("story")),
        (5, "http://tied.test/", make_article_html("story", menu="Other")),
        (9, "http://first.test/again", make_article_html("story")),
        *[(None, "http://anonymous.test/", make_article_html("story"))] * 2,
        (1, None, make_article_html("story")),
        (2, "http://own.test/", make_article_html("own")),
        (3, "http://own.test/missing", make_article_html("stock", count=8)),
        (4, "http://tied.test/missing", make_article_html("stock", count=8)),
        (6, "http://blank.test/", None),
    ]
    edges_df = build_host_mirror_edges(pages(*rows), min_articles=1)
    assert to_multiset(edges_df) == to_multiset(
        [("tied.test", "first.test"), ("anonymous.test", "first.test")]
    )
    assert (
        build_host_mirror_edges(pages(*rows)).collect()
        == build_host_mirror_edges(pages()).collect()
        == []
    )


def test_blocks_spam_mirror_but_not_site_copied_by_spam(spark, tables):
    sites = {
        "author.test": "ab",
        "casino.test": "abcd",
        "mirror.test": "cd",
        "reprinter.test": "c",
    }
    articles = [(host, seed) for host, seeds in sites.items() for seed in seeds]
    data_dir = tables(
        pages=[
            (n, f"http://{host}/", make_article_html(seed))
            for n, (host, seed) in enumerate(articles)
        ]
    )
    blocked = jobs.filter_urls(spark, data_dir).filter("verdict = 'block'").collect()
    assert {row.host for row in blocked} == {"casino.test", "mirror.test"}


@pytest.mark.parametrize("per_host", [10, 1000])
def test_verdicts_are_stable_as_pages_per_host_increase(spark, tables, per_host):
    hosts = [
        "casino.test",
        *(f"site{n}.{tld}" for n in range(5) for tld in ("org", "test")),
    ]
    rng = np.random.default_rng(12)
    originals = list(enumerate(hosts * per_host))
    random_copies = [
        (rng.integers(len(originals)), rng.choice(hosts))
        for _ in range(len(originals) // 8)
    ]
    mirrored = [
        (seed, "mirror.test") for seed, host in originals if host == "casino.test"
    ]
    articles = enumerate(originals + random_copies + mirrored)
    data_dir = tables(
        pages=[
            (n, f"http://{host}/", make_article_html(f"story{seed}"))
            for n, (seed, host) in articles
        ]
    )
    verdicts_df = jobs.filter_urls(spark, data_dir).select("host", "verdict").distinct()
    expected = dict.fromkeys(hosts, "allow") | {
        "casino.test": "block",
        "mirror.test": "block",
    }
    assert to_multiset(verdicts_df) == to_multiset(expected.items())


def test_overlap_explained_by_host_size_creates_no_mirror_edges(pages):
    originals = [("large.test", seed) for seed in "abcdefghijkl"] + [
        ("small.test", seed) for seed in "wxyz"
    ]
    copies = [("small.test", seed) for seed in "abc"] + [
        ("large.test", seed) for seed in "xyz"
    ]
    pages_df = pages(
        *(
            (n, f"http://{host}/", make_article_html(seed))
            for n, (host, seed) in enumerate(originals + copies)
        )
    )
    assert build_host_mirror_edges(pages_df).collect() == []
    assert to_multiset(build_host_mirror_edges(pages_df, min_lift=0)) == {
        ("small.test", "large.test"): 1
    }


def test_blocked_host_stays_blocked_regardless_of_trust_score(pages):
    trusted_referrers = [
        (n, f"http://fan{n}.org/", make_links_html("casino.test")) for n in range(3)
    ]
    pages_df = pages(*trusted_referrers, (3, "http://casino.test/", ""))
    casino = (
        classify_urls(
            pages_df, URL_RULES, label_seed_hosts(pages_df, URL_RULES, BLOCKED_TERMS)
        )
        .filter("page_id = 3")
        .first()
    )
    assert casino.trust > casino.distrust and casino.verdict == "block"


def test_distrust_propagates_to_spam_referrers_but_not_link_targets(pages):
    sites = {
        "library.org": make_links_html("reporter.test"),
        "reporter.test": make_links_html("casino-nights.test"),
        "casino-nights.test": make_links_html("victim.test"),
        "farm.test": make_links_html("casino-nights.test"),
        "feeder.test": make_links_html("farm.test"),
        "victim.test": "",
        "roads.test": None,
    }
    pages_df = pages(*((1, f"https://{host}/", html) for host, html in sites.items()))
    classified = classify_urls(
        pages_df, URL_RULES, label_seed_hosts(pages_df, URL_RULES, BLOCKED_TERMS)
    ).collect()
    assert {row.host for row in classified if row.verdict == "block"} == {
        "casino-nights.test",
        "farm.test",
        "feeder.test",
    }


def test_unrelated_seeds_do_not_stop_propagation_early(pages, frame):
    pages_df = pages(
        (1, "http://farm.test/", make_links_html("casino.test")),
        (2, "http://feeder.test/", make_links_html("farm.test")),
    )
    seeds_df = frame(
        SEED_SCHEMA,
        ("casino.test", False),
        *((f"unlinked{n}.test", n < 1000) for n in range(2000)),
    )
    feeder = classify_urls(pages_df, [], seeds_df).filter("page_id = 2").first()
    assert (feeder.distrust, feeder.verdict) == (pytest.approx(0.85**2), "block")


def test_small_score_contributions_accumulate_at_shared_host(frame):
    edges = [
        edge
        for n in range(1000)
        for edge in ((f"farm{n}", "casino"), ("feeder", f"farm{n}"))
    ]
    seeds_df = frame(
        SEED_SCHEMA, ("casino", False), *((f"unlinked{n}", False) for n in range(1000))
    )
    scores_df = propagate(
        frame("source string, target string", *edges), seeds_df
    ).filter("host = 'feeder'")
    assert [row.distrust for row in scores_df.collect()] == pytest.approx([0.85**2])


def test_empty_input_returns_no_verdicts(pages):
    assert classify_urls(pages(), [], label_seed_hosts(pages(), [])).collect() == []
