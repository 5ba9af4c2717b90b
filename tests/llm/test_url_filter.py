"""Tests for URL filtering rules and trust propagation. All hosts and pages are synthetic."""

import random

import pytest

from routelake.llm.recipes import URL_RULES
from routelake.llm.url_filter import (
    PropagationConfig,
    compute_host_scores,
    classify_urls,
    create_rule_table,
)
from routelake.llm.workspace import TempWorkspace
from tests.llm import brute_force
from tests.llm.corpus import table
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    expected = {
        "https://a.org/x?y#z": ("a.org", "/x", "org/", "allow"),
        "http://WWW.Example.ORG/es/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/15": ("example.org", "/EN/15", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://com/de/?to=http://a.org/": ("com", "/de/", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://a.org:80/": ("a.org:80", "/", None, "allow"),
        "x://É.net?/de/": ("É.net", "", None, "allow"),
        "http://"
        + "a." * 3000
        + "org/\n": ("a." * 3000 + "org", "/\n", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(spark, PAGE_SCHEMA, [(None, url, None) for url in expected] * 2)
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, URL_RULES), PropagationConfig(iterations=1)
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected.values()] * 2,
    )


def test_pages_without_matching_rule_are_classified_by_links(spark):
    def make_page(host, *targets):
        return (
            0,
            f"http://{host}/",
            "".join(f"<A class=x HREF='//{t}/p'>" for t in targets),
        )

    pages = [
        make_page("good.test", "vouched.test"),
        make_page("bad.test", "victim.test"),
        make_page("vouched.test", "BAD.test", "good.test"),
        make_page("promoter.test", "bad.test"),
        make_page("feeder.test", "promoter.test"),
        make_page("victim.test"),
        make_page("stranger.test", "stranger.test"),
    ]
    rules = [
        ("allow", "good.test", "/"),
        ("block", "bad.test", "/"),
        ("allow", "bad.test", "/"),
    ]
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, pages),
        create_rule_table(spark, rules),
        PropagationConfig(iterations=4),
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host")
    assert_rows(blocked_df, [("bad.test",), ("promoter.test",), ("feeder.test",)])


def test_distrust_blocks_linking_hosts_regardless_of_in_degree(spark):
    links = {f"promoter{n}.test": ["bad.test"] for n in range(40)}
    links |= {"bad.test": [], "feeder.test": ["promoter0.test"]}
    expected_blocked = [(host,) for host in links]
    links["directory.test"] = ["bad.test", *(f"site{n}.test" for n in range(99))]
    pages = [
        (0, f"http://{host}/", "".join(f"<a href='//{target}/'>" for target in targets))
        for host, targets in links.items()
    ]
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, pages),
        create_rule_table(spark, [("block", "bad.test", "/")]),
    )
    assert_rows(
        classified_df.filter("verdict = 'block'").select("host"), expected_blocked
    )


@pytest.mark.parametrize(
    ("edges", "settings"),
    [
        ([("seed", "a"), ("a", "seed")], PropagationConfig(damping=0.7)),
        (
            [
                edge
                for n in range(100)
                for edge in [("seed", f"h{n}"), (f"h{n}", "hub")]
            ],
            PropagationConfig(tolerance=0.01),
        ),
    ],
    ids=["a cycle", "spread thin and gathered again"],
)
def test_scores_converge_within_tolerance(spark, edges, settings):
    seeds_df = make_df(
        spark, "host string, trust double, distrust double", [("seed", 1, 0)]
    )
    expected = brute_force.compute_personalised_pagerank(
        edges, {"seed": 1}, settings.damping, 200
    )
    with TempWorkspace(spark) as workspace:
        links_df = make_df(spark, "source string, target string", edges)
        scores_df = compute_host_scores(links_df, seeds_df, workspace, settings)
        trust = dict(scores_df.select("host", "trust").collect())
    assert (
        sum(abs(expected[host] - trust.get(host, 0)) for host in expected)
        <= settings.tolerance
    )


def test_scores_match_forward_and_reverse_personalised_pagerank(spark):
    rng = random.Random(0)
    edges = sorted(
        {(f"h{rng.randrange(30)}", f"h{rng.randrange(30) // 3}") for _ in range(70)}
    )
    seeds_df = make_df(
        spark,
        "host string, trust double, distrust double",
        [("h20", 1, 0), ("h2", 0.5, 0.25)],
    )
    trust = brute_force.compute_personalised_pagerank(
        edges, {"h20": 1, "h2": 0.5}, 0.85, 5
    )
    distrust = brute_force.compute_personalised_pagerank(
        [e[::-1] for e in edges], {"h2": 0.25}, 0.85, 5
    )
    with TempWorkspace(spark) as workspace:
        links_df = make_df(spark, "source string, target string", edges)
        scores_df = compute_host_scores(
            links_df, seeds_df, workspace, PropagationConfig(iterations=5)
        )
        assert_rows(
            scores_df,
            [(h, float(trust[h]), float(distrust[h])) for h in trust | distrust],
        )


@pytest.mark.parametrize("pages", [[], [(1, "http://a.b.org/", "")]])
def test_no_pages_or_no_rules(spark, pages):
    classified_df = classify_urls(
        table(spark, PAGE_SCHEMA, pages), create_rule_table(spark, [])
    )
    assert_rows(classified_df.select("rule", "verdict"), [(None, "allow")] * len(pages))


def test_rejects_rule_with_too_many_dns_labels(spark):
    with pytest.raises(ValueError, match="at most 127 labels"):
        classify_urls(
            table(spark, PAGE_SCHEMA, []),
            create_rule_table(spark, [("block", "a." * 127 + "org", "/")]),
        )
