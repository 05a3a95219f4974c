"""Test URL rules on hand-written cases and score propagation against a linear solver. All hosts are synthetic."""

import random

import numpy as np

from tests.llm.support import (
    PAGES_SCHEMA,
    concurrent,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm.queries import URL_RULES
from troylake.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
    build_rule_table,
)

SEEDS_SCHEMA = "host string, verdict string"


@concurrent
def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://a.example.org/en/21", "a.example.org", "/en/21", "org/", "allow"),
        ("https://a.example.org/ES/#/es/", "a.example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://bare.org?x://y/z", "bare.org", "", None, "allow"),
        ("http://Ä.com:80/de/", "Ä.com:80", "/de/", None, "allow"),
        ("x://com/de/\nmore", "com", "/de/\nmore", "com/de/", "block"),
        ("http://big-casino.test/", "big-casino.test", "/", None, "block"),
        ("http://alphabets.test/", "alphabets.test", "/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_df_with_conflicting_columns(
        spark,
        PAGES_SCHEMA,
        [(None, url, None if url else "<a " * 300_000) for url, *_ in cases],
    )
    classified_df = classify_urls(pages_df, build_rule_table(spark, URL_RULES))
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert classify_urls(pages_df.limit(0), build_rule_table(spark, [])).isEmpty()


@concurrent
def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<a href="/own"><A class=x HREF='HTTPS://One.test:8080/a'>
        <a href=//user@two.test?x><a href="http://self.test">
        <link href="http://style.test"><a data-href="http://data.test"><a href="mailto:x@mail.test">"""
    links_df = extract_host_links(
        create_df(
            spark, PAGES_SCHEMA, [(1, "http://self.test/", html), (2, None, html)]
        )
    )
    assert_rows_equal(links_df, [("self.test", "one.test"), ("self.test", "two.test")])


@concurrent
def test_scores_solve_the_pagerank_equations(spark):
    rng, num_hosts = random.Random(0), 40
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1

    def solve_pagerank(matrix, seeds):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transitions.T,
            0.6 * np.isin(np.arange(num_hosts), seeds),
        )

    links_df = create_df(
        spark, "host string, target string", [tuple(map(str, link)) for link in links]
    )
    seeds_df = create_df(
        spark,
        SEEDS_SCHEMA,
        [
            ("1", "allow"),
            ("2", "allow"),
            ("0", "block"),
            ("0", "block"),
            (None, "block"),
        ],
    )
    actual = np.zeros((2, num_hosts))
    for host, trust, distrust, _ in compute_host_reputation(
        links_df, seeds_df, PropagationConfig(0.4, 1e-3)
    ).collect():
        actual[:, int(host)] = trust, distrust
    assert (
        np.abs(
            actual
            - [solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])]
        ).sum()
        < 2e-3
    )


@concurrent
def test_distrust_propagates_backward_and_trust_outweighs_it(spark):
    links = {
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "good": ["news"],
        "news": ["bad"],
        "victim": [],
    }
    pages = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="http://{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    pages = create_df(spark, PAGES_SCHEMA, [*pages, (9, "http://farm/open/", "")])
    seeds_df = create_df(spark, SEEDS_SCHEMA, [("bad", "block"), ("good", "allow")])
    classified_df = classify_urls(
        pages, build_rule_table(spark, [("allow", "farm", "/open/")]), seeds_df
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("host", "path")
    assert_rows_equal(blocked_df, [("farm", "/"), ("feeder", "/"), ("bad", "/")])
