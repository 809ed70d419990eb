"""Tests for URL filtering and host trust scores. All hosts and pages are synthetic."""

from random import Random

import numpy as np
import pytest

from orelake.llm.link_graph import extract_host_links, compute_trust_scores
from orelake.llm.queries import URL_RULES
from orelake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.building import create_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import collect_ordered_by_id


def pages(spark, *rows: tuple):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_df(spark, "page_id int, url string, html string", rows_with_ids)


def make_page_with_links(host: str, *targets: str) -> tuple[str, str]:
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">' for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/fr/?u=http://a.com/de/": ("com", "/fr/", "com/fr/", ALLOW),
        "http://É.org?/es/": ("É.org", "", None, ALLOW),
        "http://a.org:80/\n": ("a.org:80", "/\n", None, ALLOW),
        f"http://a.net/{'x' * 100_000}": ("a.net", f"/{'x' * 100_000}", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = pages(spark, *[(url, None) for url in cases] * 2).selectExpr(
        "*", "1 AS host", "2 trust"
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert (
        collect_ordered_by_id(classified_df, "host", "path", "rule", "verdict")
        == [*cases.values()] * 2
    )


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTPS://B.net/x'> <a href=//c.net> <a href="//c.net?again">
        <a href="/local"> <a href="http://a.net/self"> <a rel="ugc nofollow" href="//d.net">
        <!-- <a href="//e.net"> --> <script>s = '<a href="//f.net">'</script> <img src="//g.net">
        <a data-href="//h.net"> <a href="mailto:me@i.net"> <!-- <a href="//j.net">"""
    links_df = extract_host_links(
        pages(spark, ("http://a.net", html), (None, html)), "url", "html"
    )
    assert collect_sorted_rows(links_df) == [("a.net", "b.net"), ("a.net", "c.net")]


def test_trust_scores_match_link_matrix_power_series(spark):
    rng, num_hosts, num_iterations = Random(2), 25, 4
    links = {(0, target) for target in range(1, 20)} | {
        (source, 1) for source in range(2, 20)
    }
    links |= {tuple(rng.sample(range(num_hosts), 2)) for _ in range(30)}
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*links))] = 1

    def compute_power_series(adjacency: np.ndarray, seeds: list[int]) -> np.ndarray:
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            np.linalg.matrix_power(transition, power)[seeds].sum(0)
            for power in range(num_iterations + 1)
        )

    edges_df = create_df(
        spark, "source string, target string", [map(str, link) for link in links]
    )
    trusted_df, blocked_df = (
        create_df(spark, "host string", zip(hosts)) for hosts in ("007", "1")
    )
    actual = np.zeros((num_hosts, 2))
    scores_df = compute_trust_scores(
        edges_df, trusted_df, blocked_df, 0.85, num_iterations, links_per_salt=4
    )
    for host, *scores in scores_df.collect():
        actual[int(host)] = scores
    assert actual.T == pytest.approx(
        np.array(
            [compute_power_series(matrix, [0, 7]), compute_power_series(matrix.T, [1])]
        )
    )


def test_blocks_hosts_linking_to_bad_hosts_unless_trust_outweighs_distrust(spark):
    cases = {
        make_page_with_links("listed.net", "victim.net"): BLOCK,
        make_page_with_links("victim.net"): ALLOW,
        make_page_with_links("farm.net", "big-casino.net"): BLOCK,
        make_page_with_links("feeder.net", "farm.net"): BLOCK,
        make_page_with_links("library.org", "news.net"): ALLOW,
        make_page_with_links("news.net", "listed.net"): ALLOW,
        make_page_with_links("fan.net", "listed.net"): BLOCK,
        make_page_with_links("ruled.com"): BLOCK,
        make_page_with_links("partner.net", "ruled.com"): BLOCK,
        make_page_with_links("casinos-of-history.net"): ALLOW,
    }
    rules = [Rule(ALLOW, "org"), Rule(ALLOW, "ruled.com"), Rule(BLOCK, "ruled.com")]
    blocked_df = create_df(spark, "host string", [("Listed.net",), (None,)])
    classified_df = classify_urls(pages(spark, *cases), rules, blocked_hosts=blocked_df)
    assert collect_ordered_by_id(classified_df, "verdict") == list(cases.values())
