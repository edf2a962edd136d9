"""URL rules and host scores against plain versions of both; all pages are made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.llm import jobs, url_filter
from delaycast.llm.url_filter import Rule


def plain_rule(url: str | None, rules: list[Rule]) -> tuple[str, str, Rule | None]:
    scheme, found, rest = (url or "").partition("://")
    rest = rest if found else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fitting, key=lambda r: len(r.host + r.path), default=None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_page_gets_the_longest_rule(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url").collect()}
    got = jobs.url_verdicts(spark, data_dir).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    for row in got:
        host, path, rule = plain_rule(urls[row.page_id], jobs.URL_RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.host + rule.path)
        assert row.verdict == "allow" if rule is None or rule.allow else row.verdict == "block"


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.COM", "x://É.Com/a?b#c", "http://a.com#/x", "http://b\n.com/\n?", "http://a.com/?u=http://net/es/"]
    rows = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    for row in url_filter.judged_urls(rows, jobs.URL_RULES).collect():
        host, path, rule = plain_rule(urls[row.page_id], jobs.URL_RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.host + rule.path)


def test_no_pages(spark):
    assert not url_filter.judged_urls(spark.createDataFrame([], "page_id long, url string, html string, host string, score long"), []).collect()


def test_links_are_read_from_pages(spark):
    html = """<a href="http://B.com/x">1</a><A class=x HREF='//c.com'>2</A><a href=https://b.com>3</a>
        <a href="/own">4</a><a href="http://a.com/own">5</a><link href="http://d.com"><a name="x" <a href="http://e.com">6</a>"""
    pages = spark.createDataFrame([("http://a.com/1", html), ("http://a.com/2", html), ("http://a.com/3", None), (None, html)], "url string, html string")
    assert sorted(map(tuple, url_filter.host_links(pages).collect())) == [("a.com", "b.com", 2), ("a.com", "c.com", 2), ("a.com", "e.com", 2)]


def test_scores_solve_the_link_equations(spark):
    hosts = 12
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 4, (hosts, hosts)) * (1 - np.eye(hosts, dtype=int))
    weights[4] = 0  # A host that links nowhere.
    rows = [(f"h{i}", f"h{j}", int(weights[i, j])) for i in range(hosts) for j in range(hosts) if weights[i, j]]
    links = spark.createDataFrame(rows, "source string, target string, pages long")
    seeds = spark.createDataFrame([("h0", True), ("h1", True), ("h2", False)], "host string, trusted boolean")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.host_scores(links, seeds).collect()}
    for column, (graph, starts) in enumerate(((weights, (0, 1)), (weights.T, (2,)))):
        shares = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        own = np.isin(np.arange(hosts), starts) * (1 - url_filter.DAMPING)
        exact = np.linalg.solve(np.eye(hosts) - url_filter.DAMPING * shares.T, own)
        for i in range(hosts):
            assert got.get(f"h{i}", (0, 0))[column] == pytest.approx(exact[i], abs=0.01)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    def page(host: str, n: int, to: str) -> tuple[str, str]:
        return f"http://{host}/{n}", f'<a href="http://{to}/">x</a>'

    rows = [page("bad.net", n, "other.org") for n in range(20)] + [page("good.com", n, "liked.org") for n in range(20)]
    rows += [page("fan.org", 1, "bad.net"), page("liked.org", 1, "good.com"), page("other.org", 1, "liked.org"), page("lone.org", 1, "lone.org")]
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    got = url_filter.judged_urls(pages, [Rule("bad.net", "/", False), Rule("com", "/", True)])
    verdicts = {r.host: r.verdict for r in got.collect()}
    assert verdicts == {
        "bad.net": "block", "fan.org": "block", "good.com": "allow", "liked.org": "allow", "other.org": "allow", "lone.org": "allow"
    }
