"""URL filter: rules for hosts and paths, and for all other pages the company their host keeps.

Hosts most of whose pages a rule allows are trusted, hosts most of whose pages a
rule blocks are not.  Trust passes along the links between hosts, and distrust
passes back along them, to the hosts that link to a distrusted one.  Both are
personalised PageRank scores: a host gives away a fixed share of what it receives,
in proportion to its links.  A host with more distrust than trust, and not just a
trace of it, is blocked.

Only DataFrame functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.storage import materialize, small_side


class Rule(NamedTuple):
    """Allows or blocks the pages of ``host`` and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    allow: bool


# Share of its score that a host passes on.
DAMPING = 0.85
# Distrust from which on a host is blocked; a distrusted host has 0.15 of its own.
LEAST_DISTRUST = 0.01
# Passing on ends when less than this share of the first scores is on its way.
_LEAST_ON_ITS_WAY = 0.01
# Pages without a rule that every host is taken to have besides its own, so that one blocked page says little.
_PRIOR_PAGES = 5
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s<>]+)"""


def _behind_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` of a URL and its path, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"\A[^/?#]*", 0), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """The path of a URL without query and fragment; empty without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _by_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text of the longest rule that fits and whether it allows; both null without one."""
    text = allows = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        allows = F.when(fits, rule.allow).otherwise(allows)
    return text.cast("string"), allows.cast("boolean")


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and ``pages``, the number of pages that have one."""
    linked = F.transform(
        F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)),
        lambda link: host_of(F.when(link.startswith("/"), F.concat(F.lit("http:"), link)).otherwise(link)),
    )
    pairs = pages.select(host_of(F.coalesce(F.col(url), F.lit(""))).alias("source"), F.explode(F.array_distinct(linked)).alias("target"))
    pairs = pairs.where("source != '' AND target != '' AND source != target")
    return pairs.groupBy("source", "target").agg(F.count("*").alias("pages"))


def host_scores(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``trust`` and ``distrust`` of every ``host`` that any of it reaches.

    ``links`` are those of :func:`host_links`; ``seeds`` has a row per ``host`` and
    whether it is ``trusted``.  Each round moves only what is still on its way.
    """
    ways = links.select(F.lit(True).alias("trusted"), F.col("source").alias("host"), F.col("target").alias("to"), "pages").unionByName(
        links.select(F.lit(False).alias("trusted"), F.col("target").alias("host"), F.col("source").alias("to"), "pages")
    )
    totals = ways.groupBy("trusted", "host").agg(F.sum("pages").alias("all_pages"))
    share = damping * F.col("pages") / F.col("all_pages")
    ways = materialize(ways.join(totals, ["trusted", "host"]).select("trusted", "host", "to", share.alias("share")), "host-links")
    moving = materialize(seeds.select("trusted", "host", F.lit(1 - damping).alias("score")), "host-scores")
    scores, first = moving, moving.count() * (1 - damping)
    while True:
        passed = ways.join(moving, ["trusted", "host"]).groupBy("trusted", F.col("to").alias("host"))
        moving = materialize(passed.agg(F.sum(F.col("score") * F.col("share")).alias("score")), "host-scores")
        scores = scores.unionByName(moving)
        if (moving.agg(F.sum("score")).first()[0] or 0) <= _LEAST_ON_ITS_WAY * first:
            break

    def total(trusted: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(trusted), F.col("score"))), F.lit(0.0))

    return scores.groupBy("host").agg(total("trusted").alias("trust"), total("NOT trusted").alias("distrust"))


def judged_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    Of several rules that fit, the longest counts.  ``rules`` is a short list that
    becomes part of the plan.  Without a rule (null) the verdict is that on the host:
    ``block`` for hosts of more distrust than trust, else ``allow``.  A null URL, and one
    without ``://``, has an empty host and path and is allowed; null pages have no links.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    judged = pages.select(F.col(page_id), host_of(address).alias("host"), path_of(address).alias("path"))
    rule, allowed = _by_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "allowed": allowed})
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")
    )
    clear = (F.col("pages") + _PRIOR_PAGES) / 2
    seeds = hosts.where((F.col("allowed") > clear) | (F.col("blocked") > clear)).select("host", (F.col("allowed") > clear).alias("trusted"))
    scores = host_scores(host_links(pages, url, html), seeds)
    bad = materialize(scores.where((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))).select("host"), "blocked-hosts")
    found = judged.join(small_side(bad.withColumn("bad", F.lit(True))), "host", "left")
    verdict = F.when(F.coalesce("allowed", F.col("bad").isNull()), "allow").otherwise("block")
    return found.select(page_id, "host", "path", "rule", verdict.alias("verdict"))
