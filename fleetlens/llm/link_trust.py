"""URL filter: rules for hosts and paths, and trust that spreads over links where no rule fits.

Hosts with allowed pages are trusted, hosts with blocked pages are distrusted. Both spread as
personalised PageRank over the links between hosts: trust from a host to those it links to,
distrust the other way, from a host to those that link to it. A url without a rule is blocked
when its host has gathered more distrust than trust. All of it is built-in SQL functions.

Scores are whole millionths of a page, so their sums are exact and reruns agree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


class Rule(NamedTuple):
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE = 1_000_000  # score of one allowed or blocked page
DAMPING = 0.85  # share that a host passes on
LEAST = 10_000  # a smaller score isn't passed on

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST = r"://([^/?#]*)"
_PATH = r"://[^/?#]*([^?#]*)"
#: Target host of an absolute link, with or without a scheme.
LINK_HOST = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def url_host(url: Column) -> Column:
    """Text after the first '://' up to '/', '?' or '#', A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _HOST, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and '?' or '#'; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or null. For some hundred rules at most."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) of ``pages`` (host, html): links between two different hosts."""
    targets = F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1))
    return (pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
            .withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) gathered from ``seeds`` (host, kind, score), their own score included.

    Each step passes on what the step before brought, until it is too little. What a host passes
    on is split by the number of links. A host with very many neighbours is one row on one side
    of the join, so adaptive execution can split the other side.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links"
                        ).union(links.select(F.lit("distrust"), "target", "source", "links"))
    total = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    edges = stored(both.join(total, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("links") / F.col("all_links") * DAMPING).alias("share")), "host-links")
    step = stored(seeds, "trust")
    gathered = step
    while not step.isEmpty():
        step = stored(step.where(F.col("score") >= LEAST).join(edges, ["kind", "host"])
                      .groupBy("kind", F.col("to").alias("host"))
                      .agg(F.sum(F.floor(F.col("score") * F.col("share"))).alias("score"))
                      .select("host", "kind", "score"), "trust")
        gathered = gathered.union(step)
    return gathered.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0)).alias(kind)
        for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 1.0) -> DataFrame:
    """A verdict on the url of each page (page_id, url, html).

    Returns page_id, host, path, rule (null if none fits), verdict, and the trust and distrust of
    the host in pages. Without a rule a url is blocked if distrust exceeds ``threshold`` times
    trust, else allowed. A null url, or one without '://', has an empty host and path and is
    allowed. Repeated rows stay, and each counts; a null html has no links.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fits", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = (judged.where("fits is not null and host <> ''")
             .groupBy("host", F.expr("if(fits.verdict = 'allow', 'trust', 'distrust')").alias("kind"))
             .agg((F.count("*") * PAGE).alias("score")))
    scores = stored(spread(seeds, host_links(pages.select(host.alias("host"), "html"))), "host-trust")
    method = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", method).alias("verdict"),
        *[(F.coalesce(kind, F.lit(0)) / PAGE).alias(kind) for kind in ("trust", "distrust")])
