"""Url rules and the spread of trust on small made-up link graphs."""

from __future__ import annotations

from fleetlens.llm.jobs import URL_RULES
from fleetlens.llm.link_trust import DAMPING, Rule, judge_urls

FIELDS = "page_id long, url string, html string, host int, verdict string"


def judged(spark, pages, rules):
    rows = spark.createDataFrame([(i, url, html, 0, "x") for i, (url, html) in enumerate(pages)], FIELDS)
    return [tuple(r)[1:] for r in judge_urls(rows, rules).orderBy("page_id").collect()]


def test_rules_and_parts_of_urls(spark):
    pages = [("https://WWW.Example.org/en/12?x=/es/", None), ("http://example.org/es/#a", ""), ("http://sub.example.org/en/2", ""),
             ("http://notexample.org/es/5", ""), ("ftp://shop.com/fr/a?b", ""), ("http://shop.com/de/://x", ""), ("//no.scheme/", ""),
             (None, "<a href=http://shop.com/>"), ("http://example.org?q", ""), ("http://plain.net:80", "")]
    found = judged(spark, pages, URL_RULES)
    assert [r[:4] for r in found] == [
        ("www.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/es/", "example.org/es/", "block"),
        ("sub.example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/5", "org/", "allow"),
        ("shop.com", "/fr/a", "com/fr/", "allow"), ("shop.com", "/de/://x", "com/de/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("example.org", "", None, "allow" if found[8][4] >= found[8][5] else "block"),
        ("plain.net:80", "", None, "allow")]


def test_trust_follows_links_and_distrust_returns(spark):
    rules = [Rule("allow", "good.net", "/"), Rule("block", "bad.net", "/")]
    pages = [("http://good.net/1", "<a class=x href='http://friend.net/a'>a</a> <A HREF=\"//Other.net\">b</A> <a href=/own>c</a>"),
             ("http://friend.net/", "<a href='https://bad.net/x?y'>d</a><a href='https://third.net'>e</a>"),
             ("http://farm.net/", "<a href='http://bad.net/'>f</a>" * 3), ("http://farm.net/", None),
             ("http://bad.net/", "<a href='http://victim.net/'>g</a>"), ("http://victim.net/", ""), ("http://other.net", "")]
    found = {r[0]: r for r in judged(spark, pages, rules)}
    # three of the four links to bad.net come from farm.net
    assert found["farm.net"][3:] == ("block", 0.0, DAMPING * 3 / 4)
    assert found["friend.net"][3] == "allow" and found["friend.net"][4] == DAMPING / 2
    assert found["victim.net"][3] == found["other.net"][3] == "allow"
    assert found["other.net"][4] == DAMPING / 2 and found["victim.net"][5] == 0


def test_circles_end_and_empty_tables(spark):
    rules = [Rule("allow", "a.net", "/")]
    ring = [("http://a.net/", "<a href=http://b.net/>b</a>"), ("http://b.net/", "<a href=http://a.net/>a</a>")]
    trust = {r[0]: r[4] for r in judged(spark, ring, rules)}
    assert abs(trust["a.net"] - 1 / (1 - DAMPING ** 2)) < 0.05 and trust["b.net"] < trust["a.net"]
    assert judge_urls(spark.createDataFrame([], FIELDS), rules).collect() == []
