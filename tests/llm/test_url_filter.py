"""Cascades are exact over their universe; rules pick the longest fit."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagemill.llm import url_filter
from pagemill.llm.url_filter import build_cascade, contains, filter_urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a.org/x", "allow"), ("org/x/yz", "block")]
URLS = {
    1: ("http://m.Example.ORG/es/?q", "m.example.org", "/es/", "example.org/es/", "block"),
    2: ("https://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
    3: ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    4: ("http://x.org", "x.org", "", None, "allow"),
    5: (None, "", "", None, "allow"),
    6: ("no url", "", "", None, "allow"),
    7: ("http://É.a.org/x/yz", "É.a.org", "/x/yz", "org/x/yz", "block"),
    8: ("http://org:80/", "org:80", "/", None, "allow"),
    9: ("a://b://c", "b:", "//c", None, "allow"),
    10: ("", "", "", None, "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in URLS.items()] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, action string")
    rows = filter_urls(pages, rules).collect()
    assert len(rows) == 2 * len(URLS)
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: u[1:] for i, u in URLS.items()}
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    listed = spark.range(0, 20_000, 7).select(F.col("id").cast("string").alias("key"))
    levels = build_cascade(listed, universe.union(universe.limit(9)))
    assert len(levels) > 2
    assert universe.filter(contains(levels, F.col("key")) != (F.col("key").cast("int") % 7 == 0)).count() == 0


def test_long_lists_use_several_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "LARGEST_FILTER", 1 << 12)
    universe = spark.range(9_000).select(F.col("id").cast("string").alias("key"))
    levels = build_cascade(universe.filter("key % 3 = 0"), universe)
    assert levels[0].parts > 2 and levels[0].bits <= 1 << 12
    assert universe.filter(contains(levels, F.col("key")) != (F.col("key").cast("int") % 3 == 0)).count() == 0
