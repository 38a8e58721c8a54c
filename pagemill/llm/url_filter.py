"""URL allow and block lists as Bloom filter cascades.

A list entry names a host and the start of a path (``example.org/es/``); it
covers the host and its subdomains.  Every URL has a bounded set of keys that
could be listed: its host's endings with the starts of its path, in the shapes
that the lists use.  A list is then a set of keys inside the universe of all
keys in the corpus, and a cascade stores it exactly:

* level 1 is a Bloom filter of the listed keys;
* level 2 holds the keys of the corpus that level 1 wrongly accepts;
* level 3 holds the listed keys that level 2 wrongly accepts, and so on until
  a level accepts nothing wrongly.

The first level that rejects a key tells whether it is listed.  The filters
travel inside the query as constants, so URLs are judged by expressions alone,
without a join.  A level with many keys is split into several filters by the
hash of the key; memory grows by about two bytes per listed key.
"""

from __future__ import annotations

import math
import string
from array import array

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import PAGES, read, staged

#: Entries of the lists applied by ``run_url_filter``.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Bits of one filter, room for about three million keys; more keys are split over several.
LARGEST_FILTER = 1 << 25


class Level:
    """Bloom filters of one level, each for its share of the keys, as 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, wrong: float, seed: int):
        self.seed, self.hashes = seed, max(1, round(-math.log2(wrong)))
        bits = count * self.hashes / math.log(2)
        self.parts = max(1, math.ceil(bits / LARGEST_FILTER))
        self.bits = 64 * max(1, math.ceil(bits / self.parts / 64))
        spots = keys.select(self._part(F.col("key")).alias("part"), F.explode(F.array(*self._spots(F.col("key")))).alias("at"))
        words = [array("q", bytes(self.bits // 8)) for _ in range(self.parts)]
        for part, at, word in spots.groupBy("part", F.shiftright("at", 6)).agg(
                F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))"))).toLocalIterator():
            words[part][at] = word
        self.words = [",".join(map(str, w)) for w in words]

    def _part(self, key: Column) -> Column:
        """The filter that is responsible for a key."""
        return F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(-1)), F.lit(self.parts)).cast("int")

    def _spots(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        found = F.lit(False)
        for part, text in enumerate(self.words):
            # Spark turns the text into an array once, when it plans the query.
            words, hit = F.split(F.lit(text), ",").cast("array<bigint>"), F.lit(True)
            for at in self._spots(key):
                hit = hit & (F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1)
            found = F.when(self._part(key) == part, hit).otherwise(found) if self.parts > 1 else hit
        return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from all other keys of ``universe``.

    Both tables have one column ``key``; repeated and null keys do not matter.
    """
    inside = staged(listed.filter("key IS NOT NULL").distinct(), "url_filter")
    others = universe.filter("key IS NOT NULL")
    levels: list[Level] = []
    count, total = inside.count(), others.count()
    wrong = min(0.5, max(count, 1) / max(total, 1))
    while count:
        levels.append(Level(inside, count, wrong, len(levels)))
        # Keys on the other side that this level accepts make up the next one.
        accepted = others.filter(levels[-1].accepts(F.col("key"))).distinct()
        if len(levels) == 1:
            accepted = accepted.join(inside, "key", "left_anti")
        inside, others = staged(accepted, "url_filter"), inside
        count, wrong = inside.count(), 0.5
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether ``key``, any key of the universe, is in the list that ``levels`` store."""
    found = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        found = F.when(level.accepts(key), found).otherwise(F.lit(i % 2 == 1))
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(text, pattern, 2))


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """Keys of ``host`` and ``path`` that a list could hold, longest first.

    ``shapes``: the numbers of host labels and path characters that occur in the lists.
    """
    labels = F.split("host", r"\.")
    keys = [F.when((F.size(labels) >= n) & (F.length("path") >= m) & (F.col("host") != ""),
                   F.struct((F.length(end) + m).alias("size"), F.length(end).alias("host_size"),
                            F.concat(end, F.substring("path", 1, m)).alias("key")))
            for n, m in shapes for end in [F.substring_index("host", ".", -n)]]
    return F.transform(F.sort_array(F.array_compact(F.array(*keys)), asc=False), lambda k: k["key"])


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``rule`` (host,
    slash, start of a path) and ``action`` (``allow`` or ``block``).  The
    longest rule that fits decides; of equally long ones the longest host.  A
    URL on no list has a null rule and is allowed.  Hosts keep a port or user
    name, so a rule does not fit them.  A rule with both actions blocks.
    """
    listed = rules.filter("rule IS NOT NULL AND instr(rule, '/') > 1").select(F.col("rule").alias("key"), "action")
    host = F.substring_index("key", "/", 1)
    shapes = [tuple(r) for r in listed.select(F.size(F.split(host, r"\.")), F.length("key") - F.length(host)).distinct().collect()]
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keyed = parsed.withColumn("keys", _keys(sorted(shapes)))
    universe = keyed.select(F.explode("keys").alias("key"))
    block, allow = (build_cascade(listed.filter(F.col("action") == action).select("key"), universe) for action in ("block", "allow"))
    hit = F.filter(F.transform("keys", lambda k: F.struct(
        k.alias("rule"), F.when(contains(block, k), "block").when(contains(allow, k), "allow").alias("verdict"))),
        lambda r: r["verdict"].isNotNull())
    return keyed.withColumn("hit", F.get(hit, F.lit(0))).select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"))


def run_url_filter(spark, folder):
    rules = spark.createDataFrame(list(RULES.items()), "rule string, action string")
    return filter_urls(read(spark, folder, PAGES), rules)
