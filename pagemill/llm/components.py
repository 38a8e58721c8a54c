"""Connected components of a graph given as a table of links.

Alternates two local steps until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then its smaller ones.  Each round
roughly halves the distance of every node to the smallest node of its
component, so long chains need few rounds.  Links stay in tables throughout;
only a row count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step over links ``(a, b)`` with a > b.

    ``larger``: every node u links its neighbours above u to the smallest
    node in u's neighbourhood; otherwise its neighbours below u, and u.
    """
    around = links.union(links.select("b", "a")) if larger else links
    low = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(low, "a")
    if larger:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node of its component).

    ``links`` has two columns of one ordered type.  Self-links, repeated and
    reversed links are allowed; links with a null end are ignored.  Nodes
    without a link to another node, and roots themselves, are not returned.
    """
    x, y = (F.col(c) for c in links.columns)
    now = staged(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                 .filter(x.isNotNull() & y.isNotNull() & (x != y)).distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        now = staged(_to_smallest(_to_smallest(now, True), False), "components")
