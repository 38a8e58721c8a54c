"""Fetch pages for requests from the stored crawl instead of the network.

A request's URL matches the snapshots with the same ``url_key``; the newest
one (latest ``fetched_at``, then greatest ``snap_id``) answers it.  Only
snapshots of requested URLs enter the window (a semi-join on ``url_key``),
and the current snapshots come out of it hash-partitioned by ``url_key``,
so the final join only shuffles the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs
from ..operators import crawl
from ..operators import requests as R

SCRAPE_TOOLS = ("scrape_to_page", "scrape_quick_to_page", "scrape_to_table")
NO_SNAPSHOT = "Fetch failed: no stored snapshot for this URL"


def fetch_stored_pages(requests: DataFrame, snaps: DataFrame, tools=SCRAPE_TOOLS) -> DataFrame:
    reqs = R.distinct_requests(requests.filter(F.col("tool").isin(*tools) & C.non_empty("url")))
    reqs = reqs.select("request_id", "url", udfs.url_key("url").alias("url_key"))
    cur = crawl.current_for(snaps.select(*crawl.SNAPSHOT_COLUMNS), reqs).select(
        "url_key", "snap_id", "http_status", "html", F.lit(True).alias("_hit"))
    df = reqs.join(cur, "url_key", "left")
    ok = C.ok_status(F.col("http_status"))
    return df.select(
        "request_id", "snap_id", "http_status",
        F.when(ok, F.coalesce("html", F.lit(""))).alias("html"),
        F.when(F.col("_hit").isNull(), F.lit(NO_SNAPSHOT))
        .when(~ok, F.concat(F.lit("Fetch failed: HTTP "), F.col("http_status").cast("string"))).alias("error"))


def run_fetch_stored_pages(spark, base):
    return fetch_stored_pages(tables.read(spark, base, tables.REQUESTS), tables.read(spark, base, tables.SNAPSHOTS))
