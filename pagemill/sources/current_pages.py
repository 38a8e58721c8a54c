"""The current-pages table: per url_key the newest crawl snapshot.

A merge appends the snapshots that were not merged before to a log by
``url_key``; it reads only the ids in the buckets it touches and rewrites
nothing.  The table is the log seen through one window: per key the newest
snapshot (latest ``fetched_at``, then greatest ``snap_id``) and the number of
all.  So any batches in any order, repeated or not, give the same table.  Now
and then the log is compacted: it keeps every snapshot's id and time, but the
HTML of current pages only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import udfs
from .commit_log import BUCKETS, MANY_BATCHES, CommitLog

COLUMNS = ["url_key", "snap_id", "fetched_at", "http_status", "html"]
#: Snapshots a bucket should hold; compaction raises the number of buckets with the log.
PER_BUCKET = 1_000_000


class CurrentPages:
    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, root, "url_key")

    def table(self) -> DataFrame | None:
        """One row per ``url_key`` with ``n_fetches``, or None before the first merge."""
        rows = self.log.read("snapshots")
        if rows is None:
            return None
        w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("snap_id").desc())
        newest = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        return newest.join(rows.groupBy("url_key").agg(F.count("*").alias("n_fetches")), "url_key")

    def merge(self, snaps: DataFrame) -> bool:
        """Add the snapshots not merged before; False when there are none."""
        batch = snaps.withColumn("url_key", udfs.url_key("url")).select(*COLUMNS)
        seen = self.log.read("snapshots", near=batch)
        if seen is not None:
            batch = batch.join(seen.select("snap_id"), "snap_id", "left_anti")
        merged = not self.log.is_empty("snapshots", self.log.write(snapshots=batch.select(*COLUMNS)))
        if len(self.log.batches()) > MANY_BATCHES:
            self.compact()
        return merged

    def compact(self) -> None:
        """Merge the files of many small batches and drop the HTML of older snapshots."""
        rows = self.log.read("snapshots")
        current = self.table().select("snap_id", F.lit(True).alias("current"))
        kept = rows.join(current, "snap_id", "left").withColumn("html", F.when(F.col("current"), F.col("html"))).select(*COLUMNS)
        self.log.compact({"snapshots": kept}, max(BUCKETS, rows.count() // PER_BUCKET))
