"""A store of workspace pages and their blocks with restartable writes.

Pages, blocks and the log of appends lie in a ``CommitLog`` by page.  Pages
already present are skipped, and so are append requests in the log, so
rerunning a job after a stop adds nothing twice.  A store can stand on tables
that exist already: it reads them along with its own and never changes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .commit_log import MANY_BATCHES, CommitLog, append_new

PAGE_COLUMNS = ["ws_page_id", "request_id", "page_url", "parent_type", "parent_id", "title_property", "title"]
BLOCK_COLUMNS = ["ws_page_id", "pos", "type", "text", "icon", "language"]
PAGE_URL_PREFIX = "https://workspace.example/p/"


def page_id(request_id) -> "F.Column":
    """Stable page id of the page a request writes: the same on every rerun."""
    return F.substring(F.sha2(F.concat(F.lit("page:"), request_id), 256), 1, 32)


class WorkspaceStore:
    """``pages`` and ``blocks``: tables of an existing workspace that the store stands on."""

    def __init__(self, spark: SparkSession, root: str, pages: DataFrame | None = None, blocks: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, root, "ws_page_id")
        none = F.lit(None).cast("string").alias("request_id")
        self.old_pages = None if pages is None else pages.select(*[none if c == "request_id" else c for c in PAGE_COLUMNS])
        self.old_blocks = None if blocks is None else blocks.select(*BLOCK_COLUMNS, none)

    def _with_old(self, old: DataFrame | None, name: str, near: DataFrame | None) -> DataFrame | None:
        own = self.log.read(name, near)
        return own if old is None else old if own is None else old.unionByName(own)

    def pages(self, near: DataFrame | None = None) -> DataFrame | None:
        """All pages; with ``near``, at least those named in its ``ws_page_id``."""
        return self._with_old(self.old_pages, "pages", near)

    def blocks(self, near: DataFrame | None = None) -> DataFrame | None:
        """Blocks of all pages (or of those in ``near``); ``request_id`` names the append request that added a block."""
        return self._with_old(self.old_blocks, "blocks", near)

    def appends(self, near: DataFrame | None = None) -> DataFrame | None:
        """Append requests in the order they took effect: ``request_id``, ``ws_page_id``, ``received_at``, ``appended``."""
        return self.log.read("appends", near)

    def append(self, appends: DataFrame, blocks: DataFrame) -> None:
        """Add blocks (with their ``request_id``) to pages, together with the log of their requests."""
        self.log.write(blocks=blocks.select(*BLOCK_COLUMNS, "request_id"), appends=appends)

    def write_receipts(self, receipts: DataFrame) -> DataFrame:
        """Append one run's receipts to ``receipts/`` and return that run's rows as written."""
        batch = uuid.uuid4().hex
        receipts.withColumn("batch_id", F.lit(batch)).write.mode("append").parquet(self.root + "/receipts")
        return self.spark.read.parquet(self.root + "/receipts").filter(F.col("batch_id") == batch).drop("batch_id")

    def write_rejected(self, rejected: DataFrame) -> None:
        """Append ``request_id`` and ``error`` of rejected requests to ``quarantine/``, each request once."""
        append_new(rejected, self.root + "/quarantine", "request_id")

    def write(self, pages: DataFrame, blocks: DataFrame) -> None:
        """Add the pages that the store lacks, with their blocks."""
        pages = pages.select(*PAGE_COLUMNS).cache()
        existing = self.pages(near=pages)
        new = pages if existing is None else pages.join(existing.select("ws_page_id"), "ws_page_id", "left_anti")
        blocks = blocks.join(new.select("ws_page_id"), "ws_page_id", "left_semi")
        self.log.write(blocks=blocks.select(*BLOCK_COLUMNS, F.lit(None).cast("string").alias("request_id")), pages=new)
        pages.unpersist()
        if len(self.log.batches()) > MANY_BATCHES:
            self.compact()

    def compact(self, buckets: int | None = None) -> None:
        """Merge the files of many small writes; a large store reads less per write with more ``buckets``."""
        self.log.compact({name: self.log.read(name) for name in ("pages", "blocks", "appends")}, buckets)
