"""Keep the current-pages table up to date with the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .. import tables
from ..session import scratch_dir
from ..sources.current_pages import CurrentPages


def current_pages_upsert(snaps: DataFrame, store: CurrentPages) -> DataFrame:
    """Merge every snapshot that the table has not seen yet, however late, and return the table."""
    store.merge(snaps)
    return store.table()


def run_current_pages_upsert(spark, base):
    store = CurrentPages(spark, scratch_dir(spark, "current_pages"))
    return current_pages_upsert(tables.read(spark, base, tables.SNAPSHOTS), store)
