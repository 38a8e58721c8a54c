"""The create-page job over a stream of requests.

Requests are read from a folder of Parquet files as a file stream.  Every
micro-batch validates its requests, quarantines the rejected ones and hands
the accepted ones to a ``WorkspaceStore``.  The store skips page ids it
already holds, and page ids derive from request ids, so a redelivered
request -- however late -- writes nothing a second time.  The store is the
only de-duplication state: no per-request state is kept in the stream, so
state does not grow with the number of requests and no late row is dropped.
The checkpoint records which files each batch read, so a restart neither
loses nor repeats a batch; a batch replayed after a crash finds its pages
committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..operators import workspace as W
from ..sources.commit_log import append_new
from ..sources.workspace_store import PAGE_URL_PREFIX, WorkspaceStore, page_id

TITLE_LIMIT = 2000
REQUEST_COLUMNS = ["request_id", "tool", "parent_page_id", "title", "content", "received_at"]


def pages_and_blocks(accepted: DataFrame):
    """(page rows, paragraph block rows) of accepted create-page requests."""
    ids = accepted.select("*", page_id(F.col("request_id")).alias("ws_page_id"))
    pages = ids.select("ws_page_id", "request_id", F.concat(F.lit(PAGE_URL_PREFIX), F.col("ws_page_id")).alias("page_url"),
                       F.lit("page_id").alias("parent_type"), F.col("parent_page_id").alias("parent_id"),
                       F.lit("title").alias("title_property"), C.cut("title", TITLE_LIMIT).alias("title"))
    blocks = ids.filter(F.col("content").isNotNull()).select(
        "ws_page_id", F.posexplode(W._line_blocks(F.col("content"))).alias("pos", "text")).select(
        "ws_page_id", "pos", F.lit("paragraph").alias("type"), "text", F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("string").alias("language"))
    return pages, blocks


def write_batch(batch: DataFrame, store: WorkspaceStore, quarantine_path: str) -> None:
    """Validate one batch of requests and write its pages, blocks and rejections."""
    reqs = W.text_page_requests(batch).cache()
    append_new(reqs.filter(F.col("error").isNotNull()).select("request_id", "error", "received_at"), quarantine_path, "request_id")
    pages, blocks = pages_and_blocks(reqs.filter(F.col("error").isNull()))
    store.write(pages, blocks)
    reqs.unpersist()


def create_page_receipts(requests: DataFrame, store: WorkspaceStore, quarantine_path: str) -> DataFrame:
    """Write a page per accepted create-page request; one receipt per request, with the page as it is stored.

    A rerun finds its pages in the store and returns the same receipts.
    """
    asked = requests.filter(F.col("tool") == "create_page")
    write_batch(asked, store, quarantine_path)
    reqs = W.text_page_requests(asked).select("request_id", "error")
    pages, blocks = store.pages(), store.blocks()
    n = blocks.groupBy("ws_page_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    written = pages.join(n, "ws_page_id", "left").select("request_id", "ws_page_id", "page_url", F.coalesce("n", F.lit(0)).alias("n_blocks"))
    return reqs.join(written, "request_id", "left").select("request_id", "ws_page_id", "page_url", "n_blocks", "error")


def start(spark: SparkSession, base: str, root: str, once: bool = True, files_per_batch: int | None = None):
    """Start the stream over the request files arriving in ``base``; state and output go under ``root``."""
    stream = tables.read_stream(spark, base, tables.REQUESTS, files_per_batch) \
        .select(*REQUEST_COLUMNS).filter(F.col("tool") == "create_page")
    store = WorkspaceStore(spark, root + "/workspace")
    quarantine = root + "/quarantine"
    writer = stream.writeStream.option("checkpointLocation", root + "/checkpoint") \
        .foreachBatch(lambda batch, _id: write_batch(batch, store, quarantine))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def written_blocks(spark: SparkSession, root: str) -> DataFrame:
    """request_id, pos, text of every block written so far."""
    store = WorkspaceStore(spark, root + "/workspace")
    pages, blocks = store.pages(), store.blocks()
    if pages is None or blocks is None:
        return spark.createDataFrame([], "request_id string, pos int, text string")
    return blocks.drop("request_id").join(pages.select("ws_page_id", "request_id"), "ws_page_id").select(
        "request_id", F.col("pos").cast("int").alias("pos"), "text")


def run_stream_text_to_pages(spark, base):
    from ..session import scratch_dir
    root = scratch_dir(spark, "stream_text_to_pages")
    q = start(spark, base, root)
    q.awaitTermination()
    return written_blocks(spark, root)


def run_create_page_receipts(spark, base):
    from ..session import scratch_dir
    root = scratch_dir(spark, "create_page_receipts")
    return create_page_receipts(tables.read(spark, base, tables.REQUESTS), WorkspaceStore(spark, root + "/workspace"),
                                root + "/quarantine")
