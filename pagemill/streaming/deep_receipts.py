"""Deep-scrape receipts kept up to date while requests and crawler output files stream in.

An output file may arrive before its request or long after it, and a rerun
of the crawler may bring a later file.  Both sources are read as file
streams and unioned into one stream of tagged rows.  Each micro-batch:

1. appends its request and output rows to a log by request id, under the
   batch's name (a replayed batch is there already, so nothing is repeated);
2. recomputes the receipt of every request id the batch touched, from the
   logged rows of just those ids, reading only the buckets they fall into,
   with the same rules as the batch job ``deep_scrape_to_pages``;
3. writes those receipts and the pages' rendered blocks in one commit.

The read view keeps, per request id, the receipt of the newest batch, so a
later output file updates the request's page instead of adding a second
one.  No state is held in the stream itself; the logs are the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..plans import deep
from ..operators import results
from ..sources.commit_log import MANY_BATCHES, CommitLog

REQUEST_FIELDS = ["request_id", "tool", "url", "query", "parent_page_id", "title", "received_at"]
OUTPUT_FIELDS = ["path", "request_id", "modified_at", "content"]
TAGGED = ("kind string, request_id string, tool string, url string, query string, parent_page_id string, "
          "title string, received_at timestamp, path string, modified_at timestamp, content string")
RECEIPT_COLUMNS = ["request_id", "title", "summary", "item_count", "page_type", "healed_selectors", "source", "error"]


def _tagged(df: DataFrame, kind: str, fields) -> DataFrame:
    cols = []
    for spec in TAGGED.split(", "):
        name, typ = spec.split(" ")
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in fields:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def _logs(spark: SparkSession, root: str) -> tuple[CommitLog, CommitLog]:
    """What arrived (requests and output files), and what was made of it (receipts and blocks)."""
    return CommitLog(spark, root + "/arrived", "request_id"), CommitLog(spark, root + "/written", "request_id")


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    arrived, written = _logs(batch.sparkSession, root)
    batch = batch.cache()
    arrived.write(str(batch_id), requests=batch.filter("kind = 'request'").select(*REQUEST_FIELDS).dropDuplicates(["request_id"]),
                  outputs=batch.filter("kind = 'output'").select(*OUTPUT_FIELDS))
    touched = batch.select("request_id").distinct()
    reqs, outs = (arrived.read(name, near=touched).join(touched, "request_id", "left_semi") for name in ("requests", "outputs"))
    res = deep.deep_page_results(reqs, outs).withColumn("batch", F.lit(batch_id)).cache()
    blocks = res.filter(F.col("error").isNull()).select(
        "ws_page_id", "request_id", "batch", F.posexplode(results.all_blocks(F.col("r"), F.col("url"), F.col("query"))).alias("pos", "b")) \
        .select("ws_page_id", "request_id", "batch", "pos", "b.type", "b.text", "b.icon", "b.language")
    written.write(str(batch_id), blocks=blocks, receipts=res.select("ws_page_id", *RECEIPT_COLUMNS, "batch"))
    res.unpersist()
    batch.unpersist()
    if len(written.batches()) % MANY_BATCHES == 0:
        compact(batch.sparkSession, root)


def compact(spark: SparkSession, root: str) -> None:
    """Merge the logs' many small files; of receipts and blocks only the newest per request stay."""
    arrived, written = _logs(spark, root)
    arrived.compact({name: arrived.read(name) for name in ("requests", "outputs")})
    receipts = written.read("receipts")
    written.compact({"blocks": current_blocks(spark, root),
                     "receipts": receipts.join(_newest(receipts), ["request_id", "batch"], "left_semi")})


def _newest(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("request_id").agg(F.max("batch").alias("batch"))


def start(spark: SparkSession, base: str, root: str, once: bool = True, files_per_batch: int | None = None):
    """Start the stream over request and output files arriving in ``base``; state goes under ``root``."""
    reqs = tables.read_stream(spark, base, tables.REQUESTS, files_per_batch) \
        .filter(F.col("tool") == "scrape_to_page")
    outs = tables.read_stream(spark, base, tables.OUTPUTS, files_per_batch)
    stream = _tagged(reqs, "request", REQUEST_FIELDS).unionByName(_tagged(outs, "output", OUTPUT_FIELDS))
    writer = stream.writeStream.option("checkpointLocation", root + "/checkpoint") \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Per request id, the receipt written by the newest batch that touched it."""
    log = _logs(spark, root)[1].read("receipts")
    if log is None:
        return spark.createDataFrame([], "request_id string, title string, summary string, item_count bigint, "
                                         "page_type string, healed_selectors bigint, source string, error string")
    latest = log.groupBy("request_id").agg(F.max_by(F.struct(*RECEIPT_COLUMNS[1:]), "batch").alias("v"))
    return latest.select("request_id", *["v." + c for c in RECEIPT_COLUMNS[1:]])


def current_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of every page as of the newest receipt of its request; none if that is an error."""
    written = _logs(spark, root)[1]
    blocks = written.read("blocks")
    if blocks is None:
        return spark.createDataFrame([], "ws_page_id string, pos int, type string, text string")
    return blocks.join(_newest(written.read("receipts")), ["request_id", "batch"], "left_semi")


def run_stream_deep_receipts(spark, base):
    from ..session import scratch_dir
    root = scratch_dir(spark, "stream_deep_receipts")
    q = start(spark, base, root)
    q.awaitTermination()
    return current_receipts(spark, root)
