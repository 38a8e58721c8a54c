"""Hourly crawl health per host, kept current while snapshots stream in.

Tumbling one-hour event-time windows on ``fetched_at`` per host.  No row may
be dropped for lateness, so there is no watermark; instead of keeping every
(host, hour) count in the stream's state store for ever, each micro-batch
counts its own rows per (host, hour) -- a partial aggregation -- and writes
those partial counts into a folder named by its batch id.  A replayed batch
overwrites its own folder, so a restart after a stop neither loses nor
repeats counts; the checkpoint records which files each batch read.  The
table view sums the partial counts per (host, hour), so a late row simply
adds to its hour.  Old batch folders can be compacted into one by summing
them, without stopping the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..sources.commit_log import exists

KEY = ["host", "window_start"]


def health_counts(rows: DataFrame) -> DataFrame:
    """Fetch and success counts per host and UTC hour of ``fetched_at``."""
    return rows.groupBy("host", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(C.ok_status("http_status"), 1)).alias("n_ok"))


def write_batch(batch: DataFrame, batch_id: int, sink_path: str) -> None:
    health_counts(batch).write.mode("overwrite").parquet("%s/batch_id=%d" % (sink_path, batch_id))


def start(spark: SparkSession, base: str, sink_path: str, checkpoint: str, once: bool = True,
          files_per_batch: int | None = None):
    """Start the streaming job over the snapshot files arriving in ``base``."""
    stream = tables.read_stream(spark, base, tables.SNAPSHOTS, files_per_batch) \
        .select("host", "fetched_at", "http_status")
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, sink_path))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The table view: partial counts summed per (host, window_start)."""
    if not exists(spark, sink_path):
        return spark.createDataFrame([], "host string, window_start timestamp, n_fetches bigint, n_ok bigint")
    log = spark.read.parquet(sink_path)
    return log.groupBy(*KEY).agg(F.sum("n_fetches").alias("n_fetches"), F.sum("n_ok").alias("n_ok"))


def run_stream_crawl_health(spark, base):
    from ..session import scratch_dir
    root = scratch_dir(spark, "stream_crawl_health")
    q = start(spark, base, root + "/sink", root + "/checkpoint")
    q.awaitTermination()
    return current_counts(spark, root + "/sink")
