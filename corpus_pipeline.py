"""From raw documents to packed training windows, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next stage reads it.  All but the last return the columns of their
input.  ``folder`` holds the tables that the stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm import decontamination, near_duplicates, packing, quality, secrets
from pagemill.llm.common import BENCHMARK, DOCUMENTS, LABELS, read, row_key, staged


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under keys of their own: ids can be missing, or shared by different texts."""
    return docs.select(row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not in the one column of ``dropped``.

    Both sides are dealt by key: a third of all rows may be dropped, too many
    to send to every task.
    """
    gone = dropped.toDF("_dropped_key").distinct().hint("merge")
    return docs.join(gone, row_key() == F.col("_dropped_key"), "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier does not predict to be good."""
    scores = quality.quality_scores(docs, read(spark, folder, LABELS))
    return _without(docs, staged(scores.filter("predicted = 0").select("row_key"), "pipeline_quality"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, once if its row is repeated.

    A document without an id stays only where no other of its group has one.
    """
    found = near_duplicates.near_duplicates(_keyed(docs)).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(row_key().alias("key"), F.col("doc_id").cast("long")).distinct()
    groups = staged(found.groupBy("key", "component_id").count().join(ids, "key"), "pipeline_groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).getField("key").alias("first"))
    groups = staged(groups.join(first, "component_id").select("key", "count", (F.col("key") == F.col("first")).alias("stays")),
                    "pipeline_copies")
    repeated = groups.filter("stays AND count > 1").select("key")
    once = _without(docs, groups.filter("NOT stays OR count > 1").select("key"))
    again = docs.join(repeated.toDF("_repeated_key"), row_key() == F.col("_repeated_key"), "left_semi")
    return once.union(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    found = decontamination.benchmark_passages(_keyed(docs), read(spark, folder, BENCHMARK))
    return _without(docs, staged(found.select("doc_id"), "pipeline_leaks"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a fixed mask; no document goes."""
    return secrets.mask_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training windows."""
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read(spark, folder, DOCUMENTS)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "pipeline_" + name)
    return docs
