"""Near-duplicate current pages by word-shingle Jaccard similarity.

1. Pages with identical shingle sets are collapsed to one representative
   first, so mirrors and soft-error pages (possibly a large share of a
   crawl) never enter candidate generation as separate rows.
2. Shingle hashes and MinHash signatures (``bands * rows`` multiply-add
   hash functions) come from one vectorized NumPy step per page.
3. Representatives sharing any band's hash are candidate pairs (an
   equi-join on (band, bucket)); each candidate's exact Jaccard similarity
   is computed from the shingle sets and kept above ``threshold``.
4. Representative pairs expand back to member pages, and members of one
   identical group pair with each other at similarity 1.

With 8 bands of 5 rows a pair with J >= 0.9 becomes a candidate with
probability 1 - (1 - 0.9^5)^8 > 0.999, and every reported similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import tables
from ..functions import udfs
from . import crawl

SHINGLE = 5
BANDS = 8
ROWS = 5
THRESHOLD = 0.8


def near_duplicate_pages(snaps: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                         rows: int = ROWS) -> DataFrame:
    texts = crawl.full_text(snaps)
    sig = texts.select("url_key", udfs.shingle_minhash(F.lower(F.col("text")), SHINGLE, bands * rows).alias("s")) \
        .filter(F.col("s").isNotNull()).select("url_key", F.col("s.sh").alias("sh"), F.col("s.mh").alias("mh"))
    # Signatures are written once to the checkpoint folder: every later step
    # reads them from there instead of parsing and hashing the pages again.
    from ..session import scratch_dir
    spark = snaps.sparkSession
    spark.sparkContext.setCheckpointDir(scratch_dir(spark, "near_duplicate_pages"))
    sig = sig.withColumn("set_id", F.xxhash64("sh")).checkpoint()
    groups = sig.groupBy("set_id").agg(F.min("url_key").alias("rep"), F.first("sh").alias("sh"),
                                       F.first("mh").alias("mh"))
    members = sig.select("set_id", "url_key")
    band_rows = groups.select("set_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                                                 lambda b: F.xxhash64(F.slice("mh", b * rows + 1, rows))))
                              .alias("band", "bucket"))
    a = band_rows.select("band", "bucket", F.col("set_id").alias("a"))
    b = band_rows.select("band", "bucket", F.col("set_id").alias("b"))
    cand = a.join(b, ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    sets = groups.select("set_id", "sh")
    scored = cand.join(sets.withColumnRenamed("set_id", "a").withColumnRenamed("sh", "sa"), "a") \
        .join(sets.withColumnRenamed("set_id", "b").withColumnRenamed("sh", "sb"), "b") \
        .select("a", "b", (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity")) \
        .filter(F.col("similarity") >= threshold)
    ma = members.withColumnRenamed("set_id", "a").withColumnRenamed("url_key", "ka")
    mb = members.withColumnRenamed("set_id", "b").withColumnRenamed("url_key", "kb")
    across = scored.join(ma, "a").join(mb, "b").select("ka", "kb", "similarity")
    within = members.alias("x").join(members.alias("y"), "set_id") \
        .filter(F.col("x.url_key") < F.col("y.url_key")) \
        .select(F.col("x.url_key").alias("ka"), F.col("y.url_key").alias("kb"), F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(within)
    return pairs.select(F.least("ka", "kb").alias("url_key_a"), F.greatest("ka", "kb").alias("url_key_b"), "similarity")


def run_near_duplicate_pages(spark, base):
    return near_duplicate_pages(tables.read(spark, base, tables.SNAPSHOTS).select(*crawl.SNAPSHOT_COLUMNS))
