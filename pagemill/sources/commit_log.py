"""Tables that are written together and become visible together.

Every write tags its rows with a batch id and ends with one row in
``commits/``; readers see only committed batches, so a write that stops
halfway leaves nothing behind.  Rows lie in folders by the hash of one column
(``place``), and a reader that names the places it needs opens only their
folders: what a small batch costs does not grow with the tables.

Many small writes leave many small files.  ``compact`` copies the visible rows
to a new folder and then names that folder in ``compactions/``.  Readers move
over at that moment; a compaction that stops halfway is never named.  The old
folder stays for readers that are still in it.  One writer works at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new store; compaction can raise their number.
BUCKETS = 16
#: Batches after which a store is worth compacting.
MANY_BATCHES = 200


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    if exists(rows.sparkSession, path):
        rows = rows.join(rows.sparkSession.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


class CommitLog:
    def __init__(self, spark: SparkSession, root: str, place: str):
        self.spark, self.root, self.place = spark, root.rstrip("/"), place

    def _home(self) -> tuple[str, int, int]:
        """Folder in use, its number of buckets, and how many compactions led to it."""
        path = self.root + "/compactions"
        if not exists(self.spark, path):
            return self.root, BUCKETS, 0
        last = self.spark.read.parquet(path).orderBy(F.col("number").desc()).first()
        return f"{self.root}/{last.folder}", last.buckets, last.number

    def _write(self, home: str, buckets: int, tables: dict[str, DataFrame], mode: str, batches: list[str]) -> None:
        """Write tables tagged with the last of ``batches`` and commit them all."""
        for name, rows in tables.items():
            # One place may hold a large share of the rows: rebalancing splits its bucket over several tasks.
            rows.withColumn("batch_id", F.lit(batches[-1])).withColumn("bucket", self._bucket(buckets)).hint("rebalance", "bucket") \
                .write.mode(mode).partitionBy("bucket").parquet(f"{home}/{name}")
        self.spark.createDataFrame([(b,) for b in batches], "batch_id string").coalesce(1).write.mode("append").parquet(home + "/commits")

    def batches(self) -> list[str]:
        """Names of the committed batches."""
        path = self._home()[0] + "/commits"
        return [r.batch_id for r in self.spark.read.parquet(path).collect()] if exists(self.spark, path) else []

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.place), F.lit(buckets)).cast("int")

    def write(self, batch: str | None = None, **tables: DataFrame) -> str:
        """Append to several tables at once; each needs the column ``place``.

        A ``batch`` that has a name is written once: repeating it after its
        commit does nothing.  Returns the name of the batch.
        """
        home, buckets, _ = self._home()
        name = batch or uuid.uuid4().hex
        if batch is None or batch not in self.batches():
            self._write(home, buckets, tables, "append", [name])
        return name

    def is_empty(self, name: str, batch: str) -> bool:
        """Whether a batch brought no rows for a table."""
        return self.spark.read.parquet(f"{self._home()[0]}/{name}").filter(F.col("batch_id") == batch).limit(1).count() == 0

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame | None:
        """Committed rows of a table, or None before the first write.

        With ``near`` only rows that may share a ``place`` with its rows are
        read: those in the same buckets.
        """
        home, buckets, _ = self._home()
        if not exists(self.spark, f"{home}/{name}") or not exists(self.spark, home + "/commits"):
            return None
        rows = self.spark.read.parquet(f"{home}/{name}")
        if near is not None:
            touched = [r[0] for r in near.select(self._bucket(buckets)).distinct().collect()]
            rows = rows.filter(F.col("bucket").isin(touched))
        return rows.join(self.spark.read.parquet(home + "/commits"), "batch_id", "left_semi").drop("batch_id", "bucket")

    def compact(self, tables: dict[str, DataFrame | None], buckets: int | None = None) -> None:
        """Move to few files, in more or fewer ``buckets`` if asked; ``tables`` are the contents from then on."""
        _, now, number = self._home()
        folder = "compacted-" + uuid.uuid4().hex
        named = [b for b in self.batches() if len(b) < 32]
        self._write(f"{self.root}/{folder}", buckets or now, {n: rows for n, rows in tables.items() if rows is not None}, "error",
                    [*named, uuid.uuid4().hex])
        self.spark.createDataFrame([(number + 1, folder, buckets or now)], "number int, folder string, buckets int") \
            .coalesce(1).write.mode("append").parquet(self.root + "/compactions")
