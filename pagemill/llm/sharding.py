"""Balanced shards through a fixed set of virtual slots.

Records are hashed by id into ``SLOTS`` slots, and the bytes of every slot are
added up.  A map from slots to shards, stored as numbered versions, decides
where a slot lives.  Rebalancing edits the map: shards over their fair share
of bytes give up slots, and the largest of those go to the emptiest shards
first.  Records never need a new hash, and most slots stay where they are.
Everything here is a DataFrame expression; the map has ``SLOTS`` rows however
large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from .common import DOCUMENTS, read, staged

SLOTS = 4096
SHARDS = 24
#: Bytes that a record takes besides its text.
OVERHEAD = 8


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", (F.octet_length("text") + F.lit(OVERHEAD).cast("long")).alias("size"), F.crc32("text").alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """``virtual_slot``, ``bytes`` and ``rows`` of the slots in use."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def balanced_map(sizes: DataFrame, shards: int = SHARDS, current: DataFrame | None = None) -> DataFrame:
    """``virtual_slot`` and ``shard`` for every slot in ``sizes``.

    ``current`` is the map in force, if any.  Each shard keeps slots up to its
    fair share of all bytes; the others, and slots of shards that no longer
    exist, are handed out in descending size, each to the shard with the fewest
    bytes (the lowest number on ties).
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if current is None:
        held = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left") \
            .withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    # One row with at most as many entries as there are slots.
    keeps = lambda s: s["shard"].isNotNull() & (s["filled"] <= F.col("fair"))
    whole = held.withColumn("filled", filled).agg(
        F.collect_list(F.struct("bytes", "virtual_slot", "shard", "filled")).alias("all"), (F.sum("bytes") / shards).alias("fair")
    ).select(F.filter("all", keeps).alias("kept"), F.sort_array(F.filter("all", lambda s: ~keeps(s)), asc=False).alias("free"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.aggregate(
        F.filter("kept", lambda s: s["shard"] == i), F.lit(0).cast("long"), lambda total, s: total + s["bytes"]))
    none = F.array().cast("array<int>")

    def give(state, slot):
        emptiest = F.array((F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int"))
        return F.transform(emptiest, lambda to: F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == to, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(state["given"], F.array(to)).alias("given")))[0]

    given = F.aggregate("free", F.struct(loads.alias("loads"), none.alias("given")), give, lambda state: state["given"])
    moved = F.zip_with("free", given, lambda slot, to: F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))
    stay = F.transform("kept", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard")))
    return whole.select(F.inline(F.concat(stay, moved)))


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Writes ``slot_map`` as ``version`` of the maps under ``path`` and reads it back; versions are never rewritten."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return load_map(slot_map.sparkSession, path, version)


def load_map(spark, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def place(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``rows`` with their ``shard`` and ``slot``, the place within the shard, gapless from 0.

    Places follow the virtual slot and then the id, so rows are numbered within
    their virtual slot only and no task has to hold a shard.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1))
    starts = staged(slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("before")),
                    "sharding_starts")
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("number", number).join(starts, "virtual_slot") \
        .withColumn("slot", F.col("before") + F.col("number") - 1).drop("before", "number")


def shard(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Every row's ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``; the map is stored under ``path``.

    Shards hold nearly equal bytes.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  A null text has no bytes.  Rows with one id
    (or none) share a virtual slot.  An empty table gives an empty result.
    """
    rows = staged(records(docs), "sharding")
    sizes = staged(slot_sizes(rows), "sharding_sizes")
    return place(rows, sizes, store_map(balanced_map(sizes, shards), path, 1))


def run_sharding(spark, folder):
    return shard(read(spark, folder, DOCUMENTS), scratch_dir(spark, "slot_maps")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
