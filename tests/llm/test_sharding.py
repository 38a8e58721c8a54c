"""Shards are balanced and gapless; adding one moves few slots."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from pagemill.llm import sharding
from pagemill.session import scratch_dir


def test_shards(spark, documents):
    docs = [(i, "é" * (i * 37 % 500)) for i in range(1500)]
    rows = sharding.shard(documents(docs), scratch_dir(spark, "test_maps"), 6).collect()
    texts = dict(docs)
    assert len(rows) == len(docs)
    assert all(r.size == 8 + len(texts[r.doc_id].encode()) and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)
    loads = []
    for s in range(6):
        own = [r for r in rows if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        loads.append(sum(r.size for r in own))
    assert max(loads) - min(loads) <= 1008


def test_growing_edits_the_map(spark, documents):
    sizes = sharding.slot_sizes(sharding.records(documents([(i, "x" * (i % 90)) for i in range(3000)]), 256)).cache()
    path = scratch_dir(spark, "test_maps")
    old = sharding.store_map(sharding.balanced_map(sizes, 4), path, 1)
    new = sharding.store_map(sharding.balanced_map(sizes, 5, old), path, 2)
    moved = old.join(new.withColumnRenamed("shard", "to"), "virtual_slot").filter("shard != to")
    assert moved.count() <= 0.3 * 256 and moved.filter("to = 4").count() > 0.6 * moved.count()
    assert new.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).agg(F.max("b") / F.min("b")).first()[0] < 1.05
    assert sharding.load_map(spark, path, 1).count() == sizes.count()
    sizes.unpersist()


def test_odd_rows(spark, odd_documents, documents):
    rows = sharding.shard(odd_documents, scratch_dir(spark, "test_maps"), 3).collect()
    assert len(rows) == 8 and {r.size for r in rows if r.doc_id in (1, 2)} == {8}
    assert sharding.shard(documents([]), scratch_dir(spark, "test_maps")).count() == 0
