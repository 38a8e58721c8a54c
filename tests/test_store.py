"""The workspace page store: reruns add nothing twice, and blocks of an
interrupted write stay invisible."""

from __future__ import annotations

import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pagemill.operators import workspace
from pagemill.sources.workspace_store import BLOCK_COLUMNS, WorkspaceStore


@pytest.fixture()
def root():
    d = tempfile.mkdtemp(prefix="pagemill-store-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def test_blocks_without_a_committed_page_are_not_read(spark, root):
    store = WorkspaceStore(spark, root)
    # Blocks of a write that stopped before its page rows were committed.
    orphan = spark.createDataFrame([("p1", 0, "paragraph", "lost", None, None, "crashed")],
                                   ", ".join(f"{c} string" if c != "pos" else "pos int" for c in BLOCK_COLUMNS)
                                   + ", batch_id string")
    orphan.withColumn("bucket", F.lit(0)).write.mode("append").partitionBy("bucket").parquet(root + "/blocks")
    pages = spark.createDataFrame([("p1", "r1", "u", "page_id", "root", "title", "T")],
                                  "ws_page_id string, request_id string, page_url string, parent_type string, "
                                  "parent_id string, title_property string, title string")
    blocks = spark.createDataFrame([("p1", 0, "paragraph", "kept", None, None)],
                                   "ws_page_id string, pos int, type string, text string, icon string, language string")
    store.write(pages, blocks)
    assert [r["text"] for r in store.blocks().collect()] == ["kept"]


def test_appended_blocks_belong_to_the_page(spark, root):
    store = WorkspaceStore(spark, root)
    store.write(spark.createDataFrame([("p1", "r1", "u", "page_id", "root", "title", "T")],
                                      "ws_page_id string, request_id string, page_url string, parent_type string, "
                                      "parent_id string, title_property string, title string"),
                spark.createDataFrame([("p1", 0, "paragraph", "first", None, None)],
                                      "ws_page_id string, pos int, type string, text string, icon string, language string"))
    asked = spark.createDataFrame([("a", "append_blocks", "p1", "x\ny", 2), ("b", "append_blocks", "p1", "early", 1),
                                   ("c", "append_blocks", "none", "z", 1)],
                                  "request_id string, tool string, page_id string, content string, at int") \
        .withColumn("received_at", F.timestamp_seconds("at"))
    for _ in range(2):
        workspace.append_to_store(asked, store)
        assert [r.text for r in store.blocks().orderBy("pos").collect()] == ["first", "early", "x", "y"]


PAGE = "ws_page_id string, request_id string, page_url string, parent_type string, parent_id string, title_property string, title string"
BLOCK = "ws_page_id string, pos int, type string, text string, icon string, language string"


def filled(spark, root, ids):
    store = WorkspaceStore(spark, root)
    for part in (ids[::2], ids[1::2]):
        store.write(spark.createDataFrame([(i, "r" + i, "u", "page_id", "root", "title", "T") for i in part], PAGE),
                    spark.createDataFrame([(i, n, "paragraph", f"{i}-{n}", None, None) for i in part for n in range(3)], BLOCK))
    return store


def test_compaction_changes_no_result(spark, root):
    store = filled(spark, root, [str(i) for i in range(40)])
    asked = spark.createDataFrame([("a", "append_blocks", "7", "new", 1)], "request_id string, tool string, page_id string, content string, at int") \
        .withColumn("received_at", F.timestamp_seconds("at"))
    workspace.append_to_store(asked, store)
    rows = lambda: [sorted(map(str, df.collect())) for df in (store.pages(), store.blocks(), store.appends())]
    before, files = rows(), len(store.blocks().inputFiles())
    store.compact(buckets=4)
    assert rows() == before and len(store.blocks().inputFiles()) < files / 2
    # Later writes go on from there, and still know what is stored.
    workspace.append_to_store(asked, store)
    filled(spark, root, [str(i) for i in range(41)])
    assert store.pages().count() == 41 and store.blocks().count() == 41 * 3 + 1
    store.compact()
    assert store.pages().count() == 41 and store.blocks().count() == 41 * 3 + 1


def test_small_batches_open_only_their_buckets(spark, root):
    store = filled(spark, root, [str(i) for i in range(200)])
    near = spark.createDataFrame([("5",)], "ws_page_id string")
    some = store.pages(near=near)
    assert some.filter("ws_page_id = '5'").count() == 1 and some.count() < 20
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", some._jdf.queryExecution().toString())


def test_reads_of_a_busy_page_see_earlier_appends_only(spark, root):
    store = filled(spark, root, ["busy", "calm"])
    calls = [(f"{i:03}", "append_blocks" if i % 3 else "get_page", "busy", f"line {i}\nmore", i * 20_000) for i in range(120)]
    calls += [("x", "get_page", "calm", None, 5), ("y", "get_page", "none", None, 5), ("z", "append_blocks", "none", "lost", 5)]
    asked = spark.createDataFrame(calls * 2, "request_id string, tool string, page_id string, content string, at long") \
        .withColumn("received_at", F.timestamp_seconds("at"))
    for _ in range(2):
        workspace.append_to_store(asked, store)
    found = {r.request_id: r for r in workspace.page_reads_after_appends(asked, store).collect()}
    assert len(found) == 42 and found["y"].error and found["y"].n_blocks is None
    assert (found["x"].n_blocks, found["x"].n_appended, found["x"].content_preview) == (3, 0, "calm-0\ncalm-1\ncalm-2")
    texts = ["busy-0", "busy-1", "busy-2"]
    for name, tool, _, content, _ in calls[:120]:
        if tool == "get_page":
            assert (found[name].n_blocks, found[name].n_appended) == (len(texts), len(texts) - 3)
            assert found[name].content_preview == "\n".join(texts[:50])
        else:
            texts += content.split("\n")
    assert [r.request_id for r in spark.read.parquet(root + "/quarantine").collect()] == ["z"]


def _asked(spark, ids):
    return spark.createDataFrame([(i, "scrape_to_page", "http://a.test", None, "p", None) for i in ids],
                                 "request_id string, tool string, url string, query string, parent_page_id string, title string")


def _files(spark, rows):
    return spark.createDataFrame([(f"{i:02}", *r) for i, r in enumerate(rows)], "path string, request_id string, content string") \
        .withColumn("modified_at", F.lit("2026-04-01").cast("timestamp"))
