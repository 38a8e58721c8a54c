"""Streaming jobs and the upsert table end equal to their batch jobs,
whatever the arrival order, and survive a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagemill import tables
from pagemill.operators import crawl, workspace
from pagemill.sources.current_pages import CurrentPages
from pagemill.streaming import crawl_health, deep_receipts, text_pages

from .conftest import assert_same


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="pagemill-test-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def _split(src_dir, name, out_dir, parts, order_by, prefix=None):
    """Write table ``name`` as ``parts`` files in ``order_by`` order; return their paths."""
    t = pq.read_table(os.path.join(src_dir, name + ".parquet"))
    t = t.take(pc.sort_indices(t, [(order_by, "ascending")]))
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"{prefix or name}_{i}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _hold(paths, hold_dir):
    os.makedirs(hold_dir, exist_ok=True)
    for p in paths:
        shutil.move(p, os.path.join(hold_dir, os.path.basename(p)))


def _release(hold_dir, into):
    for f in sorted(os.listdir(hold_dir)):
        shutil.move(os.path.join(hold_dir, f), os.path.join(into, f))


def test_text_pages_stream_equals_batch_job_across_a_restart(spark, sf_small, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    paths = _split(sf_small, tables.REQUESTS, src, 4, "received_at")
    # A redelivery arriving much later: the first file's rows again.
    shutil.copy(paths[0], os.path.join(src, "scrape_requests_9.parquet"))
    _hold(paths[2:] + [os.path.join(src, "scrape_requests_9.parquet")], os.path.join(scratch, "later"))
    root = os.path.join(scratch, "state")
    text_pages.start(spark, src, root).awaitTermination()
    _release(os.path.join(scratch, "later"), src)
    text_pages.start(spark, src, root).awaitTermination()
    want = workspace.text_to_pages(tables.read(spark, sf_small, tables.REQUESTS))
    assert_same(text_pages.written_blocks(spark, root), want.toPandas(), "stream_text_to_pages")


def test_a_backlog_of_small_files_is_one_batch(spark, sf_tiny, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _split(sf_tiny, tables.REQUESTS, src, 5, "received_at")
    _split(sf_tiny, tables.OUTPUTS, src, 5, "modified_at")
    for job in (text_pages, deep_receipts):
        root = os.path.join(scratch, job.__name__)
        job.start(spark, src, root).awaitTermination()
        assert [f for f in os.listdir(root + "/checkpoint/commits") if f.isdigit()] == ["0"]


def test_crawl_health_stream_counts_late_rows(spark, sf_small, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    paths = _split(sf_small, tables.SNAPSHOTS, src, 3, "snap_id")
    _hold(paths[2:], os.path.join(scratch, "later"))
    root = os.path.join(scratch, "state")
    crawl_health.start(spark, src, root + "/sink", root + "/checkpoint").awaitTermination()
    _release(os.path.join(scratch, "later"), src)
    crawl_health.start(spark, src, root + "/sink", root + "/checkpoint").awaitTermination()
    s = tables.read(spark, sf_small, tables.SNAPSHOTS)
    want = s.groupBy("host", F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("http_status").between(200, 299), 1)).alias("n_ok"))
    assert_same(crawl_health.current_counts(spark, root + "/sink"), want.toPandas(), "stream_crawl_health")


def test_current_pages_upsert_is_order_free_and_replay_safe(spark, odd_dir, scratch):
    s = tables.read(spark, odd_dir, tables.SNAPSHOTS)
    store = CurrentPages(spark, os.path.join(scratch, "current"))
    parts = s.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i in (2, 0, 1):
        assert store.merge(s if i == 1 else parts[i])  # the last offer repeats all earlier snapshots
    assert not store.merge(parts[0])
    before = store.table().toPandas()
    store.compact()
    assert_same(store.table(), before, "compacted")
    assert not store.merge(parts[0])
    keyed = crawl.keyed(s)
    counts = keyed.groupBy("url_key").agg(F.count(F.lit(1)).alias("n_fetches"))
    want = crawl.current(s).join(counts, "url_key").select(
        "url_key", "snap_id", "fetched_at", "http_status", "html", "n_fetches")
    assert_same(store.table().select(*want.columns), want.toPandas(), "current_pages_upsert")
