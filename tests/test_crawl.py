"""Crawl analytics checked against brute-force answers on the stored tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from pagemill import tables
from pagemill.operators import crawl, neardup, requests
from pagemill.plans import classify


def snaps(spark, folder):
    return tables.read(spark, folder, tables.SNAPSHOTS).select(*crawl.SNAPSHOT_COLUMNS)


def test_current_pages_are_newest_per_key(spark, odd_dir):
    s = crawl.keyed(snaps(spark, odd_dir)).select("url_key", "snap_id", "fetched_at").collect()
    best = {}
    for r in s:
        k = (r["fetched_at"], r["snap_id"])
        if r["url_key"] not in best or k > best[r["url_key"]][0]:
            best[r["url_key"]] = (k, r["snap_id"])
    got = {r["url_key"]: r["snap_id"] for r in crawl.current(snaps(spark, odd_dir)).select("url_key", "snap_id").collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_url_keys_follow_the_url_standard(spark):
    df = spark.createDataFrame([(" HTTP://Ex.EXAMPLE:80/a/./b/../c?x=é#frag ",), ("https://b.test",), ("http://[",)], "url string")
    got = [r["url_key"] for r in crawl.keyed(df).collect()]
    assert got == ["http://ex.example/a/c?x=%C3%A9", "https://b.test/", "http://["]


def test_keys_and_parts_of_pages_come_from_one_worker(spark, sf_small):
    for df in (crawl.current_ok_parsed(snaps(spark, sf_small), ["links"]), crawl.snapshot_change_log(snaps(spark, sf_small))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_linked_hosts_estimate_is_close_to_exact(spark, sf_small):
    exact = {r["src_host"]: r["n"] for r in crawl.web_links(crawl.current_ok(snaps(spark, sf_small)))
             .groupBy("src_host").agg(F.countDistinct("dst_host").alias("n")).collect()}
    est = {r["src_host"]: r["n_dst_hosts"] for r in crawl.linked_hosts_approx(snaps(spark, sf_small)).collect()}
    assert set(est) == set(exact)
    for host, n in exact.items():
        if n < 100:
            assert est[host] == n, host
        else:
            assert abs(est[host] - n) <= 0.05 * n, host


def test_latency_quantiles_are_within_one_percent_of_rank(spark, sf_small):
    reqs = tables.read(spark, sf_small, tables.REQUESTS)
    got = {r["tool"]: r for r in requests.request_latency_quantiles(reqs).collect()}
    delays = defaultdict(list)
    for r in requests.distinct_requests(reqs).select("tool", ((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1000.0).alias("d")).collect():
        delays[r["tool"]].append(r["d"])
    for tool, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[tool]["n_requests"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            value = got[tool][col]
            lo = sum(1 for d in ds if d < value)
            hi = sum(1 for d in ds if d <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (tool, col)


def _shingles(text, k=5):
    words = text.lower().split()
    if len(words) < k:
        return None
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicates_match_brute_force(spark, sf_small):
    texts = {r["url_key"]: _shingles(r["text"]) for r in crawl.full_text(crawl.current_ok(snaps(spark, sf_small))).collect()}
    texts = {k: v for k, v in texts.items() if v}
    keys = sorted(texts)
    exact = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(texts[a] & texts[b]) / len(texts[a] | texts[b])
            exact[(a, b)] = j
    got = {(r["url_key_a"], r["url_key_b"]): r["similarity"] for r in neardup.near_duplicate_pages(snaps(spark, sf_small)).collect()}
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got, pair
    for pair, s in got.items():
        assert exact[pair] >= 0.6
        assert abs(s - exact[pair]) <= 0.1


def test_link_rank_matches_power_iteration(spark, sf_small):
    nodes, edges = crawl.link_graph(snaps(spark, sf_small))
    ids = sorted(r[0] for r in nodes.collect())
    index = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    out = defaultdict(list)
    for r in edges.collect():
        out[index[r["src"]]].append(index[r["dst"]])
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[i] for i in range(n) if not out[i])
        new += 0.85 * dangling / n
        for i, dsts in out.items():
            for d in dsts:
                new[d] += 0.85 * rank[i] / len(dsts)
        if np.abs(new - rank).sum() < 1e-12:
            rank = new
            break
        rank = new
    got = {r["url_key"]: r for r in crawl.link_rank(snaps(spark, sf_small)).collect()}
    assert set(got) == set(ids)
    assert math.isclose(sum(r["rank"] for r in got.values()), 1.0, rel_tol=1e-6)
    for k, i in index.items():
        assert abs(got[k]["rank"] - rank[i]) < 1e-6, k
        assert got[k]["out_degree"] == len(out[i])


def test_page_type_classifier_held_out_accuracy(spark, sf_large):
    s = tables.read(spark, sf_large, tables.SNAPSHOTS)
    labels = tables.read(spark, sf_large, tables.LABELS)
    pred = classify.page_type_classifier(s, labels, holdout=(F.col("snap_id") % 5 == 0))
    held = classify.clean_labels(labels).filter(F.col("snap_id") % 5 == 0)
    scored = held.join(pred, "snap_id").collect()
    assert len(scored) > 20
    agree = sum(1 for r in scored if r["label"] == r["page_type"])
    assert agree / len(scored) >= 0.85


def test_duplicate_groups_match_exact_grouping(spark, odd_dir):
    texts = crawl.full_text(snaps(spark, odd_dir)).collect()
    groups = defaultdict(list)
    for r in texts:
        if r["text"]:
            groups[r["text"]].append((r["url_key"], r["host"]))
    want = {min(k for k, _ in g): (len(g), sorted({h for _, h in g})) for g in groups.values() if len(g) > 1}
    got = {r["rep_url_key"]: (r["n_pages"], list(r["hosts"])) for r in crawl.duplicate_page_content(snaps(spark, odd_dir)).collect()}
    assert got == want
