"""Late snapshots, texts cut inside a character, long articles, and tables stored as folders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagemill.operators import crawl, dbtables, pages, replies, results
from pagemill.plans import current, quick
from pagemill.sources.current_pages import CurrentPages
from pagemill.sources.workspace_store import WorkspaceStore
from pagemill.streaming import crawl_health, deep_receipts

DAY = dt.datetime(2026, 4, 1)
SNAPSHOT = "snap_id long, url string, host string, fetched_at timestamp, http_status int, html string"
REQUEST = ("request_id string, tool string, url string, query string, parent_page_id string, database_id string, page_id string, "
           "title string, mode string, content string, page_size int, submitted_at timestamp, received_at timestamp")
OUTPUT = "path string, request_id string, modified_at timestamp, content string"
CUT = '"\\ud83d"'


def snapshot(i, url="http://a.test/", html="<p>x", day=0, status=200):
    return (i, url, "a.test", DAY + dt.timedelta(days=day), status, html)


def request(spark, rows):
    names = [f.name for f in spark.createDataFrame([], REQUEST).schema.fields]
    return spark.createDataFrame([tuple({"submitted_at": DAY, "received_at": DAY, **r}.get(n) for n in names) for r in rows], REQUEST)


def outputs(spark, rows):
    return spark.createDataFrame([(f"{r}-{i}", r, DAY + dt.timedelta(hours=i), c) for i, (r, c) in enumerate(rows)], OUTPUT)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_late_snapshots_count(spark, root):
    rows = spark.createDataFrame([snapshot(i, f"http://a.test/{i % 3}", day=i % 5) for i in range(12)], SNAPSHOT)
    whole = current.current_pages_upsert(rows, CurrentPages(spark, root + "/whole"))
    store = CurrentPages(spark, root + "/parts")
    current.current_pages_upsert(rows.filter("snap_id % 2 = 0"), store)
    parts = current.current_pages_upsert(rows, store)
    assert sorted(parts.collect()) == sorted(whole.collect())
    assert sum(r.n_fetches for r in parts.collect()) == 12


def test_json_texts_cut_inside_a_character(spark):
    one = outputs(spark, [("r", '{"title": %s, "data": {"a\\ud83d": [%s], "n": %s}}' % (CUT, CUT, "1" * 5000))])
    row = results.ingest_crawl_outputs(one).first()
    assert row.error is None and CUT in row.json
    assert results.normalize_results(one).first().title == "�"
    assert results.payload_fields(one).count() == 2
    body = json.dumps({"content": [{"text": "x\ud83d"}]})
    reply = spark.createDataFrame([("r", "http://a.test", 1, 200, DAY, body)],
                                  "request_id string, url string, attempt int, http_status int, replied_at timestamp, body string")
    assert replies.reply_texts(reply).first()[-1] == "x�"
    table = spark.createDataFrame([("i", "d", "u", DAY, {"T": '{"type": "url", "url": %s}' % CUT})],
                                  "row_id string, database_id string, url string, created_at timestamp, properties map<string,string>")
    assert dbtables.flatten_properties(table).first().value == "�"


def test_long_article_keeps_its_text(spark):
    text = " ".join(f"word{i}" for i in range(6000))
    links = "".join(f'<a href="/{i}">l{i}</a>' for i in range(120))
    page = spark.createDataFrame([snapshot(1, html=f"<title>T</title><article><p>{text}</p></article>{links}")], SNAPSHOT)
    blocks = pages.article_blocks(page).orderBy("pos").collect()
    assert text in "".join(r.text for r in blocks if r.type == "paragraph")
    assert sum(r.type == "bulleted_list_item" for r in blocks) >= 120


def test_streams_read_folders_of_part_files(spark, root):
    rows = spark.createDataFrame([snapshot(i, day=i % 2) for i in range(10)], SNAPSHOT)
    rows.repartition(3).write.parquet(root + "/in/crawl_snapshots.parquet")
    rows.write.parquet(root + "/in/other.parquet")
    crawl_health.start(spark, root + "/in", root + "/sink", root + "/checkpoint").awaitTermination()
    assert sorted(r.n_fetches for r in crawl_health.current_counts(spark, root + "/sink").collect()) == [5, 5]


def test_blocks_go_with_the_newest_receipt(spark, root):
    asked = request(spark, [{"request_id": "r", "tool": "scrape_to_page", "url": "http://a.test", "parent_page_id": "p"}])
    for batch, content in enumerate(['{"data": {"a": "x"}}', "no json"]):
        out = outputs(spark, [("r", content)]).withColumn("modified_at", F.lit(DAY + dt.timedelta(days=batch)))
        rows = deep_receipts._tagged(out, "output", deep_receipts.OUTPUT_FIELDS)
        if not batch:
            rows = rows.unionByName(deep_receipts._tagged(asked, "request", deep_receipts.REQUEST_FIELDS))
        deep_receipts.write_batch(rows, batch, root)
        blocks = deep_receipts.current_blocks(spark, root).count()
        assert (blocks > 0) == (batch == 0)


def test_query_filters_before_the_limit(spark):
    rows = spark.createDataFrame(
        [(f"i{i:02}", "d" if i < 30 else "e", "u", DAY, {"N": json.dumps({"type": "number", "number": i})}) for i in range(40)],
        "row_id string, database_id string, url string, created_at timestamp, properties map<string,string>")
    asked = request(spark, [{"request_id": "r", "tool": "query_table", "database_id": "d", "page_size": 2}])
    found = dbtables.query_table_rows(asked, rows, "CAST(props['N'] AS INT) >= 25").collect()
    assert sorted((r.row_id, r.value, r.n_rows) for r in found) == [("i25", "25", 2), ("i26", "26", 2)]
    assert sorted(r.row_id for r in dbtables.query_table_rows(asked, rows).collect()) == ["i00", "i01"]


def test_one_parse_for_a_url_requested_often(spark):
    snaps = spark.createDataFrame([snapshot(1, html="<title>T</title><p>text")], SNAPSHOT)
    asked = request(spark, [{"request_id": str(i), "tool": "scrape_quick_to_page", "url": "http://a.test", "parent_page_id": "p"} for i in range(50)])
    prompts = quick.build_prompts(asked, snaps)
    assert prompts.count() == 50
    plan = prompts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter" if "Join LeftOuter" in plan else "Join Inner") < plan.index("scan_pages")
    replies_ = quick.run_extractor(prompts)
    assert {json.loads(r.body)["title"] for r in replies_.collect()} == {"T"}


def test_current_page_shuffles_carry_no_html(spark):
    snaps = spark.createDataFrame([snapshot(1)], SNAPSHOT)
    for job in (crawl.host_link_graph, crawl.duplicate_page_content, crawl.page_languages, crawl.image_alt_coverage):
        plan = job(snaps)._jdf.queryExecution().optimizedPlan().toString()
        window = next(line for line in plan.splitlines() if "row_number" in line)
        below = plan[plan.index(window):].splitlines()[1]
        assert "html" not in below, job


def test_link_rank_keeps_edges_in_place(spark, root):
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = spark.range(100).selectExpr("id AS src", "id + 1 AS dst", "1.0D AS w").repartition(n, "src").checkpoint()
        ranks = spark.range(100).selectExpr("id AS url_key", "0.01D AS rank").repartition(n, "url_key").checkpoint()
        plan = crawl.contributions(edges, ranks)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_frames(spark):
    asked = request(spark, [{"request_id": "r", "tool": "scrape_to_page", "url": "http://a.test"}])
    out = outputs(spark, [("r", '{"summary": "S", "item_count": 2, "data": {}, "_meta": {"page_type": "list"}}')])
    found = [(r.part, r.pos, r.type, r.text) for r in results.frame_blocks(out, asked).orderBy(F.desc("part"), "pos").collect()]
    assert found == [
        ("header", 0, "callout", "🔗 http://a.test\n📋 Query: general extraction"), ("header", 1, "heading_2", "Summary"),
        ("header", 2, "paragraph", "S"), ("header", 3, "paragraph", "📄 Page type: list  |  Self-healed selectors: 0  |  Scraped: "),
        ("header", 4, "divider", ""), ("footer", 0, "paragraph", "✅ Items extracted: 2"), ("footer", 1, "divider", "")]
