"""Quick scrapes: routing between model results, the free extractor and
failures, on hand-built requests, pages and model replies (all made up for
the test)."""

from __future__ import annotations

import datetime as dt
import json

from pagemill.operators import replies
from pagemill.plans import quick

T0 = dt.datetime(2026, 3, 1)
REQ = ("request_id string, tool string, url string, query string, parent_page_id string, database_id string, "
       "page_id string, title string, mode string, content string, page_size int, submitted_at timestamp, "
       "received_at timestamp")
SNAP = "snap_id bigint, url string, host string, fetched_at timestamp, http_status int, html string"
REPLY = "request_id string, url string, attempt int, http_status int, replied_at timestamp, body string"
PAGE = "<title>Page {n}</title><article><h2>Head {n}</h2><p>Story number {n}.</p></article>"


def model_body(result):
    return json.dumps({"content": [{"type": "text", "text": "```json\n" + json.dumps(result) + "\n```"}]})


def test_routes(spark):
    urls = {i: f"https://q.example/{i}" for i in range(6)}
    reqs = spark.createDataFrame(
        [(f"r{i}", "scrape_quick_to_page", urls[i], None, "parent", None, None, None, None, None, None, T0, T0)
         for i in range(6)] + [("bad", "scrape_quick_to_page", None, None, "parent", None, None, None, None, None,
                                None, T0, T0)], REQ)
    snaps = spark.createDataFrame(
        [(i, urls[i], "q.example", T0, 200, PAGE.format(n=i)) for i in range(4)] + [(4, urls[4], "q.example", T0, 404, "")],
        SNAP)
    answers = spark.createDataFrame([
        ("r0", urls[0], 1, 200, T0, model_body({"title": "Model title", "summary": "From model", "itemCount": 2})),
        ("r1", urls[1], 1, 402, T0, json.dumps({"error": {"message": "Your credit balance is too low"}})),
        ("r2", urls[2], 1, 200, T0, model_body({})),
        ("r2", urls[2], 2, 529, T0, json.dumps({"error": {"message": "overloaded"}})),
    ], REPLY)
    got = {r["request_id"]: r for r in quick.quick_scrape_to_pages(reqs, snaps, answers).collect()}
    assert got["r0"]["title"] == "Model title" and got["r0"]["summary"] == "From model"
    assert got["r0"]["source"] == "model" and got["r0"]["item_count"] == 2 and got["r0"]["error"] is None
    assert got["r1"]["source"] == "readability" and got["r1"]["note"] == "Credits low; used free extractor"
    assert got["r1"]["title"] == "Page 1" and got["r1"]["summary"] == "Story number 1."
    assert got["r2"]["error"] == "overloaded" and got["r2"]["ws_page_id"] is None
    assert got["r3"]["source"] == "readability" and got["r3"]["note"] == quick.NO_EXTRACTOR_NOTE
    assert got["r4"]["error"] == "Fetch failed: HTTP 404"
    assert got["r5"]["error"].startswith("Fetch failed")
    assert got["bad"]["error"] == "url and parent_page_id are required"


def test_replies_need_one_worker(spark):
    half = json.dumps({"content": [{"text": " ```json\n{\"a\": \"x\\ud83d\"}```\u00a0"}]})
    df = spark.createDataFrame([("r0", "u", 1, 200, T0, half), ("r1", "u", 1, 200, T0, json.dumps({"content": [{"text": "\n[1] "}]})),
                                ("r2", "u", 1, 200, T0, model_body({})), ("r2", "u", 2, 402, T0, None)], REPLY)
    last = replies.last_outcomes(df)
    for plan in (last, replies.parse_replies(df)):
        assert plan._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    parsed = {(r.request_id, r.attempt): r for r in replies.parse_replies(df).collect()}
    assert [parsed[k, 1].fallback for k in ("r0", "r1", "r2")] == [False, True, False]
    assert json.loads(parsed["r1", 1].result)["extracted"] == {"raw": "[1]"}
    got = {r.request_id: (r.route, r.result) for r in last.collect()}
    assert got == {"r0": ("model", parsed["r0", 1].result), "r1": ("model", parsed["r1", 1].result), "r2": ("failed", None)}


def test_prompts_use_the_digest_and_default_query(spark):
    reqs = spark.createDataFrame([("r0", "scrape_to_table", "https://q.example/0", "", None, "db", None, None, "quick",
                                   None, None, T0, T0)], REQ)
    snaps = spark.createDataFrame([(0, "https://q.example/0", "q.example", T0, 200, PAGE.format(n=0))], SNAP)
    row = quick.build_prompts(reqs, snaps).collect()[0]
    assert row["prompt"].startswith("URL: https://q.example/0\nUSER REQUEST: Extract all main content\n\n"
                                    "WEBSITE CONTENT:\nTITLE: Page 0\nMETA: \n\nTEXT CONTENT:\nHead 0Story number 0.")
