"""Text splitting, request and workspace jobs on hand-built rows and
generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagemill.functions import columns as C
from pagemill.operators import dbtables, requests, workspace

REQ_SCHEMA = ("request_id string, tool string, url string, query string, parent_page_id string, database_id string, "
              "page_id string, title string, mode string, content string, page_size int, submitted_at timestamp, "
              "received_at timestamp")
T0 = dt.datetime(2026, 3, 1)


def req(request_id, tool, **kw):
    row = dict(request_id=request_id, tool=tool, url=None, query=None, parent_page_id=None, database_id=None,
               page_id=None, title=None, mode=None, content=None, page_size=None, submitted_at=T0, received_at=T0)
    row.update(kw)
    return row


def reqs(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], REQ_SCHEMA)


def test_lines_drop_empty_pieces_and_keep_cr_and_spaces(spark):
    df = reqs(spark, [req("a", "create_page", parent_page_id="p", title="t", content="\na\r\n\r\n \nb")])
    rows = sorted(workspace.text_to_pages(df).collect(), key=lambda r: r["pos"])
    assert [r["text"] for r in rows] == ["a\r", "\r", " ", "b"]


def test_validation_messages_and_redeliveries(spark):
    rows = [req("1", "create_page", parent_page_id="p"), req("1", "create_page", parent_page_id="p"),
            req("2", "Create_Page"), req("3", None), req("4", "get_page", page_id=" "),
            req("5", "scrape_to_table", url="u")]
    got = {r["request_id"]: (r["accepted"], r["error"]) for r in requests.validate_requests(reqs(spark, rows)).collect()}
    assert got == {"1": (False, "parent_page_id and title are required"), "2": (False, "Unknown tool: Create_Page"),
                   "3": (False, "Unknown tool: null"), "4": (True, None),
                   "5": (False, "url and database_id are required")}


def test_modes_route_exactly(spark):
    rows = [req(str(i), "scrape_to_table", mode=m) for i, m in enumerate(["quick", "QUICK", " quick", None])]
    got = {r["request_id"]: r["route"] for r in requests.route_modes(reqs(spark, rows)).collect()}
    assert got == {"0": "quick", "1": "deep", "2": "deep", "3": "deep"}


def test_page_size_limits(spark):
    sizes = [None, 0, 5, 500, -1]
    df = spark.createDataFrame([(s,) for s in sizes], "s int")
    got = [r[0] for r in df.select(dbtables.page_limit(F.col("s"))).collect()]
    assert got == [20, 20, 5, 100, 0]


def test_slugs(spark):
    rows = [req("1", "x", url="https://a.example/x?y=1"), req("2", "x", url="///")]
    got = {r["request_id"]: r["slug"] for r in requests.url_slugs(reqs(spark, rows)).collect()}
    assert got == {"1": "https_a_example_x_y_1", "2": "_"}


def test_block_batches_of_201_blocks(spark):
    blocks = spark.createDataFrame([("p", i * 3) for i in range(201)], "ws_page_id string, pos int")
    rows = sorted(workspace.block_batches(blocks).collect(), key=lambda r: r["batch_no"])
    assert [(r["batch_no"], r["n_blocks"], r["first_pos"], r["last_pos"]) for r in rows] == [
        (0, 100, 0, 297), (1, 100, 300, 597), (2, 1, 600, 600)]


def test_rank_in_group_is_dense_for_a_hot_group(spark):
    df = spark.createDataFrame([("hot", i) for i in range(5000)] + [("cold", 7)], "g string, o int")
    ranked = workspace.rank_in_group(df, "g", "o", bucket_width=64).collect()
    hot = sorted((r["o"], r["rank"]) for r in ranked if r["g"] == "hot")
    assert hot == [(i, i) for i in range(5000)]


def test_preview_of_divider_is_an_empty_line(spark):
    pages = spark.createDataFrame([("p", "u", "title", "T")], "ws_page_id string, page_url string, title_property string, title string")
    blocks = spark.createDataFrame([("p", 0, "paragraph", "a"), ("p", 1, "divider", None), ("p", 2, "paragraph", "b")],
                                   "ws_page_id string, pos int, type string, text string")
    row = workspace.workspace_page_previews(pages, blocks).collect()[0]
    assert row["content_preview"] == "a\n\nb" and row["title"] == "T"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab\n\r é😀"), max_size=4500), min_size=1, max_size=4))
def test_runs_rejoin_to_the_content(spark, contents):
    rows = [req(str(i), "create_page", content=c) for i, c in enumerate(contents)]
    got = {}
    for r in requests.text_runs(reqs(spark, rows), size=700).collect():
        got.setdefault(r["request_id"], []).append((r["pos"], r["run"]))
    for i, c in enumerate(contents):
        runs = [x for _, x in sorted(got[str(i)])]
        assert "".join(runs) == c
        assert all(len(x) <= 700 for x in runs)


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab\n\r  　"), max_size=300))
def test_normalize_space_matches_javascript_whitespace(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(C.normalize_space("t")).first()[0]
    import re
    assert got == re.sub(r"[\t\n\x0b\f\r  　]+", " ", text).strip("\t\n\x0b\f\r  　")
