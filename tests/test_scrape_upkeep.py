"""Jobs that keep scraped content up to date, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pagemill.operators import crawl, dbtables

from .test_late_and_odd_data import DAY, SNAPSHOT, request, snapshot


def test_frontier(spark):
    links = "".join(f'<a href="/{i}#x">a</a><a href="/{i}">b</a>' for i in range(60)) + '<a href="mailto:x@a.test">m</a>'
    rows = [snapshot(1, "http://a.test/1", links), snapshot(2, "http://a.test/2", '<a href="http://a.test/7">x</a>'),
            snapshot(3, "http://a.test/3", status=404), snapshot(4, "http://a.test/2", '<a href="/7">x</a>', day=1)]
    found = {r.url_key: (r.n_pages, r.n_hosts) for r in crawl.crawl_frontier(spark.createDataFrame(rows, SNAPSHOT)).collect()}
    assert len(found) == 57 and found["http://a.test/7"] == (2, 1) and found["http://a.test/59"] == (1, 1)


def test_outdated_scrapes(spark):
    rows = [snapshot(1, html="<p>one  two", day=0), snapshot(2, html="<b>one two", day=2), snapshot(3, html="<p>new", day=4),
            snapshot(4, "http://a.test/x", day=0), snapshot(5, "http://a.test/x", day=3, status=500)]
    asked = request(spark, [{"request_id": f"{u}{d}", "tool": "scrape_to_page", "url": "http://a.test/" + u, "parent_page_id": "p",
                             "submitted_at": DAY + dt.timedelta(days=d)} for u, d in (("", 0), ("", 3), ("", 4), ("", -1), ("x", 1), ("x", 3))])
    found = {r.request_id: tuple(r)[1:] for r in crawl.outdated_scrapes(asked, spark.createDataFrame(rows, SNAPSHOT)).collect()}
    assert found == {"0": (1, 3, "changed"), "3": (2, 3, "changed"), "4": (3, 3, "same"), "x1": (4, 5, "gone")}
    same = crawl.outdated_scrapes(asked, spark.createDataFrame(rows[:2], SNAPSHOT)).filter("request_id = '0'").first()
    assert same.state == "same"


def test_table_answers(spark):
    props = {"N": '{"type": "number", "number": 2.50}', "S": '{"type": "select", "select": null}', "B": "[]",
             "C": '{"type": "checkbox", "checkbox": true}', "T": '{"type": "title", "title": [{"plain_text": "a\\"b"}]}'}
    rows = spark.createDataFrame([(f"i{i}", "d", None, DAY, props) for i in range(5)],
                                 "row_id string, database_id string, url string, created_at timestamp, properties map<string,string>")
    asked = request(spark, [{"request_id": r, "tool": "query_table", "database_id": d, "page_size": n}
                            for r, d, n in (("a", "d", 2), ("b", "e", 5), ("c", "d", -1), ("e", "d", 0))])
    found = {r.request_id: (r.n_rows, json.loads(r.rows)) for r in dbtables.filtered_table_answers(asked, rows, F.col("row_id") != "i0").collect()}
    assert found["b"] == found["c"] == (0, []) and found["e"][0] == 4 and found["a"][0] == 2
    assert found["a"][1][0] == {"id": "i1", "url": None, "properties": {
        "N": 2.5, "B": None, "C": '{"type":"checkbox","checkbox":true}', "T": 'a"b'}}
