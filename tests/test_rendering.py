"""Result parsing and block rendering on hand-built results."""

from __future__ import annotations

import json

from pagemill.operators import results

WORKED = ('{"summary":"S","data":{"top_items":["a","",0,{"k":1}],"price":12,"none":[],"skip":"",'
          '"info":{"z":1,"a":2}},"_meta":{"page_type":"list"},"item_count":0}')


def outputs(spark, docs):
    rows = [(f"/out/{i}.json", f"r{i}", doc) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, request_id string, content string")


def requests_for(spark, n, url="https://a.example/", query=None):
    return spark.createDataFrame([(f"r{i}", url, query) for i in range(n)], "request_id string, url string, query string")


def rendered(spark, docs, **kw):
    df = results.render_blocks(outputs(spark, docs), requests_for(spark, len(docs), **kw))
    out = {}
    for r in df.collect():
        out.setdefault(r["path"], []).append((r["pos"], r["type"], r["text"], r["icon"], r["language"]))
    return {k: [x[1:] for x in sorted(v)] for k, v in out.items()}


def test_worked_example(spark):
    blocks = rendered(spark, [WORKED])["/out/0.json"]
    assert [(t, x) for t, x, _, _ in blocks] == [
        ("callout", "🔗 https://a.example/\n📋 Query: general extraction"),
        ("heading_2", "Summary"),
        ("paragraph", "S"),
        ("paragraph", "📄 Page type: list  |  Self-healed selectors: 0  |  Scraped: "),
        ("divider", ""),
        ("heading_3", "Top Items"),
        ("bulleted_list_item", "a"),
        ("bulleted_list_item", '{"k":1}'),
        ("heading_3", "Price"),
        ("heading_3", "None"),
        ("heading_3", "Info"),
        ("code", '{\n  "z": 1,\n  "a": 2\n}'),
        ("paragraph", "✅ Items extracted: 0"),
        ("divider", ""),
    ]
    assert blocks[0][2] == "🕷️"
    assert [lang for t, _, _, lang in blocks if t == "code"] == ["json"]


def test_empty_result_is_callout_and_two_dividers(spark):
    blocks = rendered(spark, ["{}"])["/out/0.json"]
    assert [t for t, *_ in blocks] == ["callout", "divider", "divider"]


def test_unreadable_files_render_nothing(spark):
    got = rendered(spark, ['{"a":1} tail', "{'a':1}", '{"a":NaN}', "", "[1,"])
    assert got == {}


def test_field_order_and_labels(spark):
    df = results.payload_fields(outputs(spark, ['{"data":{"b":"0","a":0,"2":"x","itemCount_top-rated_URL_état":1}}']))
    rows = sorted(df.collect(), key=lambda r: r["pos"])
    assert [(r["key"], r["kind"], r["label"]) for r in rows] == [
        ("2", "string", "2"), ("b", "string", "B"),
        ("itemCount_top-rated_URL_état", "number", "ItemCount Top-Rated URL éTat")]


def test_string_fields_cut_into_three_pieces_at_most(spark):
    doc = json.dumps({"data": {"s": "x" * 4500, "t": "y" * 6001}})
    rows = results.string_blocks(outputs(spark, [doc])).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["key"], []).append((r["pos"], len(r["text"])))
    assert sorted(by_key["s"]) == [(0, 2000), (1, 2000), (2, 500)]
    assert sorted(by_key["t"]) == [(0, 2000), (1, 2000), (2, 2000)]


def test_array_items_limit_before_dropping_falsy(spark):
    doc = json.dumps({"data": {"a": [None] + list(range(1, 81))}})
    rows = results.array_blocks(outputs(spark, [doc])).collect()
    assert len(rows) == 79
    assert sorted(r["pos"] for r in rows) == list(range(79))


def test_numbers_print_as_javascript_does(spark):
    doc = '{"data":{"a":[12, 3.5, 1e21, 1.0, -0.0, true, {"2":1,"1":[]}]}}'
    rows = sorted(results.array_blocks(outputs(spark, [doc])).collect(), key=lambda r: r["pos"])
    assert [r["text"] for r in rows] == ["12", "3.5", "1e+21", "1", "true", '{"1":[],"2":1}']


def test_object_code_block_threshold(spark):
    def obj_with_pretty_length(n):
        # {"k": "<pad>"} pretty-prints as '{\n  "k": "' + pad + '"\n}'
        return {"k": "p" * (n - len('{\n  "k": ""\n}'))}

    short, long_ = obj_with_pretty_length(1999), obj_with_pretty_length(2000)
    doc = json.dumps({"data": {"short": short, "long": long_}})
    rows = results.object_blocks(outputs(spark, [doc])).collect()
    kinds = {r["key"]: r["type"] for r in rows}
    assert kinds == {"short": "code", "long": "bulleted_list_item"}
    long_rows = [r for r in rows if r["key"] == "long"]
    assert len(long_rows) == 1 and long_rows[0]["text"].startswith('k: "ppp') and len(long_rows[0]["text"]) == 403


def test_normalize_keeps_zero_counts_and_empty_data(spark):
    doc = '{"data":{},"extracted":{"a":"x"},"item_count":0,"itemCount":5}'
    row = results.normalize_results(outputs(spark, [doc])).collect()[0]
    assert row["payload"] == "{}"
    assert row["item_count"] == 0


def test_ingest_tags_source_and_quarantines(spark):
    docs = ['{"b":1,"1":2}', '{"a":NaN}', "", '"text"', '[1,{"_source":"x"}]', '{"a":1,"a":2}']
    rows = {r["path"]: r for r in results.ingest_crawl_outputs(outputs(spark, docs)).collect()}
    assert rows["/out/0.json"]["json"] == '{"1":2,"b":1,"_source":"scrapy_smart_spider"}'
    assert rows["/out/4.json"]["json"] == '[1,{"_source":"x"}]'
    assert rows["/out/5.json"]["json"] == '{"a":2,"_source":"scrapy_smart_spider"}'
    for i in (1, 2, 3):
        assert rows[f"/out/{i}.json"]["error"].startswith("Cannot read output: ")
        assert rows[f"/out/{i}.json"]["json"] is None


def test_rendering_needs_no_shuffle(spark):
    df = results.string_blocks(outputs(spark, [WORKED]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
