"""Typed and flattened properties of workspace tables, on small rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagemill.functions import properties as P
from pagemill.operators import dbtables


@pytest.mark.parametrize("json, kind, value", [
    ('{"type": "title", "title": [{"plain_text": "a "}, {"plain_text": null}, {"x": 1}, {"plain_text": "b"}]}', "title", "a b"),
    ('{"type": "rich_text", "rich_text": []}', "rich_text", ""), ('{"type": "rich_text", "rich_text": null}', "rich_text", None),
    ('{"type": "url", "url": "http://a.test/ "}', "url", "http://a.test/ "), ('{"type": "url", "url": null}', "url", None),
    ('{"type": "select", "select": {"name": "Done "}}', "select", "Done "), ('{"type": "select", "select": null}', "select", None),
    ('{"type": "date", "date": {"start": "2026-04-02", "end": null}}', "date", "2026-04-02"),
    ('{"type": "status", "b": 1, "a": [true, null]}', "status", '{"type":"status","b":1,"a":[true,null]}'),
    ('{"a": 1}', None, '{"a":1}'), ("[1]", None, None), ('"x"', None, None), ("{", None, None), ("", None, None), (None, None, None),
    *[('{"type": "number", "number": %s}' % n, "number", text) for n, text in (
        ("0", "0"), ("-3", "-3"), ("3.50", "3.5"), ("1e3", "1000"), ("12345678.25", "12345678.25"), ("0.000012", "0.000012"), ("1e-7", "1e-7"),
        ("1e21", "1e+21"), ("null", None))],
])
def test_property_text(spark, json, kind, value):
    row = spark.createDataFrame([(json,)], "j string").select(P.property_kind(F.col("j")), P.property_text(F.col("j"))).first()
    assert tuple(row) == (kind, value)


def test_typed_rows(spark):
    schemas = spark.createDataFrame([("d", 0, "Name", "title"), ("d", 1, "Price", "number"), ("d", 2, "Due", "date"), ("d", 3, "Tags", "multi_select"),
                                     ("d", 4, "Ok?", "checkbox"), ("d", 5, "Price", "url"), ("e", 0, "Other", "url")],
                                    "database_id string, prop_pos int, prop_name string, prop_kind string")
    props = {"Name": '{"type": "title", "title": [{"plain_text": "a"}, {"plain_text": "b"}]}', "Price": '{"type": "number", "number": 12}',
             "Due": '{"type": "date", "date": {"start": "2026-04-02T10:00:00.000+02:00"}}',
             "Tags": '{"type": "multi_select", "multi_select": [{"name": "x"}, {"name": "y"}]}', "Ok?": '{"type": "checkbox", "checkbox": true}'}
    rows = spark.createDataFrame([("1", "d", "u", props), ("2", "d", "u", {"Price": '{"type": "number", "number": 9.5}', "Name": "{"}),
                                  ("3", "d", "u", {"Price": '{"type": "url", "url": "x"}'}), ("4", "e", "u", props), ("5", "d", "u", None)],
                                 "row_id string, database_id string, url string, properties map<string,string>").withColumn("created_at", F.lit(1))
    typed = dbtables.typed_rows(rows, schemas, "d")
    assert typed.count() == 4
    high = typed.filter("props.Price > 10")
    one = high.collect()
    assert len(one) == 1 and one[0].props.Name == "ab" and one[0].props.Tags == ["x", "y"] and one[0].props["Ok?"] is True
    assert str(one[0].props.Due) == "2026-04-02 08:00:00"
    plan = high._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert dbtables.typed_rows(rows, schemas, "none").count() == 0
