"""Per-row helpers on generated input: no page, URL or JSON text makes them
fail, and their outputs keep the laws the jobs rely on."""

from __future__ import annotations

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagemill.session import BATCH_BYTES, small_batches
from pagemill import tables
from pagemill.functions import htmlscan, jsontext, udfs, urls

TAGS = ["html", "head", "body", "title", "p", "a", "b", "div", "script", "style", "noscript", "iframe", "svg",
        "table", "td", "tr", "li", "ul", "h1", "h2", "h3", "img", "meta", "br", "template", "textarea", "base"]
PIECES = st.one_of(
    st.sampled_from(TAGS).map(lambda t: f"<{t}>"),
    st.sampled_from(TAGS).map(lambda t: f"</{t}>"),
    st.sampled_from(['<a href="/x">', '<img src="a.png" alt="z">', '<meta content="c">', "<!-- c -->", "&amp",
                     "&amp;", "&#x41;", "&nbsp;", "<", ">", "\r\n", "\x00", " ", " ", "é", "</p>", "<p"]),
    st.text(max_size=5),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, max_size=40).map("".join))
def test_any_markup_scans(html):
    sc = htmlscan.scan(html)
    assert isinstance("".join(sc.body), str)
    main = htmlscan.main_content(sc)
    assert main["content"] == htmlscan.normalize_space(main["content"])
    for _, href, _, _ in sc.links:
        assert href is not None


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=30), st.sampled_from(["https://a.example/x/y?q=1", "http://b.test", "mailto:x@y.test"]))
def test_any_reference_resolves_or_is_rejected(ref, base):
    try:
        out = urls.parse(ref, urls.parse(base)).serialize()
    except ValueError:
        return
    # A serialized URL is a fixed point of parsing.
    assert urls.parse(out).serialize() == out


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-2 ** 60, 2 ** 60) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=3), inner, max_size=4),
    max_leaves=12)


@settings(max_examples=300, deadline=None)
@given(JSON_VALUES)
def test_printed_json_parses_back_to_the_same_value(value):
    text = jsontext.dumps(jsontext._as_js(value))
    again = jsontext.loads_strict(text)
    assert jsontext.dumps(again) == text
    as_numbers = lambda t: json.loads(t, parse_int=float)
    assert as_numbers(text) == as_numbers(json.dumps(jsontext._as_js(value)))


def test_strict_parsing_rejects_what_rfc_8259_rejects():
    for bad in ['{"a":NaN}', "{'a':1}", '{"a":1} x', "", "[1,]", "Infinity"]:
        try:
            jsontext.loads_strict(bad)
        except ValueError:
            continue
        raise AssertionError(bad)


def test_batches_become_python_objects_a_part_at_a_time(spark, sf_tiny, monkeypatch):
    sizes, column = [], udfs._column
    monkeypatch.setattr(udfs, "_column", lambda values, kind: sizes.append(len(values)) or column(values, kind))
    numbers = pa.array(range(1050))
    assert udfs._each(lambda a, b: a + b, pa.int64(), numbers, numbers).to_pylist() == [2 * i for i in range(1050)]
    assert max(sizes) == udfs.PART_ROWS and udfs._each(str, pa.string(), numbers[:0]).to_pylist() == []
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    tables.read(spark, sf_tiny, tables.SNAPSHOTS)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) == 1000


def test_long_texts_reach_python_in_small_batches(spark):
    small_batches(spark)

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"])

    long = spark.range(0, 800, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    found = [r.n for r in long.mapInArrow(sizes, "n long").collect()]
    assert sum(found) >= 800 * 20_000 and max(found) < 2 * BATCH_BYTES
