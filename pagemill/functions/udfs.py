"""Arrow-batched UDFs over the per-row helpers.

Each UDF receives whole Arrow columns, runs the helper per value and returns
an Arrow array, so rows cross the JVM/Python boundary in batches.  They are
marked non-deterministic so that Catalyst evaluates each one once per row
instead of re-running it for every filter or projection that reads a field
of its result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import htmlscan, jsontext, urls

#: Rows whose values exist as Python objects at a time; those of a parsed page take many times its size.
PART_ROWS = 100


def _column(values, arrow_type) -> pa.Array:
    """An Arrow array of ``values``; JSON texts cut inside a character get U+FFFD there."""
    try:
        return pa.array(values, type=arrow_type)
    except UnicodeEncodeError:
        return pa.array(jsontext.encodable(values), type=arrow_type)


def _each(one: Callable, arrow_type: pa.DataType, *columns: pa.Array) -> pa.Array:
    """``one`` of every row, worked out a few rows at a time."""
    parts = [_column([one(*row) for row in zip(*(c.slice(at, PART_ROWS).to_pylist() for c in columns))], arrow_type)
             for at in range(0, len(columns[0]), PART_ROWS)]
    joined = pa.concat_arrays(parts) if parts else pa.array([], arrow_type)
    del parts
    pa.default_memory_pool().release_unused()
    return joined


# ---------------------------------------------------------------- URLs

@F.arrow_udf(T.StringType())
def _url_key(u: pa.Array) -> pa.Array:
    out = []
    for v in u.to_pylist():
        if v is None:
            out.append(None)
            continue
        k = urls.serialize(v, None, fragment=False)
        out.append(k if k is not None else v.strip())
    return pa.array(out, pa.string())


_url_key = _url_key.asNondeterministic()


def url_key(c) -> Column:
    """Key of a URL: its WHATWG serialization without fragment.

    A URL that does not parse keeps its trimmed text as key, so distinct
    invalid URLs stay distinct.
    """
    return _url_key(F.col(c) if isinstance(c, str) else c)


@F.arrow_udf(T.StringType())
def _url_host(u: pa.Array) -> pa.Array:
    return pa.array([urls.host_of(v) for v in u.to_pylist()], pa.string())


_url_host = _url_host.asNondeterministic()


def url_host(c) -> Column:
    """Host of an absolute URL as serialized, else null."""
    return _url_host(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- pages

LINK = T.StructType([T.StructField("label", T.StringType()), T.StructField("href", T.StringType()),
                     T.StructField("in_noise", T.BooleanType()), T.StructField("resolved", T.BooleanType())])
IMAGE = T.StructType([T.StructField("alt", T.StringType()), T.StructField("src", T.StringType()),
                      T.StructField("in_noise", T.BooleanType())])
META = T.StructType([T.StructField("content", T.StringType()), T.StructField("in_noise", T.BooleanType())])
SEGMENT = T.StructType([T.StructField("text", T.StringType()), T.StructField("link_chars", T.IntegerType()),
                        T.StructField("in_article", T.BooleanType()), T.StructField("in_boiler", T.BooleanType()),
                        T.StructField("is_para", T.BooleanType())])
PAGE_FIELDS = {
    "title": T.StringType(),
    "lang": T.StringType(),
    "body_text": T.StringType(),
    "metas": T.ArrayType(META),
    "links": T.ArrayType(LINK),
    "images": T.ArrayType(IMAGE),
    "headings": T.ArrayType(T.StringType()),
    "segments": T.ArrayType(SEGMENT),
    "passages": T.ArrayType(T.StringType()),
    "main": T.StructType([T.StructField("content", T.StringType()), T.StructField("excerpt", T.StringType())]),
}


def _resolver(base_text):
    try:
        base = urls.parse(base_text) if base_text is not None else None
    except (urls.URLError, ValueError):
        base = None

    def resolve(ref):
        """(serialized URL, True), or (ref as written, False) when it does not parse."""
        try:
            return urls.parse(ref, base).serialize(), True
        except (urls.URLError, ValueError):
            return ref, False

    return resolve


def _page_record(url, html_text, fields):
    sc = htmlscan.scan(html_text)
    rec = {}
    resolve = _resolver(url) if ("links" in fields or "images" in fields) else None
    for f in fields:
        if f == "title":
            rec[f] = sc.title
        elif f == "lang":
            rec[f] = sc.lang
        elif f == "body_text":
            rec[f] = "".join(sc.body)
        elif f == "metas":
            rec[f] = [{"content": c, "in_noise": n} for c, n in sc.metas]
        elif f == "links":
            rec[f] = []
            for p, h, n, _ in sc.links:
                if h is not None:
                    href, ok = resolve(h)
                    rec[f].append({"label": "".join(p), "href": href, "in_noise": n, "resolved": ok})
        elif f == "images":
            rec[f] = [{"alt": a, "src": resolve(s)[0], "in_noise": n} for a, s, n in sc.images]
        elif f == "headings":
            rec[f] = ["".join(p) for p in sc.headings]
        elif f == "segments":
            rec[f] = [{"text": t, "link_chars": lc, "in_article": a, "in_boiler": b, "is_para": p}
                      for t, lc, a, b, p in sc.segments]
        elif f == "passages":
            rec[f] = htmlscan.passages(sc)
        elif f == "main":
            rec[f] = htmlscan.main_content(sc)
    return rec


@functools.lru_cache(maxsize=None)
def _page_udf(fields: tuple):
    spark_type = T.StructType([T.StructField(f, PAGE_FIELDS[f]) for f in fields])
    arrow_type = _arrow_type(spark_type)

    def scan_pages(url: pa.Array, html: pa.Array) -> pa.Array:
        return _each(lambda u, h: _page_record(u, h, fields), arrow_type, url, html)

    return F.arrow_udf(scan_pages, spark_type).asNondeterministic()


def scan_page(url, html, fields) -> Column:
    """Struct of the requested page parts (keys of ``PAGE_FIELDS``).

    Link hrefs and image sources come resolved against ``url``; an
    unresolvable reference is kept as written.  A null html is an empty
    document.
    """
    u = F.col(url) if isinstance(url, str) else url
    h = F.col(html) if isinstance(html, str) else html
    return _page_udf(tuple(fields))(u, h)


# ---------------------------------------------------------------- JSON

def _arrow_type(dt):
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    return {
        T.StringType: pa.string(), T.BooleanType: pa.bool_(), T.IntegerType: pa.int32(),
        T.LongType: pa.int64(), T.DoubleType: pa.float64(),
    }[type(dt)]


PARSED_JSON = T.StructType([T.StructField("json", T.StringType()), T.StructField("error", T.StringType()),
                            T.StructField("kind", T.StringType())])


def _canonical(text, tag_source):
    try:
        value = jsontext.loads_strict(text)
    except (ValueError, RecursionError) as exc:
        return {"json": None, "error": str(exc) or "invalid JSON", "kind": None}
    if tag_source is not None:
        if not isinstance(value, (dict, list)):
            return {"json": None, "error": "top-level value is not an object or array", "kind": None}
        if isinstance(value, dict) and "_source" not in value:
            value["_source"] = tag_source
    return {"json": jsontext.dumps(value), "error": None, "kind": jsontext.kind(value)}


@functools.lru_cache(maxsize=None)
def _canonical_udf(tag_source):
    arrow_type = _arrow_type(PARSED_JSON)

    def canonical(text: pa.Array) -> pa.Array:
        return _each(lambda t: _canonical(t, tag_source), arrow_type, text)

    return F.arrow_udf(canonical, PARSED_JSON).asNondeterministic()


def canonical_json(c, tag_source: str | None = None) -> Column:
    """Strictly parse JSON text; struct of compact canonical ``json`` or ``error``.

    With ``tag_source`` the value must be an object or array, and objects get a
    trailing ``_source`` entry unless they carry one.
    """
    return _canonical_udf(tag_source)(F.col(c) if isinstance(c, str) else c)


# A JSON value taken apart for rendering.  ``text`` is a string value as is or
# any other value as compact JSON; ``pretty`` is the 2-space form of objects;
# ``items`` are array elements (text as above) and ``entries`` object members
# (text always compact JSON), each with its kind and falsiness.
ITEM = T.StructType([T.StructField("kind", T.StringType()), T.StructField("falsy", T.BooleanType()),
                     T.StructField("text", T.StringType())])
ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("kind", T.StringType()),
                      T.StructField("falsy", T.BooleanType()), T.StructField("text", T.StringType())])
FIELD = T.StructType([T.StructField("key", T.StringType()), T.StructField("kind", T.StringType()),
                      T.StructField("falsy", T.BooleanType()), T.StructField("text", T.StringType()),
                      T.StructField("pretty", T.StringType()), T.StructField("items", T.ArrayType(ITEM)),
                      T.StructField("entries", T.ArrayType(ENTRY))])
RESULT = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary_kind", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("data_summary_kind", T.StringType()), T.StructField("data_summary", T.StringType()),
    T.StructField("item_count", T.StringType()), T.StructField("item_count_kind", T.StringType()),
    T.StructField("itemcount", T.StringType()), T.StructField("itemcount_kind", T.StringType()),
    T.StructField("page_type", T.StringType()), T.StructField("page_type_kind", T.StringType()),
    T.StructField("healed_selectors", T.StringType()), T.StructField("healed_kind", T.StringType()),
    T.StructField("scraped_at", T.StringType()), T.StructField("scraped_kind", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("fields", T.ArrayType(FIELD)),
])


def _item(v):
    return {"kind": jsontext.kind(v), "falsy": jsontext.falsy(v), "text": jsontext.as_text(v)}


def _text_or_none(v):
    if v is None:
        return None
    return jsontext.as_text(v)


def _payload(obj):
    """What was extracted: ``data``, else ``extracted``, else nothing."""
    for value in (obj.get("data"), obj.get("extracted")):
        if not jsontext.falsy(value):
            return value
    return {}


def _result_record(text):
    try:
        value = jsontext.loads_strict(text)
    except (ValueError, RecursionError, TypeError):
        return None
    obj = value if isinstance(value, dict) else {}
    data, payload = obj.get("data"), _payload(obj)
    if isinstance(payload, dict):
        entries = jsontext.js_items(payload)
    elif isinstance(payload, list):
        entries = [(str(i), v) for i, v in enumerate(payload)]
    else:
        entries = [(str(i), ch) for i, ch in enumerate(payload)] if isinstance(payload, str) else []
    fields = []
    for k, v in entries:
        f = {"key": k, "kind": jsontext.kind(v), "falsy": jsontext.falsy(v), "text": jsontext.as_text(v),
             "pretty": None, "items": None, "entries": None}
        if isinstance(v, list):
            f["items"] = [_item(x) for x in v]
        elif isinstance(v, dict):
            f["pretty"] = jsontext.dumps(v, 2)
            f["entries"] = [{"key": ek, "kind": jsontext.kind(ev), "falsy": jsontext.falsy(ev),
                             "text": jsontext.dumps(ev)} for ek, ev in jsontext.js_items(v)]
        fields.append(f)
    meta = obj.get("_meta") if isinstance(obj.get("_meta"), dict) else {}
    summary = obj.get("summary")
    data_summary = data.get("summary") if isinstance(data, dict) else None
    title = obj.get("title")
    return {
        "is_object": isinstance(value, dict),
        "title": title if isinstance(title, str) else None,
        "summary_kind": jsontext.kind(summary),
        "summary": None if jsontext.falsy(summary) else jsontext.as_text(summary),
        "data_summary_kind": jsontext.kind(data_summary),
        "data_summary": None if jsontext.falsy(data_summary) else jsontext.as_text(data_summary),
        "item_count": _text_or_none(obj.get("item_count")),
        "item_count_kind": jsontext.kind(obj.get("item_count")) if "item_count" in obj else None,
        "itemcount": _text_or_none(obj.get("itemCount")),
        "itemcount_kind": jsontext.kind(obj.get("itemCount")) if "itemCount" in obj else None,
        "page_type": _text_or_none(meta.get("page_type")),
        "page_type_kind": jsontext.kind(meta.get("page_type")),
        "healed_selectors": _text_or_none(meta.get("healed_selectors")),
        "healed_kind": jsontext.kind(meta.get("healed_selectors")),
        "scraped_at": _text_or_none(meta.get("scraped_at")),
        "scraped_kind": jsontext.kind(meta.get("scraped_at")),
        "payload": jsontext.dumps(payload),
        "fields": fields,
    }


@functools.lru_cache(maxsize=None)
def _result_udf():
    arrow_type = _arrow_type(RESULT)

    def results(text: pa.Array) -> pa.Array:
        return _each(_result_record, arrow_type, text)

    return F.arrow_udf(results, RESULT).asNondeterministic()


def result_parts(c) -> Column:
    """Parse a crawler or quick result document into the parts rendering reads.

    Null when the text is not strict JSON.  A non-object value acts as an
    object without keys.
    """
    return _result_udf()(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- replies and properties

REPLY = T.StructType([T.StructField("text", T.StringType()), T.StructField("error_message", T.StringType())])


def _reply_record(body):
    value = jsontext.loads_lenient(body)
    obj = value if isinstance(value, dict) else {}
    content = obj.get("content")
    parts = []
    if isinstance(content, list):
        for item in content:
            t = item.get("text") if isinstance(item, dict) else None
            parts.append(t if isinstance(t, str) else "")
    err = obj.get("error")
    msg = err.get("message") if isinstance(err, dict) else None
    if msg is None:
        msg = ""
    elif not isinstance(msg, str):
        msg = jsontext.as_text(msg)
    return {"text": "".join(parts), "error_message": msg}


@functools.lru_cache(maxsize=None)
def _reply_udf():
    arrow_type = _arrow_type(REPLY)

    def replies(body: pa.Array) -> pa.Array:
        return _each(_reply_record, arrow_type, body)

    return F.arrow_udf(replies, REPLY).asNondeterministic()


def reply_parts(c) -> Column:
    """Struct of the reply text (content texts joined, untrimmed) and error.message.

    A null or unparsable body counts as an empty object.
    """
    return _reply_udf()(F.col(c) if isinstance(c, str) else c)


REPLY_RESULT = T.StructType([T.StructField("text", T.StringType()), T.StructField("error_message", T.StringType()),
                             T.StructField("object", T.StringType())])
_FENCE = re.compile("```json|```")


def _reply_result_record(body):
    reply = _reply_record(body)
    text = jsontext.encodable(reply["text"]).strip(htmlscan.JS_SPACE)
    parsed = _canonical(_FENCE.sub("", text).strip(htmlscan.JS_SPACE), None)
    return {"text": text, "error_message": reply["error_message"], "object": parsed["json"] if parsed["kind"] == "object" else None}


@functools.lru_cache(maxsize=None)
def _reply_result_udf():
    arrow_type = _arrow_type(REPLY_RESULT)

    def results(body: pa.Array) -> pa.Array:
        return _each(_reply_result_record, arrow_type, body)

    return F.arrow_udf(results, REPLY_RESULT).asNondeterministic()


def reply_result(c) -> Column:
    """Struct of the trimmed reply text, error.message and the JSON ``object`` that the text holds, else null.

    One step reads the reply and the JSON inside it, so a task needs one Python worker for both.
    """
    return _reply_result_udf()(F.col(c) if isinstance(c, str) else c)


def _runs_text(runs):
    if not isinstance(runs, list):
        return ""
    out = []
    for r in runs:
        t = r.get("plain_text") if isinstance(r, dict) else None
        out.append(t if isinstance(t, str) else "" if t is None else jsontext.as_text(t))
    return "".join(out)


# ---------------------------------------------------------------- shingles and MinHash

SHINGLES = T.StructType([T.StructField("sh", T.ArrayType(T.LongType())), T.StructField("mh", T.ArrayType(T.LongType()))])


@functools.lru_cache(maxsize=None)
def _minhash_udf(k: int, num_hashes: int, seed: int):
    import numpy as np
    import xxhash

    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2 ** 63 - 1, size=num_hashes, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2 ** 63 - 1, size=num_hashes, dtype=np.uint64)
    arrow_type = _arrow_type(SHINGLES)

    def one(text):
        # The text is whitespace-normalized, so words are separated by single spaces.
        words = [w for w in text.split(" ") if w] if text else []
        if len(words) < k:
            return None
        hashes = {xxhash.xxh64_intdigest(" ".join(words[i:i + k])) for i in range(len(words) - k + 1)}
        x = np.fromiter(hashes, dtype=np.uint64, count=len(hashes))
        x.sort()
        with np.errstate(over="ignore"):
            mins = (np.multiply.outer(a, x) + b[:, None]).min(axis=1)
        return {"sh": x.view(np.int64).tolist(), "mh": mins.view(np.int64).tolist()}

    def shingle(text: pa.Array) -> pa.Array:
        return _each(one, arrow_type, text)

    return F.arrow_udf(shingle, SHINGLES).asNondeterministic()


def shingle_minhash(c, k: int = 5, num_hashes: int = 40, seed: int = 17) -> Column:
    """Sorted distinct 64-bit hashes of the k-word shingles of a text, and its
    MinHash signature under ``num_hashes`` multiply-add hash functions.
    Null for texts with fewer than k words."""
    return _minhash_udf(k, num_hashes, seed)(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- single values

LEAF = T.StructType([T.StructField("pointer", T.StringType()), T.StructField("kind", T.StringType()),
                     T.StructField("value", T.StringType())])


def _leaves(text):
    """Every leaf of a result's payload with its JSON Pointer; null for text that is not strict JSON."""
    try:
        value = jsontext.loads_strict(text)
    except (ValueError, RecursionError):
        return None
    out, work = [], [("", _payload(value if isinstance(value, dict) else {}))]
    while work:
        at, v = work.pop()
        if isinstance(v, dict) and v:
            work += [(at + "/" + k.replace("~", "~0").replace("/", "~1"), x) for k, x in v.items()]
        elif isinstance(v, list) and v:
            work += [(at + "/" + str(i), x) for i, x in enumerate(v)]
        else:
            out.append({"pointer": at, "kind": jsontext.kind(v),
                        "value": None if v is None or isinstance(v, (dict, list)) else jsontext.as_text(v)})
    return out


@functools.lru_cache(maxsize=None)
def _leaves_udf():
    arrow_type = pa.list_(_arrow_type(LEAF))

    def leaves(text: pa.Array) -> pa.Array:
        return _each(_leaves, arrow_type, text)

    return F.arrow_udf(leaves, T.ArrayType(LEAF)).asNondeterministic()


def payload_leaves(c) -> Column:
    """All single values of a result's payload: pointer, kind and value."""
    return _leaves_udf()(F.col(c) if isinstance(c, str) else c)


def _answer_value(text):
    """(whether to show it, the value) of a stored property in a table answer."""
    value = jsontext.loads_lenient(text)
    if not isinstance(value, dict):
        return True, None
    kind = value.get("type")
    inner = value.get(kind) if isinstance(kind, str) else None
    if kind in ("title", "rich_text"):
        return True, _runs_text(inner)
    if kind in ("url", "number"):
        return True, inner
    if kind in ("select", "date"):
        return inner is not None, inner.get("name" if kind == "select" else "start") if isinstance(inner, dict) else None
    return True, jsontext.dumps(value, js_order=False)


@functools.lru_cache(maxsize=None)
def _answer_udf():
    def one(properties):
        shown = {k: _answer_value(v) for k, v in properties or []}
        return jsontext.dumps({k: v for k, (show, v) in shown.items() if show}, js_order=False)

    def answers(maps: pa.Array) -> pa.Array:
        return _each(one, pa.string(), maps)

    return F.arrow_udf(answers, T.StringType()).asNondeterministic()


def answer_properties(c) -> Column:
    """A row's ``properties`` map as one JSON object of plain values."""
    return _answer_udf()(F.col(c) if isinstance(c, str) else c)
