"""Crawler and quick results: ingest, normalize and render to ordered blocks.

Each crawler output file holds one JSON result.  It is parsed once per row
(``udfs.result_parts``) into typed parts; every rendering rule -- limits,
falsy checks, labels, cuts -- is then a native array expression, so a whole
result renders inside one row and rendering needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs

SOURCE_TAG = "scrapy_smart_spider"
BLOCK_TEXT_LIMIT = 2000
STRING_FIELD_LIMIT = 6000
ARRAY_ITEM_LIMIT = 80
OBJECT_CODE_LIMIT = 2000
OBJECT_ENTRY_LIMIT = 20
OBJECT_ENTRY_TEXT_LIMIT = 400
DEFAULT_QUERY_LABEL = "general extraction"
CALLOUT_ICON = "🕷️"


def ingest_crawl_outputs(outputs: DataFrame) -> DataFrame:
    """Strictly parse each output file; tag readable ones, quarantine the rest with a message."""
    parsed = outputs.select("path", "request_id", udfs.canonical_json("content", SOURCE_TAG).alias("j"))
    ok = F.col("j.error").isNull()
    return parsed.select(
        "path", "request_id",
        F.when(ok, F.lit(SOURCE_TAG)).alias("source"),
        F.col("j.json").alias("json"),
        F.when(~ok, F.concat(F.lit("Cannot read output: "), F.col("j.error"))).alias("error"))


def write_ingested(ingested: DataFrame, results_path: str, quarantine_path: str) -> None:
    """Write readable results keyed by request_id, and unreadable files to a quarantine table."""
    ingested = ingested.cache()
    ingested.filter(F.col("error").isNotNull()).select("path", "request_id", "error") \
        .write.mode("append").parquet(quarantine_path)
    ingested.filter(F.col("error").isNull()).select("request_id", "path", "source", "json") \
        .repartition("request_id").write.mode("append").parquet(results_path)
    ingested.unpersist()


def falsy(text, kind):
    """JavaScript falsiness of a value given as (text, kind) from ``result_parts``."""
    return (text.isNull() | ((kind == "string") & (text == "")) | ((kind == "number") & (text == "0"))
            | ((kind == "boolean") & (text == "false")))


def parsed_results(outputs: DataFrame) -> DataFrame:
    """path, request_id, modified_at and the parsed result ``r`` of strict-JSON files."""
    cols = [c for c in ("path", "request_id", "modified_at") if c in outputs.columns]
    df = outputs.select(*cols, udfs.result_parts("content").alias("r"))
    return df.filter(F.col("r").isNotNull())


def _count(r):
    ic = F.when(r["item_count_kind"] != "null", r["item_count"])
    icc = F.when(r["itemcount_kind"] != "null", r["itemcount"])
    return ic, icc


def normalize_results(outputs: DataFrame) -> DataFrame:
    df = parsed_results(outputs)
    r = F.col("r")
    ic, icc = _count(r)
    as_long = lambda c: c.try_cast("double").try_cast("bigint")
    return df.select(
        "path", "request_id",
        r["title"].alias("title"),
        r["payload"].alias("payload"),
        F.coalesce(r["summary"], r["data_summary"], F.lit("")).alias("body_summary"),
        as_long(F.coalesce(ic, icc)).alias("item_count"),
        F.when(r["page_type_kind"] != "null", r["page_type"]).alias("page_type"),
        as_long(F.when(r["healed_kind"] != "null", r["healed_selectors"])).alias("healed_selectors"),
        F.when(r["scraped_kind"] != "null", r["scraped_at"]).alias("scraped_at"),
    )


def kept_fields(r):
    """Payload entries with a non-falsy value, in display order."""
    return F.filter(r["fields"], lambda f: ~f["falsy"])


def payload_fields(outputs: DataFrame) -> DataFrame:
    df = parsed_results(outputs)
    return df.select("path", F.posexplode(kept_fields(F.col("r"))).alias("pos", "f")).select(
        "path", "pos", F.col("f.key").alias("key"), F.col("f.kind").alias("kind"),
        C.field_label(F.col("f.key")).alias("label"))


def _string_pieces(f, whole=None):
    first = C.cut(f["text"], STRING_FIELD_LIMIT)
    return C.chunks(first if whole is None else F.when(whole, f["text"]).otherwise(first), BLOCK_TEXT_LIMIT)


def _array_items(f, whole=None):
    first = F.slice(f["items"], 1, ARRAY_ITEM_LIMIT)
    items = F.filter(first if whole is None else F.when(whole, f["items"]).otherwise(first), lambda i: ~i["falsy"])
    return F.transform(items, lambda i: C.cut(i["text"], BLOCK_TEXT_LIMIT))


def _object_blocks(f):
    """array<struct<type, text>> for an object field."""
    entries = F.transform(
        F.slice(f["entries"], 1, OBJECT_ENTRY_LIMIT),
        lambda e: F.struct(F.lit("bulleted_list_item").alias("type"),
                           F.concat(e["key"], F.lit(": "), C.cut(e["text"], OBJECT_ENTRY_TEXT_LIMIT)).alias("text")))
    code = F.array(F.struct(F.lit("code").alias("type"), f["pretty"].alias("text")))
    return F.when(F.char_length(f["pretty"]) < OBJECT_CODE_LIMIT, code).otherwise(entries)


def _field_rows(outputs, kind):
    df = parsed_results(outputs)
    return df.select("path", F.explode(F.filter(kept_fields(F.col("r")), lambda f: f["kind"] == kind)).alias("f"))


def string_blocks(outputs: DataFrame) -> DataFrame:
    df = _field_rows(outputs, "string")
    return df.select("path", F.col("f.key").alias("key"), F.posexplode(_string_pieces(F.col("f"))).alias("pos", "text"))


def array_blocks(outputs: DataFrame) -> DataFrame:
    df = _field_rows(outputs, "array")
    return df.select("path", F.col("f.key").alias("key"), F.posexplode(_array_items(F.col("f"))).alias("pos", "text"))


def object_blocks(outputs: DataFrame) -> DataFrame:
    df = _field_rows(outputs, "object")
    return df.select("path", F.col("f.key").alias("key"), F.posexplode(_object_blocks(F.col("f"))).alias("pos", "b")) \
        .select("path", "key", "pos", "b.type", "b.text")


def block(type_, text, icon=None, language=None):
    return F.struct(F.lit(type_).alias("type") if isinstance(type_, str) else type_.alias("type"),
                    C.cut(text, BLOCK_TEXT_LIMIT).alias("text"),
                    (F.lit(icon) if icon is not None else F.lit(None).cast("string")).alias("icon"),
                    (F.lit(language) if language is not None else F.lit(None).cast("string")).alias("language"))


BLOCK_TYPE = "array<struct<type:string,text:string,icon:string,language:string>>"


def _opt(cond, blocks):
    return F.when(cond, F.array(*blocks)).otherwise(F.array().cast(BLOCK_TYPE))


def header_blocks(r, url, query):
    """Callout, optional summary, optional crawl metadata line, divider."""
    q = F.coalesce(F.nullif(query, F.lit("")), F.lit(DEFAULT_QUERY_LABEL))
    callout = block("callout", F.concat(F.lit("🔗 "), F.coalesce(url, F.lit("")), F.lit("\n📋 Query: "), q),
                    icon=CALLOUT_ICON)
    s_text = F.coalesce(r["summary"], r["data_summary"])
    s_kind = F.when(r["summary"].isNotNull(), r["summary_kind"]).otherwise(r["data_summary_kind"])
    has_summary = s_text.isNotNull() & (s_kind == "string")
    summary = _opt(has_summary, [block("heading_2", F.lit("Summary")), block("paragraph", s_text)])
    healed = F.when(falsy(r["healed_selectors"], r["healed_kind"]), F.lit("0")).otherwise(r["healed_selectors"])
    scraped = F.when(falsy(r["scraped_at"], r["scraped_kind"]), F.lit("")).otherwise(r["scraped_at"])
    meta_line = F.concat(F.lit("📄 Page type: "), r["page_type"], F.lit("  |  Self-healed selectors: "), healed,
                         F.lit("  |  Scraped: "), scraped)
    meta = _opt(~falsy(r["page_type"], r["page_type_kind"]), [block("paragraph", meta_line)])
    return F.concat(F.array(callout), summary, meta, F.array(block("divider", F.lit(""))))


def footer_blocks(r):
    ic, icc = _count(r)
    count = F.coalesce(ic, icc)
    return F.concat(_opt(count.isNotNull(), [block("paragraph", F.concat(F.lit("✅ Items extracted: "), count))]),
                    F.array(block("divider", F.lit(""))))


def field_blocks(f, whole=None):
    """Heading and content blocks of one payload field; ``whole`` lifts the limits on text and items."""
    heading = F.array(block("heading_3", C.field_label(f["key"])))
    strings = F.transform(_string_pieces(f, whole), lambda t: block("paragraph", t))
    arrays = F.transform(_array_items(f, whole), lambda t: block("bulleted_list_item", t))
    objects = F.transform(_object_blocks(f), lambda b: block(b["type"], b["text"],
                                                             language=None).withField(
        "language", F.when(b["type"] == "code", F.lit("json"))))
    body = (F.when(f["kind"] == "string", strings)
            .when(f["kind"] == "array", arrays)
            .when(f["kind"] == "object", objects)
            .otherwise(F.array().cast(BLOCK_TYPE)))
    return F.concat(heading, body)


def all_blocks(r, url, query, whole=None):
    """Header, one section per payload field and footer.

    Where the boolean column ``whole`` is true, sections hold all of a text or
    list: article results carry a page's content, which must not be cut.
    """
    fields = F.flatten(F.transform(kept_fields(r), lambda f: field_blocks(f, whole)))
    return F.concat(header_blocks(r, url, query), fields, footer_blocks(r))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redeliveries are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def _framed(outputs, requests):
    reqs = distinct_requests(requests.select("request_id", "url", "query", *[
        c for c in requests.columns if c not in ("request_id", "url", "query")]))
    return parsed_results(outputs).join(reqs.select("request_id", "url", "query"), "request_id")


def frame_blocks(outputs: DataFrame, requests: DataFrame) -> DataFrame:
    df = _framed(outputs, requests)
    r = F.col("r")
    head = df.select("path", F.lit("header").alias("part"),
                     F.posexplode(header_blocks(r, F.col("url"), F.col("query"))).alias("pos", "b"))
    foot = df.select("path", F.lit("footer").alias("part"), F.posexplode(footer_blocks(r)).alias("pos", "b"))
    return head.unionByName(foot).select("path", "part", "pos", "b.type", "b.text", "b.icon")


def render_blocks(outputs: DataFrame, requests: DataFrame) -> DataFrame:
    df = _framed(outputs, requests)
    return df.select("path", F.posexplode(all_blocks(F.col("r"), F.col("url"), F.col("query"))).alias("pos", "b")) \
        .select("path", "pos", "b.type", "b.text", "b.icon", "b.language")


def _outputs(spark, base):
    return tables.read(spark, base, tables.OUTPUTS)


def _requests(spark, base):
    return tables.read(spark, base, tables.REQUESTS)


def run_ingest_crawl_outputs(spark, base):
    """Write readable results keyed by request_id and quarantine the rest; return both."""
    from ..session import scratch_dir
    root = scratch_dir(spark, "ingest_crawl_outputs")
    write_ingested(ingest_crawl_outputs(_outputs(spark, base)), root + "/results", root + "/quarantine")
    ok = spark.read.parquet(root + "/results").select(
        "path", "request_id", "source", "json", F.lit(None).cast("string").alias("error"))
    bad = spark.read.parquet(root + "/quarantine").select(
        "path", "request_id", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("json"),
        "error")
    return ok.unionByName(bad)


def run_normalize_results(spark, base):
    return normalize_results(_outputs(spark, base))


def run_payload_fields(spark, base):
    return payload_fields(_outputs(spark, base))


def run_string_blocks(spark, base):
    return string_blocks(_outputs(spark, base))


def run_array_blocks(spark, base):
    return array_blocks(_outputs(spark, base))


def run_object_blocks(spark, base):
    return object_blocks(_outputs(spark, base))


def run_frame_blocks(spark, base):
    return frame_blocks(_outputs(spark, base), _requests(spark, base))


def run_render_blocks(spark, base):
    return render_blocks(_outputs(spark, base), _requests(spark, base))
