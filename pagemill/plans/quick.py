"""Quick scrapes: stored page -> digest -> prompt -> model (or the free
article extractor) -> result -> workspace page or table row.

The model is a caller-supplied function applied with ``mapInPandas``, so it
is loaded once per task and sees prompts in Arrow batches.  Stored model
replies route each request: a usable reply is parsed into a result, a
credit failure falls back to the free extractor, other failures become the
request's error.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import tables
from ..functions import columns as C
from ..functions import udfs
from ..operators import crawl, pages, replies, results
from ..operators import requests as R
from ..session import scratch_dir
from ..sources import reply_store
from ..sources.workspace_store import PAGE_URL_PREFIX, WorkspaceStore, page_id
from . import deep

NO_EXTRACTOR_NOTE = "No extractor set; used free extractor"
MODEL_MAX_TOKENS = 1000


def quick_requests(requests: DataFrame) -> DataFrame:
    quick = (F.col("tool") == "scrape_quick_to_page") | (
        (F.col("tool") == "scrape_to_table") & F.col("mode").eqNullSafe(F.lit("quick")))
    return R.distinct_requests(requests.filter(quick))


def matched_pages(reqs: DataFrame, snaps: DataFrame, fields) -> DataFrame:
    """Requests joined to the newest snapshot of their url_key, parsed into ``p`` (left join).

    Each page is parsed before the join, so a URL requested many times is
    parsed once, and its HTML is not copied to the requests.
    """
    keyed = reqs.withColumn("url_key", udfs.url_key("url"))
    page = F.when(C.ok_status("http_status"), F.col("html"))
    cur = crawl.current_for(snaps.select(*crawl.SNAPSHOT_COLUMNS), keyed).select(
        "url_key", "snap_id", "http_status", udfs.scan_page("url", page, fields).alias("p"))
    return keyed.join(cur, "url_key", "left")


def prompt_column(url, query, digest):
    q = F.coalesce(F.nullif(query, F.lit("")), F.lit(R.QUICK_DEFAULT_QUERY))
    return F.concat(F.lit("URL: "), url, F.lit("\nUSER REQUEST: "), q, F.lit("\n\nWEBSITE CONTENT:\n"), digest)


def build_prompts(requests: DataFrame, snaps: DataFrame) -> DataFrame:
    reqs = quick_requests(requests.filter(C.non_empty("url"))).select("request_id", "url", "query")
    df = matched_pages(reqs, snaps, pages.DIGEST_FIELDS).filter(C.ok_status("http_status"))
    return df.select("request_id", "snap_id",
                     prompt_column(F.col("url"), F.col("query"), pages.digest_column(F.col("p"))).alias("prompt"))


# ------------------------------------------------------------------ extractors

def digest_extractor(prompts: pd.Series) -> pd.DataFrame:
    """A model stand-in that reads the digest in a prompt.

    It returns, in the quick-result shape, the page title, the text as
    content, the links as items and the first 200 characters of text as
    summary.  Real deployments pass their own model function instead.
    """
    statuses, bodies = [], []
    for prompt in prompts:
        text = prompt or ""
        title = _section(text, "TITLE: ", "\n")
        content = _section(text, "TEXT CONTENT:\n", "\n\nLINKS:\n")
        links = [l for l in _section(text, "LINKS:\n", "\n\nIMAGES:\n").split("\n") if l]
        result = {"success": True, "title": title, "extracted": {"content": content, "links": links},
                  "summary": content[:200], "itemCount": len(links)}
        statuses.append(200)
        bodies.append(json.dumps(result, ensure_ascii=False))
    return pd.DataFrame({"status": statuses, "body": bodies})


def _section(text, start, end):
    i = text.find(start)
    if i < 0:
        return ""
    i += len(start)
    j = text.find(end, i)
    return text[i:] if j < 0 else text[i:j]


EXTRACTOR_OUT = T.StructType([T.StructField("request_id", T.StringType()), T.StructField("status", T.IntegerType()),
                              T.StructField("body", T.StringType())])


def run_extractor(prompts: DataFrame, extractor: Callable[[pd.Series], pd.DataFrame] = digest_extractor,
                  factory: Callable[[], Callable[[pd.Series], pd.DataFrame]] | None = None) -> DataFrame:
    """Apply an extraction model to every prompt: request_id, status, body.

    ``extractor`` maps a Series of prompts to a DataFrame with ``status`` and
    ``body`` (the quick-result JSON, at most ``MODEL_MAX_TOKENS`` tokens).
    With ``factory``, the model is built once per task instead of shipped.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory() if factory is not None else extractor
        for b in batches:
            out = model(b["prompt"])
            yield pd.DataFrame({"request_id": b["request_id"].values, "status": out["status"].astype("int32").values,
                                "body": out["body"].values})

    return prompts.select("request_id", "prompt").mapInPandas(apply, EXTRACTOR_OUT)


# ------------------------------------------------------------------ routing

def quick_results(reqs: DataFrame, snaps: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Per quick request: result JSON text, its source, note and error.

    The last stored reply decides the route; a request without a usable
    reply, or whose reply failed for lack of credit, gets the free article
    extractor's result from its stored page.
    """
    df = matched_pages(reqs, snaps, pages.ARTICLE_FIELDS)
    outcomes = replies.last_outcomes(model_replies).select("request_id", "route", "note", F.col("error").alias("model_error"), "result")
    df = df.join(outcomes, "request_id", "left")
    art = pages.article_columns(F.col("p"), F.col("url"))
    article_json = F.to_json(F.struct(art["success"].alias("success"), art["title"].alias("title"),
                                      art["extracted"].alias("extracted"), art["summary"].alias("summary"),
                                      art["item_count"].alias("itemCount"), art["model"].alias("model")),
                             {"ignoreNullFields": "false"})
    fetched = C.ok_status(F.col("http_status"))
    fetch_error = F.when(F.col("snap_id").isNull(), F.lit("Fetch failed: no stored snapshot for this URL")) \
        .when(~fetched, F.concat(F.lit("Fetch failed: HTTP "), F.col("http_status").cast("string")))
    use_model = (F.col("route") == "model") & F.col("result").isNotNull()
    failed = F.col("route") == "failed"
    error = F.coalesce(fetch_error, F.when(failed, F.col("model_error")))
    note = F.when(F.col("route") == "fallback", F.col("note")).when(F.col("route").isNull(), F.lit(NO_EXTRACTOR_NOTE))
    return df.select(
        *[c for c in reqs.columns],
        F.when(error.isNull(), F.when(use_model, F.col("result")).otherwise(article_json)).alias("result_json"),
        F.when(error.isNull(), F.when(use_model, F.lit("model")).otherwise(F.lit("readability"))).alias("source"),
        F.when(error.isNull(), note).alias("note"),
        error.alias("error"))


QUICK_RECEIPT = ["request_id", "ws_page_id", "page_url", "title", "summary", "item_count", "source", "note", "error"]


def quick_scrape_to_pages(requests: DataFrame, snaps: DataFrame, model_replies: DataFrame,
                          store: WorkspaceStore | None = None) -> DataFrame:
    reqs = R.distinct_requests(requests.filter(F.col("tool") == "scrape_quick_to_page")).select(
        "request_id", "url", "query", "parent_page_id", "title")
    invalid = reqs.filter(~C.non_empty("url") | ~C.non_empty("parent_page_id")) \
        .select("request_id", F.lit("url and parent_page_id are required").alias("error"))
    res = quick_results(reqs.filter(C.non_empty("url") & C.non_empty("parent_page_id")), snaps, model_replies)
    res = res.withColumn("r", udfs.result_parts("result_json"))
    r = F.col("r")
    cols = deep.receipt_columns(r, F.col("title"), F.col("url"))
    ok = F.col("error").isNull()
    pid = page_id(F.col("request_id"))
    out = res.select(
        "request_id", "url", "query", "parent_page_id", "r", "source", "note", "error",
        F.when(ok, pid).alias("ws_page_id"),
        F.when(ok, F.concat(F.lit(PAGE_URL_PREFIX), pid)).alias("page_url"),
        F.when(ok, cols["title"]).alias("title"), F.when(ok, cols["summary"]).alias("summary"),
        F.when(ok, F.coalesce(results._count(r)[0], results._count(r)[1]).try_cast("double").try_cast("bigint"))
        .alias("item_count"))
    if store is not None:
        out = out.cache()
        good = out.filter(ok)
        page_rows = good.select("ws_page_id", "request_id", "page_url", F.lit("page_id").alias("parent_type"),
                                F.col("parent_page_id").alias("parent_id"), F.lit("title").alias("title_property"),
                                C.cut("title", deep.TITLE_LIMIT).alias("title"))
        blocks = good.select("ws_page_id", F.posexplode(results.all_blocks(r, F.col("url"), F.col("query"), F.col("source") == "readability"))
                             .alias("pos", "b")).select("ws_page_id", "pos", "b.type", "b.text", "b.icon", "b.language")
        store.write(page_rows, blocks)
        store.write_rejected(invalid.union(out.filter(~ok).select("request_id", "error")))
    receipts = out.select(*QUICK_RECEIPT)
    empty = {c: F.lit(None).cast(receipts.schema[c].dataType) for c in QUICK_RECEIPT if c not in ("request_id", "error")}
    receipts = receipts.unionByName(invalid.select("request_id", *[v.alias(k) for k, v in empty.items()], "error"))
    if store is not None:
        written = store.write_receipts(receipts)
        out.unpersist()
        return written
    return receipts


def _table_cells(requests: DataFrame, snaps: DataFrame, model_replies: DataFrame, outputs: DataFrame,
                 schemas: DataFrame) -> DataFrame:
    """Table-scrape requests of both routes with their parsed result and the cells they fill."""
    reqs = deep.table_requests(requests)
    quick = quick_results(reqs.filter("route = 'quick'").drop("route"), snaps, model_replies).filter(F.col("error").isNull()) \
        .withColumn("route", F.lit("quick")).select(*reqs.columns, udfs.result_parts("result_json").alias("r"))
    crawled = deep.deep_results(reqs.filter("route = 'deep'"), outputs).filter(F.col("r").isNotNull()).select(*reqs.columns, "r")
    return deep.table_cells(quick.unionByName(crawled), schemas)


def scrape_to_table_rows(requests: DataFrame, snaps: DataFrame, model_replies: DataFrame, outputs: DataFrame,
                         schemas: DataFrame) -> DataFrame:
    """One row per table-scrape request and filled column, by the quick or deep route.

    Deep requests take their crawler output file; quick ones the model or
    free-extractor result.  Both routes are unioned before the column
    mapping, which is read once per table from its declared schema.
    """
    return deep.exploded_cells(_table_cells(requests, snaps, model_replies, outputs, schemas))


def write_table_rows(requests: DataFrame, snaps: DataFrame, model_replies: DataFrame, outputs: DataFrame,
                     schemas: DataFrame, root: str) -> DataFrame:
    """Append one row per table-scrape request and its body under ``root``; return the receipts."""
    return deep.write_cells(_table_cells(requests, snaps, model_replies, outputs, schemas),
                            deep.unknown_tables(deep.table_requests(requests), schemas), root)


def _t(spark, base, name):
    return tables.read(spark, base, name)


def run_build_prompts(spark, base):
    return build_prompts(_t(spark, base, tables.REQUESTS), _t(spark, base, tables.SNAPSHOTS))


def run_run_extractor(spark, base):
    """Ask the model every different prompt once; replies are kept under the checkpoint folder."""
    prompts = build_prompts(_t(spark, base, tables.REQUESTS), _t(spark, base, tables.SNAPSHOTS))
    return reply_store.replies(prompts, scratch_dir(spark, "model_replies") + "/replies", run_extractor)


def run_quick_scrape_to_pages(spark, base):
    """Write each accepted request's page and blocks to a workspace store; return the receipts."""
    store = WorkspaceStore(spark, scratch_dir(spark, "quick_scrape_to_pages"))
    return quick_scrape_to_pages(_t(spark, base, tables.REQUESTS), _t(spark, base, tables.SNAPSHOTS),
                                 _t(spark, base, tables.REPLIES), store)


def run_scrape_to_table_rows(spark, base):
    """Append the rows and their bodies under the checkpoint folder; return the filled cells as written."""
    root = scratch_dir(spark, "scrape_to_table_rows")
    write_table_rows(_t(spark, base, tables.REQUESTS), _t(spark, base, tables.SNAPSHOTS),
                     _t(spark, base, tables.REPLIES), _t(spark, base, tables.OUTPUTS),
                     _t(spark, base, tables.DB_SCHEMAS), root)
    return deep.exploded_cells(deep.table_log(spark, root).read("rows"))
