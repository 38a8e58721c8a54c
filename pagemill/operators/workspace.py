"""Workspace pages and blocks: delivery batches, previews, body statistics,
the page hierarchy, get-page answers, appends and text pages.

Block order inside a page is ``pos``.  One shared page can hold a large
share of all blocks, so ranks over a page's blocks are computed in two
levels (see ``rank_in_group``) instead of one window over the whole
page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from . import requests as R

BATCH_SIZE = 100
PREVIEW_BLOCKS = 50
PREVIEW_CHARS = 3000
LINE_LIMIT = 200
BLOCK_TEXT_LIMIT = 2000
TITLE_PROPERTIES = ("title", "Name")


def rank_in_group(df: DataFrame, group: str, order: str, bucket_width: int = 1024) -> DataFrame:
    """Add ``rank``: the 0-based position of each row in its group ordered by ``order``.

    The integer order column is cut into buckets of ``bucket_width``; rows are
    counted per (group, bucket), bucket offsets come from a window over those
    small counts, and rows are ranked only within their bucket.  No task
    ever sorts a whole group, however large one group is.  Equal order
    values are ranked in arbitrary order.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket")
    df = df.withColumn("_bucket", b)
    counts = df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local = Window.partitionBy(group, "_bucket").orderBy(order)
    ranked = df.withColumn("_local", F.row_number().over(local) - 1)
    return ranked.join(offsets, [group, "_bucket"]).withColumn("rank", (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_bucket", "_offset", "_local")


def sum_before_in_group(df: DataFrame, group: str, bucket, order, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the row's group.

    Rows are ordered by ``bucket`` (a coarse, monotone key such as a day),
    then by the ``order`` columns.  Sums per (group, bucket) are small and
    give each bucket's offset through a window over buckets; the running
    sum is then taken only within a (group, bucket).  A group holding a
    large share of all rows is thus spread over as many tasks as it has
    buckets.
    """
    df = df.withColumn("_bucket", bucket)
    totals = df.groupBy(group, "_bucket").agg(F.sum(value).alias("_t"))
    prior = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(prior), F.lit(0))).drop("_t")
    local = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    return df.join(offsets, [group, "_bucket"]).withColumn(out, F.col("_offset") + F.col("_local")) \
        .drop("_bucket", "_offset", "_local")


def block_batches(blocks: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    ranked = rank_in_group(blocks.select("ws_page_id", "pos"), "ws_page_id", "pos")
    df = ranked.withColumn("batch_no", F.floor(F.col("rank") / F.lit(size)).cast("int"))
    return df.groupBy("ws_page_id", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_blocks"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))


def page_title(pages: DataFrame):
    return F.when(F.col("title_property").isin(*TITLE_PROPERTIES), F.coalesce(F.col("title"), F.lit(""))) \
        .otherwise(F.lit(""))


def first_blocks(blocks: DataFrame, n: int = PREVIEW_BLOCKS) -> DataFrame:
    """``ws_page_id`` and ``b``, its first ``n`` blocks in order as ``(rn, text)``."""
    w = Window.partitionBy("ws_page_id").orderBy("pos")
    first = blocks.select("ws_page_id", "pos", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    return first.groupBy("ws_page_id").agg(F.array_sort(F.collect_list(F.struct("rn", "text"))).alias("b"))


def previews(blocks: DataFrame, n: int = PREVIEW_BLOCKS, chars: int = PREVIEW_CHARS) -> DataFrame:
    """ws_page_id, content_preview: the first ``n`` blocks' text joined by newlines, cut.

    ``row_number() <= n`` is planned as a group limit applied before the
    shuffle, so a page with very many blocks still moves only ``n`` rows per
    map task.
    """
    return first_blocks(blocks, n).select("ws_page_id", C.cut(F.array_join(F.transform("b", lambda x: x["text"]), "\n"), chars)
                      .alias("content_preview"))


def workspace_page_previews(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    p = pages.select("ws_page_id", "page_url", page_title(pages).alias("title"))
    return p.join(previews(blocks), "ws_page_id", "left").select(
        "ws_page_id", "page_url", "title", F.coalesce("content_preview", F.lit("")).alias("content_preview"))


def page_block_stats(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Block count, characters, last position, gaps and per-type counts of each page.

    One pass over the blocks: counts per (page, type) are aggregated first
    (partially, before the shuffle, so a page holding a large share of all
    blocks sends one row per type and map task), then rolled up per page.
    """
    per_type = blocks.groupBy("ws_page_id", "type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("chars"),
        F.max("pos").alias("top"))
    stats = per_type.groupBy("ws_page_id").agg(
        F.sum("n").alias("n_blocks"), F.sum("chars").alias("n_chars"), F.max("top").alias("max_pos"),
        F.map_from_entries(F.collect_list(F.struct("type", "n"))).alias("n_by_type"))
    df = pages.select("ws_page_id").join(stats, "ws_page_id", "left")
    n = F.coalesce("n_blocks", F.lit(0)).cast("long")
    return df.select(
        "ws_page_id", n.alias("n_blocks"), F.coalesce("n_chars", F.lit(0)).cast("long").alias("n_chars"), "max_pos",
        F.coalesce(F.col("max_pos") + 1 != n, F.lit(False)).alias("has_gaps"),
        F.coalesce("n_by_type", F.create_map().cast("map<string,bigint>")).alias("n_by_type"))


def workspace_tree(pages: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Topmost ancestor page and depth of every page, by pointer jumping.

    Each round replaces every page's pointer by its pointer's pointer and
    adds the distances, so a chain of length d resolves in log2(d) rounds,
    each a single equi-join.  Pointers still unresolved after the chains
    are exhausted lie on (or lead into) a parent cycle and get nulls.
    """
    spark = pages.sparkSession
    from ..session import scratch_dir
    spark.sparkContext.setCheckpointDir(scratch_dir(spark, "workspace_tree"))
    p = pages.select("ws_page_id", "parent_type", "parent_id")
    ids = p.select(F.col("ws_page_id").alias("parent_id"))
    has_parent = p.filter(F.col("parent_type") == "page_id").join(ids, "parent_id", "left_semi") \
        .select("ws_page_id", F.col("parent_id").alias("jump"))
    state = p.select("ws_page_id").join(has_parent, "ws_page_id", "left").select(
        "ws_page_id",
        F.coalesce("jump", "ws_page_id").alias("jump"),
        F.when(F.col("jump").isNull(), 0).otherwise(1).alias("dist"),
        F.col("jump").isNull().alias("done")).checkpoint()
    roots = state.filter("done").select(F.col("ws_page_id").alias("jump"))
    state = state.join(roots.withColumn("_r", F.lit(True)), "jump", "left").select(
        "ws_page_id", "jump", "dist", F.coalesce("_r", F.lit(False)).alias("done")).checkpoint()
    n = state.count()
    for _ in range(max_rounds):
        # Pages still walking with a distance above the page count are on a cycle.
        if state.filter(~F.col("done") & (F.col("dist") <= n)).limit(1).count() == 0:
            break
        t = state.select(F.col("ws_page_id").alias("jump"), F.col("jump").alias("j2"), F.col("dist").alias("d2"),
                         F.col("done").alias("done2"))
        state = state.join(t, "jump", "left").select(
            "ws_page_id",
            F.when(F.col("done"), F.col("jump")).otherwise(F.col("j2")).alias("jump"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("d2")).alias("dist"),
            (F.col("done") | F.col("done2")).alias("done")).checkpoint()
    info = p.select(F.col("ws_page_id").alias("root_id"), F.col("parent_type").alias("root_parent_type"),
                    F.col("parent_id").alias("root_parent_id"))
    res = state.select("ws_page_id", F.when(F.col("done"), F.col("jump")).alias("root_id"),
                       F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))
    return res.join(info, "root_id", "left").select("ws_page_id", "root_id", "depth", "root_parent_type",
                                                   "root_parent_id")


def get_page_previews(requests: DataFrame, pages: DataFrame, blocks: DataFrame) -> DataFrame:
    reqs = R.distinct_requests(requests.filter((F.col("tool") == "get_page") & C.non_empty("page_id"))) \
        .select("request_id", F.col("page_id").alias("ws_page_id"))
    # Only the requested pages' blocks are ranked and joined into previews.
    asked = reqs.select("ws_page_id")
    pv = workspace_page_previews(pages.join(asked, "ws_page_id", "left_semi"),
                                 blocks.join(asked, "ws_page_id", "left_semi")).withColumn("_found", F.lit(True))
    df = reqs.join(pv, "ws_page_id", "left")
    found = F.col("_found").isNotNull()
    return df.select(
        "request_id", F.when(found, F.col("ws_page_id")).alias("ws_page_id"), "page_url", "title", "content_preview",
        F.when(~found, F.concat(F.lit("Page not found: "), F.col("ws_page_id"))).alias("error"))


def rejected_get_pages(requests: DataFrame) -> DataFrame:
    df = R.distinct_requests(requests.filter(F.col("tool") == "get_page"))
    return df.filter(~C.non_empty("page_id")).select("request_id", F.lit("page_id is required").alias("error"))


def _line_blocks(content):
    return C.text_lines(content, LINE_LIMIT, BLOCK_TEXT_LIMIT)


def append_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Append requests with a validation error column (null when accepted)."""
    reqs = R.distinct_requests(requests.filter(F.col("tool") == "append_blocks"))
    known = pages.select(F.col("ws_page_id").alias("page_id"), F.lit(True).alias("_known"))
    df = reqs.join(known, "page_id", "left")
    missing = ~C.non_empty("page_id") | ~C.non_empty("content")
    err = F.when(missing, F.lit("page_id and content are required")) \
        .when(F.col("_known").isNull(), F.concat(F.lit("Page not found: "), F.col("page_id")))
    return df.withColumn("error", err).drop("_known")


def append_text_blocks(requests: DataFrame, pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """New paragraph blocks placed after each page's last block, requests in arrival order.

    The first position per page comes from a partial-aggregated max(pos);
    later requests continue after earlier ones through a running sum of
    piece counts per page, ordered by (received_at, request_id).
    """
    ok = append_requests(requests, pages).filter(F.col("error").isNull()) \
        .select("request_id", F.col("page_id").alias("ws_page_id"), "received_at",
                _line_blocks(F.col("content")).alias("pieces")) \
        .withColumn("appended", F.size("pieces").cast("int"))
    # Offsets are computed on narrow rows; one page may get a large share of all appends.
    counts = ok.select("request_id", "ws_page_id", "received_at", "appended")
    day = F.floor(F.unix_micros("received_at") / F.lit(86400 * 10 ** 6))
    before = sum_before_in_group(counts, "ws_page_id", day, ["received_at", "request_id"], "appended", "before")
    last = blocks.join(counts.select("ws_page_id"), "ws_page_id", "left_semi") \
        .groupBy("ws_page_id").agg((F.max("pos") + 1).alias("start"))
    first = before.join(last, "ws_page_id", "left").select(
        "request_id", (F.coalesce("start", F.lit(0)) + F.col("before")).alias("first"))
    df = ok.join(first, "request_id")
    return df.select("request_id", "ws_page_id", "appended", "first", F.posexplode("pieces").alias("i", "text")) \
        .select("request_id", "ws_page_id", (F.col("first") + F.col("i")).cast("int").alias("pos"), "text", "appended")


def text_page_requests(requests: DataFrame) -> DataFrame:
    reqs = R.distinct_requests(requests.filter(F.col("tool") == "create_page"))
    err = F.when(~C.non_empty("parent_page_id") | ~C.non_empty("title"), F.lit("parent_page_id and title are required"))
    return reqs.withColumn("error", err)


def text_to_pages(requests: DataFrame) -> DataFrame:
    ok = text_page_requests(requests).filter(F.col("error").isNull() & F.col("content").isNotNull())
    return ok.select("request_id", F.posexplode(_line_blocks(F.col("content"))).alias("pos", "text"))


def workspace_markdown(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every workspace page with all its blocks as one Markdown document."""
    text, kind = F.coalesce("text", F.lit("")), F.col("type")
    quote = F.concat(F.lit("> "), F.coalesce(F.concat("icon", F.lit(" ")), F.lit("")), F.replace(text, F.lit("\n"), F.lit("\n> ")))
    part = (F.when(kind == "heading_2", F.concat(F.lit("## "), text)).when(kind == "heading_3", F.concat(F.lit("### "), text))
            .when(kind == "bulleted_list_item", F.concat(F.lit("- "), text)).when(kind == "callout", quote)
            .when(kind == "code", F.concat(F.lit("```"), F.coalesce("language", F.lit("")), F.lit("\n"), text, F.lit("\n```")))
            .when(kind == "divider", F.lit("---")).otherwise(text))
    body = blocks.dropDuplicates(["ws_page_id", "pos"]).groupBy("ws_page_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", part.alias("part")))).alias("parts"))
    head = F.array(F.concat(F.lit("# "), F.coalesce("title", F.lit(""))))
    rest = F.coalesce(F.transform("parts", lambda p: p["part"]), F.array().cast("array<string>"))
    return pages.join(body, "ws_page_id", "left").select("ws_page_id", F.array_join(F.concat(head, rest), "\n\n").alias("markdown"))


def _t(spark, base, name):
    return tables.read(spark, base, name)


def run_workspace_markdown(spark, base):
    return workspace_markdown(_t(spark, base, tables.WS_PAGES), _t(spark, base, tables.WS_BLOCKS))


def run_block_batches(spark, base):
    return block_batches(_t(spark, base, tables.WS_BLOCKS))


def run_workspace_page_previews(spark, base):
    return workspace_page_previews(_t(spark, base, tables.WS_PAGES), _t(spark, base, tables.WS_BLOCKS))


def run_page_block_stats(spark, base):
    return page_block_stats(_t(spark, base, tables.WS_PAGES), _t(spark, base, tables.WS_BLOCKS))


def run_workspace_tree(spark, base):
    return workspace_tree(_t(spark, base, tables.WS_PAGES))


def run_get_page_previews(spark, base):
    """Quarantine get-page requests without a page id; answer the others."""
    from ..session import scratch_dir
    requests = _t(spark, base, tables.REQUESTS)
    rejected_get_pages(requests).write.mode("append").parquet(scratch_dir(spark, "get_page_previews") + "/quarantine")
    return get_page_previews(requests, _t(spark, base, tables.WS_PAGES), _t(spark, base, tables.WS_BLOCKS))


def append_to_store(requests: DataFrame, store) -> None:
    """Add append requests to the pages of a ``WorkspaceStore``, where every later read finds them.

    Rejected requests go to the store's quarantine.  Requests that were
    applied before are skipped, so a rerun appends nothing twice.
    """
    requests = requests.filter(F.col("tool") == "append_blocks")
    asked = requests.select(F.col("page_id").alias("ws_page_id"))
    done = store.appends(near=asked)
    if done is not None:
        requests = requests.join(done.select("request_id"), "request_id", "left_anti")
    pages = store.pages(near=asked)
    store.write_rejected(append_requests(requests, pages).filter(F.col("error").isNotNull()).select("request_id", "error"))
    new = append_text_blocks(requests, pages, store.blocks(near=asked)).cache()
    none = F.lit(None).cast("string")
    times = R.distinct_requests(requests).select("request_id", "received_at")
    store.append(new.select("request_id", "ws_page_id", "appended").distinct().join(times, "request_id"),
                 new.select("request_id", "ws_page_id", "pos", F.lit("paragraph").alias("type"), "text", none.alias("icon"),
                            none.alias("language")))
    new.unpersist()


def page_reads_after_appends(requests: DataFrame, store) -> DataFrame:
    """Answer get-page requests with the page as it stood when they arrived.

    Appends and reads form one log per page, ordered by arrival.  How much of a
    page a read sees follows from the number of blocks appended before it,
    summed by day first, so a page that gets most requests is spread over many
    tasks.  Blocks are only ever added at the end: what a read shows is the
    start of the page as it stands now.
    """
    asked = R.distinct_requests(requests.filter((F.col("tool") == "get_page") & C.non_empty("page_id"))) \
        .select("request_id", F.col("page_id").alias("ws_page_id"), "received_at", F.lit(0).alias("appended"))
    appends = store.appends(near=asked)
    events = asked.withColumn("read", F.lit(True))
    if appends is not None:
        events = events.unionByName(appends.withColumn("read", F.lit(False)))
    day = F.floor(F.unix_micros("received_at") / F.lit(86400 * 10 ** 6))
    reads = sum_before_in_group(events, "ws_page_id", day, ["received_at", "request_id"], "appended", "n_appended").filter("read")
    blocks = store.blocks(near=asked).join(asked.select("ws_page_id"), "ws_page_id", "left_semi")
    stored = blocks.filter("request_id IS NULL").groupBy("ws_page_id").agg(F.count("*").alias("n_stored"))
    first = first_blocks(blocks).select("ws_page_id", F.transform("b", lambda x: C.cut(x["text"], PREVIEW_CHARS)).alias("texts"))
    known = store.pages(near=asked).select("ws_page_id").join(stored, "ws_page_id", "left").join(first, "ws_page_id", "left") \
        .withColumn("known", F.lit(True))
    seen = F.col("n_appended") + F.coalesce("n_stored", F.lit(0))
    shown = F.array_join(F.slice("texts", 1, F.least(seen, F.lit(PREVIEW_BLOCKS)).cast("int")), "\n")
    only = lambda c: F.when(F.col("known"), c)
    return reads.join(known, "ws_page_id", "left").select(
        "request_id", only(F.col("ws_page_id")).alias("ws_page_id"), only(seen).cast("long").alias("n_blocks"),
        only(F.col("n_appended")).cast("long").alias("n_appended"),
        only(F.coalesce(C.cut(shown, PREVIEW_CHARS), F.lit(""))).alias("content_preview"),
        F.when(F.col("known").isNull(), F.concat(F.lit("Page not found: "), F.col("ws_page_id"))).alias("error"))


def _stored_workspace(spark, base, job: str):
    """A store that stands on the stored workspace tables and keeps its additions in a folder of its own."""
    from ..session import scratch_dir
    from ..sources.workspace_store import WorkspaceStore
    return WorkspaceStore(spark, scratch_dir(spark, job), _t(spark, base, tables.WS_PAGES), _t(spark, base, tables.WS_BLOCKS))


def run_append_text_blocks(spark, base):
    """Append to the stored workspace; return the added blocks as they stand on their pages."""
    store = _stored_workspace(spark, base, "append_text_blocks")
    append_to_store(_t(spark, base, tables.REQUESTS), store)
    return store.blocks().filter(F.col("request_id").isNotNull()).join(store.appends().select("request_id", "appended"), "request_id") \
        .select("request_id", "ws_page_id", "pos", "text", "appended")


def run_page_reads_after_appends(spark, base):
    store = _stored_workspace(spark, base, "page_reads_after_appends")
    requests = _t(spark, base, tables.REQUESTS)
    append_to_store(requests, store)
    return page_reads_after_appends(requests, store)


def run_text_to_pages(spark, base):
    """Write a page per accepted create-page request with its paragraph blocks; return the written blocks."""
    from ..session import scratch_dir
    from ..streaming import text_pages
    root = scratch_dir(spark, "text_to_pages")
    requests = _t(spark, base, tables.REQUESTS).filter(F.col("tool") == "create_page")
    text_pages.write_batch(requests, text_pages.WorkspaceStore(spark, root + "/workspace"), root + "/quarantine")
    return text_pages.written_blocks(spark, root)


# Reference SQL (DuckDB, one view per stored table) stating what the jobs
# above return; the tests compare each job with its statement.

WORKSPACE_MARKDOWN_SQL = r"""
WITH b AS (SELECT DISTINCT ws_page_id, pos, type, coalesce(text, '') AS t, icon, coalesce(language, '') AS lang FROM workspace_blocks),
parts AS (SELECT ws_page_id, string_agg(CASE type
    WHEN 'heading_2' THEN '## ' || t WHEN 'heading_3' THEN '### ' || t WHEN 'bulleted_list_item' THEN '- ' || t
    WHEN 'callout' THEN '> ' || coalesce(icon || ' ', '') || replace(t, chr(10), chr(10) || '> ')
    WHEN 'code' THEN '```' || lang || chr(10) || t || chr(10) || '```' WHEN 'divider' THEN '---' ELSE t END,
    chr(10) || chr(10) ORDER BY pos) AS body FROM b GROUP BY ws_page_id)
SELECT p.ws_page_id, '# ' || coalesce(p.title, '') || coalesce(chr(10) || chr(10) || parts.body, '') AS markdown
FROM workspace_pages p LEFT JOIN parts USING (ws_page_id)
"""

CREATE_PAGE_RECEIPTS_SQL = r"""
SELECT DISTINCT request_id,
       CASE WHEN ok THEN CAST(least(200, len(list_filter(string_split_regex(coalesce(content, ''), '\n+'), lambda x: x <> ''))) AS INTEGER) END AS n_blocks,
       CASE WHEN NOT ok THEN 'parent_page_id and title are required' END AS error
FROM (SELECT *, coalesce(parent_page_id, '') <> '' AND coalesce(title, '') <> '' AS ok FROM scrape_requests WHERE tool = 'create_page')
"""

BLOCK_BATCHES_SQL = r"""
WITH ranked AS (SELECT ws_page_id, pos, row_number() OVER (PARTITION BY ws_page_id ORDER BY pos) - 1 AS rk
                FROM workspace_blocks)
SELECT ws_page_id, CAST(rk // 100 AS INTEGER) AS batch_no, CAST(count(*) AS INTEGER) AS n_blocks,
       min(pos) AS first_pos, max(pos) AS last_pos
FROM ranked GROUP BY 1, 2
"""

WORKSPACE_PAGE_PREVIEWS_SQL = r"""
WITH b AS (SELECT ws_page_id, coalesce(text, '') AS text,
                  row_number() OVER (PARTITION BY ws_page_id ORDER BY pos) AS rn FROM workspace_blocks),
pv AS (SELECT ws_page_id, substr(string_agg(text, chr(10) ORDER BY rn), 1, 3000) AS content_preview
       FROM b WHERE rn <= 50 GROUP BY ws_page_id)
SELECT p.ws_page_id, p.page_url,
       CASE WHEN p.title_property IN ('title', 'Name') THEN coalesce(p.title, '') ELSE '' END AS title,
       coalesce(pv.content_preview, '') AS content_preview
FROM workspace_pages p LEFT JOIN pv USING (ws_page_id)
"""

PAGE_BLOCK_STATS_SQL = r"""
WITH s AS (SELECT ws_page_id, count(*) AS n_blocks, sum(coalesce(length(text), 0)) AS n_chars, max(pos) AS max_pos
           FROM workspace_blocks GROUP BY 1),
t AS (SELECT ws_page_id, map_from_entries(list((type, n))) AS n_by_type
      FROM (SELECT ws_page_id, type, count(*) AS n FROM workspace_blocks GROUP BY 1, 2) GROUP BY 1)
SELECT p.ws_page_id, coalesce(s.n_blocks, 0) AS n_blocks, CAST(coalesce(s.n_chars, 0) AS BIGINT) AS n_chars,
       s.max_pos, coalesce(s.max_pos + 1 <> s.n_blocks, false) AS has_gaps,
       coalesce(t.n_by_type, MAP {}) AS n_by_type
FROM workspace_pages p LEFT JOIN s USING (ws_page_id) LEFT JOIN t USING (ws_page_id)
"""

GET_PAGE_PREVIEWS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, page_id FROM scrape_requests
           WHERE tool = 'get_page' AND coalesce(page_id, '') <> ''),
pv AS (""" + WORKSPACE_PAGE_PREVIEWS_SQL + r""")
SELECT r.request_id, pv.ws_page_id, pv.page_url, pv.title, pv.content_preview,
       CASE WHEN pv.ws_page_id IS NULL THEN 'Page not found: ' || r.page_id END AS error
FROM r LEFT JOIN pv ON pv.ws_page_id = r.page_id
"""

TEXT_TO_PAGES_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, parent_page_id, title, content FROM scrape_requests WHERE tool = 'create_page'),
pieces AS (SELECT request_id, list_filter(string_split_regex(content, '\n+'), lambda x: x <> '') AS p FROM r
           WHERE coalesce(parent_page_id, '') <> '' AND coalesce(title, '') <> '' AND content IS NOT NULL)
SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, substr(p[i], 1, 2000) AS text
FROM (SELECT request_id, p, unnest(generate_series(1, least(len(p), 200))) AS i FROM pieces)
"""

APPEND_TEXT_BLOCKS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, page_id, content, received_at FROM scrape_requests WHERE tool = 'append_blocks'),
ok AS (SELECT * FROM r WHERE coalesce(page_id, '') <> '' AND coalesce(content, '') <> ''
       AND page_id IN (SELECT ws_page_id FROM workspace_pages)),
pieces AS (SELECT request_id, page_id AS ws_page_id, received_at,
                  list_slice(list_filter(string_split_regex(content, '\n+'), lambda x: x <> ''), 1, 200) AS p FROM ok),
numbered AS (SELECT *, CAST(len(p) AS INTEGER) AS appended,
                    coalesce(sum(len(p)) OVER (PARTITION BY ws_page_id ORDER BY received_at, request_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
             FROM pieces),
last AS (SELECT ws_page_id, max(pos) + 1 AS start FROM workspace_blocks GROUP BY ws_page_id)
SELECT n.request_id, n.ws_page_id, CAST(coalesce(l.start, 0) + n.before + n.i - 1 AS INTEGER) AS pos,
       substr(n.p[n.i], 1, 2000) AS text, n.appended
FROM (SELECT *, unnest(generate_series(1, len(p))) AS i FROM numbered) n LEFT JOIN last l USING (ws_page_id)
"""

PAGE_READS_AFTER_APPENDS_SQL = r"""
WITH added AS (""" + APPEND_TEXT_BLOCKS_SQL + r"""),
r AS (SELECT DISTINCT request_id, tool, page_id, received_at FROM scrape_requests WHERE tool IN ('get_page', 'append_blocks')),
asked AS (SELECT request_id, page_id, received_at FROM r WHERE tool = 'get_page' AND coalesce(page_id, '') <> ''),
b AS (SELECT ws_page_id, pos, text, NULL AS at, NULL AS asker FROM workspace_blocks
      UNION ALL SELECT a.ws_page_id, a.pos, a.text, r.received_at, a.request_id FROM added a JOIN r USING (request_id)),
seen AS (SELECT asked.request_id, b.asker, coalesce(b.text, '') AS text, row_number() OVER (PARTITION BY asked.request_id ORDER BY b.pos) AS rn
         FROM asked JOIN b ON b.ws_page_id = asked.page_id
         AND (b.asker IS NULL OR (b.at, b.asker) < (asked.received_at, asked.request_id))),
pv AS (SELECT request_id, count(*) AS n, count(asker) AS n_added,
              substr(string_agg(text, chr(10) ORDER BY rn) FILTER (WHERE rn <= 50), 1, 3000) AS preview FROM seen GROUP BY 1)
SELECT a.request_id, p.ws_page_id, CASE WHEN p.ws_page_id IS NOT NULL THEN coalesce(pv.n, 0) END AS n_blocks,
       CASE WHEN p.ws_page_id IS NOT NULL THEN coalesce(pv.n_added, 0) END AS n_appended,
       CASE WHEN p.ws_page_id IS NOT NULL THEN coalesce(pv.preview, '') END AS content_preview,
       CASE WHEN p.ws_page_id IS NULL THEN 'Page not found: ' || a.page_id END AS error
FROM asked a LEFT JOIN workspace_pages p ON p.ws_page_id = a.page_id LEFT JOIN pv USING (request_id)
"""

WORKSPACE_TREE_SQL = r"""
WITH RECURSIVE par AS (
  SELECT ws_page_id, parent_id AS parent FROM workspace_pages
  WHERE parent_type = 'page_id' AND parent_id IN (SELECT ws_page_id FROM workspace_pages)),
n AS (SELECT count(*) AS n FROM workspace_pages),
walk(ws_page_id, cur, depth) AS (
  SELECT ws_page_id, ws_page_id, 0 FROM workspace_pages
  UNION ALL
  SELECT w.ws_page_id, par.parent, w.depth + 1 FROM walk w JOIN par ON par.ws_page_id = w.cur
  WHERE w.depth <= (SELECT n FROM n)),
ends AS (SELECT ws_page_id, arg_max(cur, depth) AS root, max(depth) AS depth FROM walk GROUP BY 1)
SELECT e.ws_page_id,
       CASE WHEN e.depth <= (SELECT n FROM n) THEN e.root END AS root_id,
       CASE WHEN e.depth <= (SELECT n FROM n) THEN CAST(e.depth AS INTEGER) END AS depth,
       CASE WHEN e.depth <= (SELECT n FROM n) THEN p.parent_type END AS root_parent_type,
       CASE WHEN e.depth <= (SELECT n FROM n) THEN p.parent_id END AS root_parent_id
FROM ends e LEFT JOIN workspace_pages p ON p.ws_page_id = e.root
"""
