"""Crawl analytics over stored snapshots.

Snapshots are keyed by ``url_key`` (the URL's standard serialization without
fragment).  The *current page* of a key is its snapshot with the latest
``fetched_at``, ties by greatest ``snap_id``; it is chosen with a
``row_number`` window filtered to 1, which Spark plans as a per-partition
group limit before the shuffle, so only one row per key and map task crosses
the network.  Jobs that read page content parse it before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs
from . import pages
from . import requests as R

SCRAPE_TOOLS = ("scrape_to_page", "scrape_quick_to_page", "scrape_to_table")
ALL_LINKS = 2 ** 31 - 1
SNAPSHOT_COLUMNS = ["snap_id", "url", "host", "fetched_at", "http_status", "html"]


def keyed(snaps: DataFrame) -> DataFrame:
    return snaps.withColumn("url_key", udfs.url_key("url"))


def current(snaps: DataFrame) -> DataFrame:
    """One row per url_key: the newest snapshot, whatever its status or html."""
    w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("snap_id").desc())
    return keyed(snaps).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_for(snaps: DataFrame, keys: DataFrame) -> DataFrame:
    """The current snapshot of each url_key that appears in ``keys``.

    Snapshots of other URLs are dropped by a semi-join before the window,
    so only snapshots of the asked-for URLs are sorted; when ``keys`` is
    small, adaptive execution broadcasts it and the snapshots are not
    shuffled for the semi-join at all.
    """
    asked = keyed(snaps).join(keys.select("url_key"), "url_key", "left_semi")
    w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("snap_id").desc())
    return asked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_ok(snaps: DataFrame) -> DataFrame:
    return current(snaps).filter(C.ok_status("http_status"))


def current_ok_parsed(snaps: DataFrame, fields) -> DataFrame:
    """``url_key``, ``host`` and the parsed parts ``p`` of every current page with a success status.

    Pages are parsed before the current ones are picked, so the shuffle
    carries the parts asked for and never the HTML.  Keys and parts come from
    one ``select``: a task then needs one Python worker, not one for each.
    """
    page = F.when(C.ok_status("http_status"), F.col("html"))
    df = tables.spread(snaps.select(*SNAPSHOT_COLUMNS)).select(
        udfs.url_key("url").alias("url_key"), "host", "fetched_at", "snap_id", "http_status",
        udfs.scan_page("url", page, fields).alias("p"))
    w = Window.partitionBy("url_key").orderBy(F.col("fetched_at").desc(), F.col("snap_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter((F.col("_rn") == 1) & C.ok_status("http_status")) \
        .select("url_key", "host", "p")


def fragmentless(href) -> "F.Column":
    """url_key of an already serialized URL: everything before the first '#'."""
    return F.regexp_replace(href, "#.*$", "")


def serialized_host(href) -> "F.Column":
    """Host of a serialized http(s) URL, else null."""
    h = F.regexp_extract(href, r"^https?://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1)
    return F.when(h != "", h)


def page_link_rows(snaps: DataFrame, limit: int = pages.DIGEST_LINK_LIMIT) -> DataFrame:
    """url_key, host, pos, href, resolved for the first ``limit`` links outside noise of current ok pages."""
    return current_ok_parsed(snaps, ["links"]).select("url_key", "host", F.posexplode(pages._clean_links(F.col("p.links"), limit, True)).alias("pos", "l")) \
        .select("url_key", "host", "pos", "l.href", "l.resolved")


def web_links(snaps: DataFrame) -> DataFrame:
    """Links with an http(s) target: src_host (the snapshot's host), dst_host, url_key."""
    links = page_link_rows(snaps).filter(F.col("resolved"))
    return links.select("url_key", F.col("host").alias("src_host"), serialized_host("href").alias("dst_host")) \
        .filter(F.col("dst_host").isNotNull())


def host_link_graph(snaps: DataFrame) -> DataFrame:
    links = web_links(snaps)
    return links.groupBy("src_host", "dst_host").agg(
        F.count(F.lit(1)).alias("n_links"), F.countDistinct("url_key").alias("n_pages"))


def broken_link_report(snaps: DataFrame) -> DataFrame:
    failed = current(snaps.drop("html")).filter(~C.ok_status("http_status") | F.col("http_status").isNull()) \
        .select(F.col("url_key").alias("target_key"), F.col("http_status").alias("target_status"))
    links = page_link_rows(snaps).filter(F.col("resolved")).withColumn("target_key", fragmentless(F.col("href")))
    return links.join(failed, "target_key").select("url_key", "pos", "href", "target_status")


def crawl_frontier(snaps: DataFrame) -> DataFrame:
    """Pages that current pages link to but that were never crawled, with how widely each is linked.

    All links outside noise count, once per page and target.  Pages are
    counted per host first, so a target linked from everywhere is summed from
    one row per host.
    """
    links = page_link_rows(snaps, ALL_LINKS).filter(F.col("resolved") & F.col("href").rlike("^https?://")) \
        .select("url_key", "host", fragmentless(F.col("href")).alias("target")).distinct()
    crawled = keyed(snaps.select("url")).select(F.col("url_key").alias("target")).distinct()
    per_host = links.join(crawled, "target", "left_anti").groupBy("target", "host").agg(F.count(F.lit(1)).alias("n"))
    return per_host.groupBy(F.col("target").alias("url_key")).agg(F.sum("n").alias("n_pages"), F.count(F.lit(1)).alias("n_hosts"))


def outdated_scrapes(requests: DataFrame, snaps: DataFrame) -> DataFrame:
    """Scrape requests whose source page has changed or gone since, and those whose page is the same.

    Requests and snapshots of a URL are put in order of time, so each request
    finds the snapshot it was made from by looking back once, however many
    requests and snapshots the URL has.
    """
    valid = R.split_requests(requests)[0].filter(F.col("tool").isin(*SCRAPE_TOOLS))
    asked = valid.select("request_id", udfs.url_key("url").alias("url_key"), F.col("submitted_at").alias("at"))
    page = F.struct("snap_id", "http_status", F.sha2(C.normalize_space(udfs.scan_page("url", "html", ["body_text"])["body_text"]), 256)
                    .alias("text"))
    seen = keyed(snaps.select(*SNAPSHOT_COLUMNS)).join(asked.select("url_key").distinct(), "url_key", "left_semi") \
        .select(F.lit(None).cast("string").alias("request_id"), "url_key", F.col("fetched_at").alias("at"), page.alias("page"))
    both = seen.unionByName(asked.withColumn("page", F.lit(None).cast(seen.schema["page"].dataType)))
    # At equal times snapshots come first, in order of their ids.
    order = Window.partitionBy("url_key").orderBy("at", F.col("page").isNull(), "page.snap_id")
    latest = seen.groupBy("url_key").agg(F.max_by("page", F.struct("at", "page.snap_id")).alias("latest"))
    found = both.withColumn("base", F.last("page", True).over(order)).filter(F.col("request_id").isNotNull()) \
        .filter(C.ok_status("base.http_status")).join(latest, "url_key")
    gone = ~F.coalesce(C.ok_status("latest.http_status"), F.lit(False))
    state = F.when(gone, "gone").when(F.col("base.text") != F.col("latest.text"), "changed").otherwise("same")
    return found.select("request_id", F.col("base.snap_id").alias("base_snap_id"), F.col("latest.snap_id").alias("latest_snap_id"),
                        state.alias("state"))


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 10 ** 6)).cast("int"))


def _utc_hour(ts):
    hour = 3600 * 10 ** 6
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour)) * F.lit(hour))


def crawl_health_by_host(snaps: DataFrame) -> DataFrame:
    df = keyed(snaps.select("url", "host", "fetched_at", "http_status",
                            (F.col("html").isNull() | (F.col("html") == "")).alias("empty")))
    s = F.col("http_status")
    ok = C.ok_status(s)
    return df.groupBy("host", _utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(ok, 1)).alias("n_ok"),
        F.count(F.when((s >= 400) & (s <= 499), 1)).alias("n_client_error"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("n_server_error"),
        F.count(F.when(ok & F.col("empty"), 1)).alias("n_empty"),
        F.countDistinct("url_key").alias("n_urls"),
    )


def full_text(snaps: DataFrame) -> DataFrame:
    """url_key, host and the whole normalized body text (no cut) of current ok pages."""
    return current_ok_parsed(snaps, ["body_text"]).select("url_key", "host", C.normalize_space("p.body_text").alias("text"))


def duplicate_page_content(snaps: DataFrame) -> DataFrame:
    """Groups of current ok pages with exactly equal non-empty text.

    Pages are grouped by a SHA-256 of the text, so only 32 bytes per page are
    shuffled instead of the text itself.
    """
    texts = full_text(snaps).filter(F.col("text") != "")
    hashed = texts.select("url_key", "host", F.sha2("text", 256).alias("h"))
    return hashed.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_pages"), F.min("url_key").alias("rep_url_key"),
        F.array_sort(F.collect_set("host")).alias("hosts")).filter("n_pages >= 2") \
        .select("rep_url_key", "n_pages", "hosts")


def snapshot_change_log(snaps: DataFrame) -> DataFrame:
    """Per re-fetched URL, whether status or visible text changed since the previous fetch."""
    df = tables.spread(snaps.select(*SNAPSHOT_COLUMNS)).select(
        "snap_id", udfs.url_key("url").alias("url_key"), "fetched_at", "http_status",
        udfs.scan_page("url", "html", ["body_text"]).alias("p"))
    df = df.select("snap_id", "url_key", "fetched_at", "http_status",
                   F.sha2(C.cut(C.normalize_space("p.body_text"), pages.DIGEST_TEXT_LIMIT), 256).alias("text_hash"))
    w = Window.partitionBy("url_key").orderBy("fetched_at", "snap_id")
    prev = df.select(
        "snap_id", "http_status", "text_hash",
        F.lag("snap_id").over(w).alias("prev_snap_id"),
        F.lag("http_status").over(w).alias("prev_status"),
        F.lag("text_hash").over(w).alias("prev_hash"))
    return prev.filter(F.col("prev_snap_id").isNotNull()).select(
        "snap_id", "prev_snap_id",
        (~F.col("http_status").eqNullSafe(F.col("prev_status"))).alias("status_changed"),
        (F.col("text_hash") != F.col("prev_hash")).alias("text_changed"))


def image_alt_coverage(snaps: DataFrame) -> DataFrame:
    df = current_ok_parsed(snaps, ["images"])
    imgs = df.select("host", pages._clean_images(F.col("p.images"), pages.DIGEST_IMAGE_LIMIT).alias("imgs"))
    per_page = imgs.select("host", F.size("imgs").alias("n"),
                           F.size(F.filter("imgs", lambda i: C.js_trim(i["alt"]) == "")).alias("missing"))
    agg = per_page.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n").cast("long").alias("n_images"),
        F.sum("missing").cast("long").alias("n_missing_alt"))
    return agg.withColumn("missing_share", F.when(F.col("n_images") > 0,
                                                  F.col("n_missing_alt") / F.col("n_images")))


def linked_hosts_approx(snaps: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct destination hosts per source host, estimated with an HLL sketch.

    ``hll_sketch_agg`` keeps exact coupon lists for small cardinalities and a
    2^lg_k register sketch beyond (relative standard error 1.04/sqrt(2^lg_k),
    1.6% for the default), merged map-side, so no host's set of destinations
    is ever held whole.
    """
    links = web_links(snaps)
    return links.groupBy("src_host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst_host", lg_k)).alias("n_dst_hosts"))


def top_linked_hosts(snaps: DataFrame, k: int = 10) -> DataFrame:
    links = web_links(snaps).filter(F.col("dst_host") != F.col("src_host"))
    agg = links.groupBy("dst_host").agg(F.count(F.lit(1)).alias("n_links"),
                                        F.countDistinct("src_host").alias("n_src_hosts"))
    top = agg.orderBy(F.col("n_links").desc(), F.col("dst_host")).limit(k)
    w = Window.orderBy(F.col("n_links").desc(), F.col("dst_host"))
    return top.select(F.row_number().over(w).alias("rank"), "dst_host", "n_links", "n_src_hosts")


def page_languages(snaps: DataFrame) -> DataFrame:
    df = current_ok_parsed(snaps, ["lang"])
    lang = F.lower(C.js_trim("p.lang"))
    df = df.select("host", F.when(lang != "", lang).alias("lang"))
    agg = df.groupBy("host", "lang").agg(F.count(F.lit(1)).alias("n_pages"))
    return agg.withColumn("share", F.col("n_pages") / F.sum("n_pages").over(Window.partitionBy("host")))


def link_graph(snaps: DataFrame):
    """(nodes, edges) of the page-to-page graph among current ok pages."""
    nodes = current_ok(snaps.drop("html")).select("url_key")
    links = page_link_rows(snaps).filter(F.col("resolved")) \
        .select(F.col("url_key").alias("src"), fragmentless(F.col("href")).alias("dst"))
    edges = links.filter(F.col("src") != F.col("dst")).distinct() \
        .join(nodes.withColumnRenamed("url_key", "dst"), "dst", "left_semi")
    return nodes, edges


def link_rank(snaps: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 500,
              checkpoint_every: int = 3) -> DataFrame:
    """PageRank over current ok pages, iterated until the total change is below ``tol``.

    The graph is built once and written to the checkpoint folder: edges with
    their weight 1/outdeg(src), hash-partitioned by source, and nodes with
    their degrees, hash-partitioned by key into the same number of
    partitions.  The rank vector keeps that partitioning, so in an iteration
    only the contributions move: they are summed per destination (partial
    aggregation before the shuffle), and the sums land already partitioned
    like the rank vector, which they join without another exchange.  One
    small aggregate per iteration brings back the total change and the
    dangling mass (the rank of pages without out-links, spread evenly).
    Lineage is cut with reliable checkpoints every ``checkpoint_every``
    iterations; between them each iteration's ranks are cached, so plans
    stay short.  Adaptive execution is off meanwhile: a checkpoint taken under
    it forgets how its rows are partitioned, and every iteration would then
    shuffle all edges again.
    """
    spark = snaps.sparkSession
    from ..session import scratch_dir
    spark.sparkContext.setCheckpointDir(scratch_dir(spark, "link_rank"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        return _iterate_ranks(spark, snaps, damping, tol, max_iter, checkpoint_every)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def contributions(weighted: DataFrame, ranks: DataFrame) -> DataFrame:
    """What every page receives from the pages linking to it; edges stay where they are."""
    return weighted.join(ranks.select(F.col("url_key").alias("src"), "rank"), "src") \
        .groupBy(F.col("dst").alias("url_key")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))


def _iterate_ranks(spark, snaps: DataFrame, damping: float, tol: float, max_iter: int, checkpoint_every: int) -> DataFrame:
    nodes, edges = link_graph(snaps)
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.checkpoint()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("out_degree"))
    indeg = edges.groupBy("dst").agg(F.count(F.lit(1)).cast("int").alias("in_degree"))
    static = nodes.join(outdeg.withColumnRenamed("src", "url_key"), "url_key", "left") \
        .join(indeg.withColumnRenamed("dst", "url_key"), "url_key", "left") \
        .select("url_key", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                F.coalesce("in_degree", F.lit(0)).alias("in_degree")) \
        .repartition(nparts, "url_key").checkpoint()
    n = static.count()
    if n == 0:
        return static.select("url_key", F.lit(0.0).alias("rank"), "out_degree", "in_degree")
    weighted = edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("w")) \
        .repartition(nparts, "src").checkpoint()
    ranks = static.select("url_key", "out_degree").withColumn("rank", F.lit(1.0 / n))
    dangling = static.filter(F.col("out_degree") == 0).count() / n
    for i in range(max_iter):
        contrib = contributions(weighted, ranks)
        new_rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))
        new = ranks.join(contrib, "url_key", "left").select("url_key", "out_degree", new_rank.alias("rank"), F.col("rank").alias("before"))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("before"))).alias("delta"),
                        F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(0.0)).alias("d")).first()
        ranks.unpersist()
        ranks = new
        dangling = stats["d"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.join(static.select("url_key", "in_degree"), "url_key").select("url_key", "rank", "out_degree",
                                                                                "in_degree")


def _snaps(spark, base):
    return tables.read(spark, base, tables.SNAPSHOTS).select(*SNAPSHOT_COLUMNS)


def run_crawl_frontier(spark, base):
    return crawl_frontier(_snaps(spark, base))


def run_outdated_scrapes(spark, base):
    return outdated_scrapes(tables.read(spark, base, tables.REQUESTS), _snaps(spark, base))


def run_host_link_graph(spark, base):
    return host_link_graph(_snaps(spark, base))


def run_broken_link_report(spark, base):
    return broken_link_report(_snaps(spark, base))


def run_crawl_health_by_host(spark, base):
    return crawl_health_by_host(_snaps(spark, base))


def run_duplicate_page_content(spark, base):
    return duplicate_page_content(_snaps(spark, base))


def run_snapshot_change_log(spark, base):
    return snapshot_change_log(_snaps(spark, base))


def run_image_alt_coverage(spark, base):
    return image_alt_coverage(_snaps(spark, base))


def run_linked_hosts_approx(spark, base):
    return linked_hosts_approx(_snaps(spark, base))


def run_top_linked_hosts(spark, base):
    return top_linked_hosts(_snaps(spark, base))


def run_page_languages(spark, base):
    return page_languages(_snaps(spark, base))


def run_link_rank(spark, base):
    return link_rank(_snaps(spark, base))
