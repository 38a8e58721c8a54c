"""Page jobs: crawl snapshots to titles, text, meta, links, images, headings,
main content, digests and model-free article results.

Every job parses each page once (``udfs.scan_page``) into a struct holding only
the parts it needs; limits, noise filters, trimming and formatting are native
expressions on that struct, so they run inside whole-stage code generation.
Main content (article text without boilerplate) is chosen inside the scan
from the block segments it records, because a per-segment rule written as
nested array lambdas would be interpreted, and evaluated once per reference.
Noise elements are script, style, noscript, iframe and svg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import tables
from ..functions import columns as C
from ..functions import udfs
from . import results

DIGEST_TEXT_LIMIT = 8000
ARTICLE_TEXT_LIMIT = 12000
DIGEST_META_LIMIT = 10
DIGEST_LINK_LIMIT = 50
DIGEST_IMAGE_LIMIT = 20
HEADING_LIMIT = 50
SUMMARY_FALLBACK_CHARS = 220


def scanned(snaps: DataFrame, fields, key: str = "snap_id") -> DataFrame:
    """``key``, ``url`` and the parsed struct ``p`` with ``fields``."""
    df = tables.spread(snaps.select(key, "url", "html"))
    return df.select(key, "url", udfs.scan_page("url", "html", fields).alias("p"))


def _clean_links(links, limit, with_flag=False):
    kept = F.slice(F.filter(links, lambda l: ~l["in_noise"]), 1, limit)
    if with_flag:
        return F.transform(kept, lambda l: F.struct(C.js_trim(l["label"]).alias("label"), l["href"].alias("href"),
                                                    l["resolved"].alias("resolved")))
    return F.transform(kept, lambda l: F.struct(C.js_trim(l["label"]).alias("label"), l["href"].alias("href")))


def _clean_images(images, limit):
    kept = F.slice(F.filter(images, lambda i: ~i["in_noise"]), 1, limit)
    return F.transform(kept, lambda i: F.struct(i["alt"].alias("alt"), i["src"].alias("src")))


def _clean_metas(metas, limit):
    first = F.slice(F.filter(metas, lambda m: ~m["in_noise"]), 1, limit)
    return F.filter(F.transform(first, lambda m: m["content"]), lambda c: c != "")


def _clean_headings(headings, limit=None):
    first = headings if limit is None else F.slice(headings, 1, limit)
    return F.filter(F.transform(first, lambda h: C.js_trim(h)), lambda h: h != "")


def _title(p):
    return C.collapse_ascii_space(F.coalesce(p["title"], F.lit("")))


def page_titles(snaps: DataFrame) -> DataFrame:
    """Document title, ASCII whitespace collapsed, '' when there is none."""
    return scanned(snaps, ["title"]).select("snap_id", _title(F.col("p")).alias("title"))


def page_body_text(snaps: DataFrame) -> DataFrame:
    """Raw body text: text nodes inside body, outside noise, joined as they are."""
    return scanned(snaps, ["body_text"]).select("snap_id", F.col("p.body_text").alias("body_text"))


def page_text(snaps: DataFrame, limit: int = DIGEST_TEXT_LIMIT) -> DataFrame:
    """Body text with whitespace normalized, cut to ``limit`` code points."""
    return scanned(snaps, ["body_text"]).select(
        "snap_id", C.cut(C.normalize_space("p.body_text"), limit).alias("text"))


def page_meta(snaps: DataFrame, limit: int = DIGEST_META_LIMIT) -> DataFrame:
    """Contents of the first ``limit`` meta[content] elements, empty ones dropped after the cut."""
    df = scanned(snaps, ["metas"])
    return df.select("snap_id", F.posexplode(_clean_metas(F.col("p.metas"), limit)).alias("pos", "content"))


def page_links(snaps: DataFrame, limit: int = DIGEST_LINK_LIMIT) -> DataFrame:
    """First ``limit`` a[href] outside noise: trimmed label and resolved href."""
    df = scanned(snaps, ["links"])
    return df.select("snap_id", F.posexplode(_clean_links(F.col("p.links"), limit)).alias("pos", "l")) \
        .select("snap_id", "pos", "l.label", "l.href")


def page_images(snaps: DataFrame, limit: int = DIGEST_IMAGE_LIMIT) -> DataFrame:
    """First ``limit`` img[src] outside noise: alt as written and resolved src."""
    df = scanned(snaps, ["images"])
    return df.select("snap_id", F.posexplode(_clean_images(F.col("p.images"), limit)).alias("pos", "i")) \
        .select("snap_id", "pos", "i.alt", "i.src")


def page_headings(snaps: DataFrame, limit: int = HEADING_LIMIT) -> DataFrame:
    """First ``limit`` h1-h3 elements (noise included), trimmed, empty ones dropped."""
    df = scanned(snaps, ["headings"])
    return df.select("snap_id", F.posexplode(_clean_headings(F.col("p.headings"), limit)).alias("pos", "heading"))


def _link_line(l):
    label = F.when(l["label"] == "", l["href"]).otherwise(l["label"])
    return F.concat(F.lit("["), label, F.lit("]("), l["href"], F.lit(")"))


def _image_line(i):
    return F.concat(F.lit("!["), i["alt"], F.lit("]("), i["src"], F.lit(")"))


def digest_column(p) -> "F.Column":
    """The fixed-template digest of a parsed page (title, meta, text, links, images)."""
    metas = F.array_join(_clean_metas(p["metas"], DIGEST_META_LIMIT), " | ")
    text = C.cut(C.normalize_space(p["body_text"]), DIGEST_TEXT_LIMIT)
    links = F.array_join(F.transform(_clean_links(p["links"], DIGEST_LINK_LIMIT), _link_line), "\n")
    images = F.array_join(F.transform(_clean_images(p["images"], DIGEST_IMAGE_LIMIT), _image_line), "\n")
    return F.concat(F.lit("TITLE: "), _title(p), F.lit("\nMETA: "), metas, F.lit("\n\nTEXT CONTENT:\n"), text,
                    F.lit("\n\nLINKS:\n"), links, F.lit("\n\nIMAGES:\n"), images)


DIGEST_FIELDS = ["title", "metas", "body_text", "links", "images"]


def page_digests(snaps: DataFrame) -> DataFrame:
    """Digest of each page, the text an extraction model receives."""
    return scanned(snaps, DIGEST_FIELDS).select("snap_id", digest_column(F.col("p")).alias("digest"))


def _main_parts(p, limit):
    """(content cut to ``limit``, excerpt) of a parsed page with the ``main`` part."""
    return C.cut(p["main"]["content"], limit), p["main"]["excerpt"]


def main_content(snaps: DataFrame, limit: int = ARTICLE_TEXT_LIMIT) -> DataFrame:
    """Article text without boilerplate (else body text), normalized and cut, with an excerpt."""
    df = scanned(snaps, ["main"])
    content, excerpt = _main_parts(F.col("p"), limit)
    return df.select("snap_id", content.alias("content"), excerpt.alias("excerpt"))


ARTICLE_FIELDS = ["title", "main", "links", "images", "headings"]


def article_columns(p, url):
    """Columns of a model-free article result from a parsed page, with its whole content."""
    content, excerpt = p["main"]["content"], p["main"]["excerpt"]
    headings = _clean_headings(p["headings"])
    links = F.transform(p["links"],
                        lambda l: F.struct(C.js_trim(l["label"]).alias("text"), l["href"].alias("href")))
    images = F.transform(p["images"],
                         lambda i: F.struct(i["alt"].alias("alt"), i["src"].alias("src")))
    title = C.first_non_empty(_title(p), url)
    extracted = F.struct(url.alias("url"), headings.alias("headings"), content.alias("content"),
                         links.alias("links"), images.alias("images"))
    summary = C.first_non_empty(excerpt, C.cut(content, SUMMARY_FALLBACK_CHARS))
    return {
        "success": F.lit(True),
        "title": title,
        "extracted": extracted,
        "summary": F.coalesce(summary, F.lit("")),
        "item_count": F.greatest(F.size(headings), F.lit(1)).cast("long"),
        "model": F.lit("readability"),
    }


def extract_articles(snaps: DataFrame) -> DataFrame:
    """Model-free article result per page: title, headings, content, links, images, summary, count.

    Links and images here are read without removing noise, as an article
    reader sees the whole document.  ``payload`` is the extracted struct as
    JSON text for rendering.
    """
    df = scanned(snaps, ARTICLE_FIELDS)
    cols = article_columns(F.col("p"), F.col("url"))
    out = df.select("snap_id", "url", *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("payload", F.to_json("extracted", {"ignoreNullFields": "false"}))


def article_blocks(snaps: DataFrame) -> DataFrame:
    """Every page as a titled document: its model-free article result rendered to ordered blocks.

    The article result is written as JSON text in the quick-result shape and
    rendered by the same rules as crawler results (header callout, summary,
    one section per payload field, item count), but with no limit on text or
    items.  One row per block.
    """
    df = scanned(snaps, ARTICLE_FIELDS)
    cols = article_columns(F.col("p"), F.col("url"))
    doc = F.to_json(F.struct(cols["success"].alias("success"), cols["title"].alias("title"),
                             cols["extracted"].alias("extracted"), cols["summary"].alias("summary"),
                             cols["item_count"].alias("itemCount"), cols["model"].alias("model")),
                    {"ignoreNullFields": "false"})
    parsed = df.select("snap_id", "url", cols["title"].alias("title"), udfs.result_parts(doc).alias("r"))
    blocks = results.all_blocks(F.col("r"), F.col("url"), F.lit(None).cast("string"), F.lit(True))
    return parsed.select("snap_id", "title", F.posexplode(blocks).alias("pos", "b")) \
        .select("snap_id", "title", "pos", "b.type", "b.text")


def read_snapshots(spark, base):
    return tables.read(spark, base, tables.SNAPSHOTS).select("snap_id", "url", "html")


def run_page_titles(spark, base):
    return page_titles(read_snapshots(spark, base))


def run_page_body_text(spark, base):
    return page_body_text(read_snapshots(spark, base))


def run_page_text(spark, base):
    return page_text(read_snapshots(spark, base))


def run_page_meta(spark, base):
    return page_meta(read_snapshots(spark, base))


def run_page_links(spark, base):
    return page_links(read_snapshots(spark, base))


def run_page_images(spark, base):
    return page_images(read_snapshots(spark, base))


def run_page_headings(spark, base):
    return page_headings(read_snapshots(spark, base))


def run_main_content(spark, base):
    return main_content(read_snapshots(spark, base))


def run_page_digests(spark, base):
    return page_digests(read_snapshots(spark, base))


def run_extract_articles(spark, base):
    return extract_articles(read_snapshots(spark, base)).drop("extracted")


def run_article_blocks(spark, base):
    return article_blocks(read_snapshots(spark, base))
