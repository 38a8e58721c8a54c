"""Page parsing jobs on hand-built pages with known answers."""

from __future__ import annotations

from pagemill.operators import pages

URL = "https://a.example/x/y?q=1"
# A made-up page that crosses several parsing rules at once: metas with and
# without content, script text with an end tag inside it, an entity, svg
# noise, non-ASCII and relative links, an image and an empty heading.
PAGE = ('<html><head><title> A  title </title><meta content="one"><meta content=""><meta content="two">'
        '<script>var t="</p>"</script></head><body><h1>Top</h1><p>a&nbsp; b</p><svg><text>gone</text></svg>'
        '<a href="/für"> L </a><a href="../z"></a><img src="i.png" alt="pic"><h2> </h2></body></html>')


def snaps(spark, rows):
    return spark.createDataFrame(rows, "snap_id bigint, url string, html string")


def test_digest_of_a_full_page(spark):
    got = pages.page_digests(snaps(spark, [(1, URL, PAGE)])).collect()[0]["digest"]
    assert got == ("TITLE: A title\nMETA: one | two\n\nTEXT CONTENT:\nTopa b L\n\nLINKS:\n"
                   "[L](https://a.example/f%C3%BCr)\n[https://a.example/z](https://a.example/z)\n\n"
                   "IMAGES:\n![pic](https://a.example/x/i.png)")


def test_digest_of_a_title_only_page(spark):
    got = pages.page_digests(snaps(spark, [(1, URL, "<title> A  b </title>x")])).collect()[0]["digest"]
    assert got == "TITLE: A b\nMETA: \n\nTEXT CONTENT:\nx\n\nLINKS:\n\n\nIMAGES:\n"


def test_headings_keep_only_non_empty(spark):
    rows = pages.page_headings(snaps(spark, [(1, URL, PAGE)])).collect()
    assert [(r["pos"], r["heading"]) for r in rows] == [(0, "Top")]


def test_body_text_has_no_separators_and_keeps_whitespace(spark):
    html = "<h1>a</h1><p>b</p><script>x</script><p> c\t</p><!-- note -->"
    got = pages.page_body_text(snaps(spark, [(1, URL, html)])).collect()[0]["body_text"]
    assert got == "ab c\t"


def test_null_and_empty_html_give_empty_results(spark):
    df = snaps(spark, [(1, URL, None), (2, URL, "")])
    assert sorted(r["text"] for r in pages.page_text(df).collect()) == ["", ""]
    assert sorted(r["title"] for r in pages.page_titles(df).collect()) == ["", ""]
    assert pages.page_links(df).count() == 0


def test_meta_limit_applies_before_dropping_empty_values(spark):
    metas = '<meta content="">' + "".join(f'<meta content="m{i}">' for i in range(10)) + '<meta charset="utf-8">'
    rows = pages.page_meta(snaps(spark, [(1, URL, "<head>" + metas + "</head>")])).collect()
    assert [r["content"] for r in sorted(rows, key=lambda r: r["pos"])] == [f"m{i}" for i in range(9)]


def test_links_resolve_against_the_snapshot_url_not_base(spark):
    html = ('<base href="https://other.test/"><a href="">e</a><a href="http://[">bad</a>'
            '<a href="//b.example/p#f">p</a><a href="mailto:x@y.test">m</a>'
            '<noscript><a href="/hidden">h</a></noscript><a href="  /pad  "> pad </a>')
    rows = sorted(pages.page_links(snaps(spark, [(1, "https://a.example/d/e#top", html)])).collect(),
                  key=lambda r: r["pos"])
    assert [(r["label"], r["href"]) for r in rows] == [
        ("e", "https://a.example/d/e"), ("bad", "http://["), ("p", "https://b.example/p#f"),
        ("m", "mailto:x@y.test"), ("pad", "https://a.example/pad")]


def test_images_skip_missing_src_and_keep_alt_untrimmed(spark):
    html = '<img alt="none"><img src="a.png" alt=" x "><img src="/b.png">'
    rows = sorted(pages.page_images(snaps(spark, [(1, URL, html)])).collect(), key=lambda r: r["pos"])
    assert [(r["pos"], r["alt"], r["src"]) for r in rows] == [
        (0, " x ", "https://a.example/x/a.png"), (1, "", "https://a.example/b.png")]


def test_text_is_normalized_then_cut(spark):
    html = "<p>  a 　\n b</p>" + "<p>" + "z" * 9000 + "</p>"
    got = pages.page_text(snaps(spark, [(1, URL, html)]), limit=10).collect()[0]["text"]
    assert got == "a bzzzzzzz"


def test_titles_collapse_ascii_whitespace_only(spark):
    html = "<title>\t A   b\n</title><title>second</title>"
    assert pages.page_titles(snaps(spark, [(1, URL, html)])).collect()[0]["title"] == "A   b"


def test_article_without_headings_counts_one_item(spark):
    df = pages.extract_articles(snaps(spark, [(1, URL, "<p>only text</p>")]))
    row = df.collect()[0]
    assert row["item_count"] == 1
    assert row["title"] == URL
    assert row["summary"] == "only text"


def test_main_content_prefers_the_article(spark):
    html = ("<nav><a href='/1'>Home</a> <a href='/2'>News</a></nav><article><p>Body one.</p><p>Body two.</p>"
            "</article><footer>Copyright</footer>")
    row = pages.main_content(snaps(spark, [(1, URL, html)])).collect()[0]
    assert row["content"] == "Body one. Body two."
    assert row["excerpt"] == "Body one."


def test_parse_is_one_python_pass_per_plan(spark):
    df = pages.page_digests(snaps(spark, [(1, URL, PAGE)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_link_labels_leave_out_nested_noise(spark):
    html = '<a href="/x">A<script>bad()</script><svg><text>no</text></svg>B</a>'
    rows = pages.page_links(snaps(spark, [(1, URL, html)])).collect()
    assert [(r["label"], r["href"]) for r in rows] == [("AB", "https://a.example/x")]


def test_text_after_body_end_and_in_template(spark):
    html = "<body><p>a</p></body>b<template><p>hidden</p></template></html>c"
    assert pages.page_body_text(snaps(spark, [(1, URL, html)])).collect()[0]["body_text"] == "abc"
