"""Passages of pages, against plain Python and on small pages made up for the test."""

from __future__ import annotations

import pytest

from pagemill.functions import htmlscan


def links(html):
    return [("".join(parts), href) for parts, href, _, _ in htmlscan.scan(html).links if href is not None]


def test_passages_end_at_block_elements():
    html = "<title>t</title><div>One <b>bold</b> <a href=x>link</a><p>two<br>three<img src=i> four<ul><li>five<li> </ul>six<script>no</script>seven"
    assert htmlscan.passages(htmlscan.scan(html)) == ["One bold link", "two", "three four", "five", "six", "seven"]
    assert htmlscan.passages(htmlscan.scan(None)) == []


def test_a_first_line_end_is_dropped():
    body = lambda html: "".join(htmlscan.scan(html).body)
    assert body("<pre>\n\nx\n</pre>\ny") == "\nx\n\ny" and body("<textarea>\nx</textarea>") == "x"
    assert body("<pre><b>\nx</b></pre>") == "\nx" and body("<p>\nx") == "\nx"


def test_links_go_on_after_their_paragraph():
    assert links("<p><a href=1>foo<p>bar</a>baz") == [("foo", "1"), ("bar", "1")]
    assert links("<div><a href=1>x</div>y</a>z") == [("x", "1"), ("y", "1")]
    assert links("<p><a href=1>x<p><a href=2>y</a>z") == [("x", "1"), ("y", "2")]
    assert links("<table><td><a href=1>x</td><td>y</table>z") == [("x", "1")]
    assert links("<p><a href=1>x</a><p>y") == [("x", "1")]
