"""One pass over a page's HTML that yields everything the page jobs read.

The scanner follows the tree-building rules of a browser's HTML parser with
scripting off closely enough for text extraction: an implied ``head`` and
``body``, raw-text elements (script, style, iframe, ...), RCDATA titles, void
elements, implied end tags for ``p``, ``li`` and headings, foreign ``svg``
content and the special handling of ``noscript`` inside ``head``.  It keeps an
open-element stack and records, in document order:

* the document title and the ``lang`` of the ``html`` element,
* body text (text nodes inside ``body``, outside noise elements),
* ``meta[content]``, ``a[href]`` and ``img[src]`` elements with a flag telling
  whether they sit inside a noise element,
* ``h1``-``h3`` headings and their text content,
* text segments split at block boundaries, with the container context that
  the main-content extractor scores.

Noise elements are script, style, noscript, iframe and svg.
"""

from __future__ import annotations

import html as _html
import html.parser as _hp
import re
from html.entities import html5 as _ENTITIES

NOISE = frozenset({"script", "style", "noscript", "iframe", "svg"})
VOID = frozenset({"area", "base", "basefont", "bgsound", "br", "col", "embed", "frame", "hr", "img",
                  "input", "keygen", "link", "meta", "param", "source", "track", "wbr"})
HEAD_ONLY = frozenset({"base", "basefont", "bgsound", "link", "meta", "noframes", "script", "style",
                       "template", "title"})
HEAD_NOSCRIPT_OK = frozenset({"basefont", "bgsound", "link", "meta", "noframes", "style"})
RAW_TEXT = frozenset({"iframe", "noembed", "noframes", "xmp", "title", "textarea"})
RCDATA = frozenset({"title", "textarea"})
CLOSES_P = frozenset({"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
                      "div", "dl", "fieldset", "figcaption", "figure", "footer", "header", "hgroup",
                      "main", "menu", "nav", "ol", "p", "search", "section", "summary", "ul", "h1",
                      "h2", "h3", "h4", "h5", "h6", "pre", "listing", "form", "table", "hr", "xmp"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CAPTURED_HEADINGS = frozenset({"h1", "h2", "h3"})
# Start tags that end svg or math foreign content.
BREAKOUT = frozenset({"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt",
                      "em", "embed", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "i", "img", "li",
                      "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small", "span",
                      "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"})
BLOCKS = frozenset({"address", "article", "aside", "blockquote", "br", "dd", "details", "dialog", "div",
                    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
                    "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
                    "table", "td", "th", "tr", "ul", "caption", "tbody", "thead", "tfoot"})
ARTICLE_CONTAINERS = frozenset({"article", "main"})
BOILERPLATE_CONTAINERS = frozenset({"nav", "aside", "footer", "header", "form"})
# class or id words that mark navigation, ads and other page furniture
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(ad|ads|advert|banner|sponsor|sidebar|comment|comments|footer|nav|menu|share|"
    r"social|related|promo|cookie)(?:$|[\s_-])", re.I)
PARAGRAPHS = frozenset({"p", "pre", "blockquote", "li", "td", "dd"})

# Elements that stand inside a passage of text; all others end one.
INLINE = frozenset({"a", "abbr", "b", "code", "em", "i", "img", "small", "span", "strong", "sub", "sup", "u"})
# Elements whose end also ends links left open inside them.
CELLS = frozenset({"td", "th", "tr", "table", "caption", "object", "marquee"})

ASCII_WS = "\t\n\x0c\r "
_ENTITY_REF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")

_MODE_BEFORE_HEAD, _MODE_IN_HEAD, _MODE_AFTER_HEAD, _MODE_IN_BODY = range(4)


def _unescape_attr(value: str) -> str:
    """Decode character references in an attribute value.

    Unlike text, a named reference without ``;`` followed by ``=`` or an
    alphanumeric character stays literal inside an attribute value.
    """
    if "&" not in value:
        return value

    def repl(m):
        ref = m.group(1)
        if ref[0] == "#":
            return _html.unescape(m.group(0))
        if ref.endswith(";") and ref in _ENTITIES:
            return _ENTITIES[ref]
        follow = value[m.end():m.end() + 1]
        for n in range(len(ref), 1, -1):
            name = ref[:n]
            if name in _ENTITIES:
                nxt = ref[n:n + 1] or follow
                if nxt and (nxt.isalnum() or nxt == "="):
                    return m.group(0)
                return _ENTITIES[name] + ref[n:]
        return m.group(0)

    return _ENTITY_REF.sub(repl, value)


def _raw_attrs(text: str) -> list:
    """Attributes of a start tag as written, without entity decoding."""
    m = _hp.tagfind_tolerant.match(text, 1)
    k = m.end() if m else 1
    attrs = []
    while k < len(text):
        m = _hp.attrfind_tolerant.match(text, k)
        if not m:
            break
        name, rest, value = m.group(1, 2, 3)
        if not rest:
            value = None
        elif value[:1] == "'" == value[-1:] or value[:1] == '"' == value[-1:]:
            value = value[1:-1]
        attrs.append((name.lower(), value))
        k = m.end()
    return attrs


class _Scanner(_hp.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.mode = _MODE_BEFORE_HEAD
        self.stack = []           # open elements: [tag, attrs-derived flags]
        self.noise = 0            # open noise elements
        self.foreign = 0          # open svg / math elements
        self.template = 0
        self.head_noscript = False
        self.title = None
        self.title_buf = None
        self.lang = None
        self.body = []
        self.metas = []           # (content, in_noise)
        self.links = []           # [label parts, href, in_noise, noise depth at open]
        self.images = []          # (alt, src, in_noise)
        self.headings = []        # [parts]
        self.open_links = []
        self.open_headings = []
        self.segments = []        # (text, link_chars, in_article, in_boiler, is_para)
        self.seg = []
        self.seg_links = 0
        self.raw_pending = None   # element whose raw text we are inside
        self.cuts = []            # places in ``body`` where a passage ends
        self.unclosed = []        # hrefs of links whose parent ended before them; they go on with the next text
        self.first_line = False   # just after the start of an element that drops a first line end

    # -- helpers ---------------------------------------------------------
    def _cut(self, tag):
        if tag not in INLINE and (not self.cuts or self.cuts[-1] != len(self.body)):
            self.cuts.append(len(self.body))

    def _flush(self):
        if self.seg:
            text = "".join(self.seg)
            art = boil = para = False
            for tag, flags in self.stack:
                if tag in ARTICLE_CONTAINERS:
                    art = True
                if tag in BOILERPLATE_CONTAINERS or flags:
                    boil = True
                if tag in PARAGRAPHS:
                    para = True
            self.segments.append((text, self.seg_links, art, boil, para))
        self.seg = []
        self.seg_links = 0

    def _push(self, tag, attrs=None):
        self._cut(tag)
        self.first_line = tag in ("pre", "listing", "textarea")
        boiler = False
        if attrs:
            for k, v in attrs:
                if k in ("class", "id") and v and BOILERPLATE_NAMES.search(v):
                    boiler = True
        self.stack.append((tag, boiler))
        if tag in NOISE:
            self.noise += 1
        if tag in ("svg", "math"):
            self.foreign += 1

    def _pop(self):
        if self.stack[-1][0] in BLOCKS:
            # Text before a block's end belongs to that block.
            self._flush()
        tag, _ = self.stack.pop()
        self._cut(tag)
        if tag in NOISE:
            self.noise -= 1
        if tag in ("svg", "math"):
            self.foreign -= 1
        if tag == "a" and self.open_links:
            self.open_links.pop()
        elif tag in CAPTURED_HEADINGS and self.open_headings:
            self.open_headings.pop()
        elif tag == "title" and self.title_buf is not None:
            if self.title is None:
                self.title = "".join(self.title_buf)
            self.title_buf = None
        return tag

    def _pop_until(self, names, stop=()):
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i][0]
            if t in names:
                while len(self.stack) > i:
                    if self.stack[-1][0] == "a" and len(self.stack) > i + 1 and self.open_links and not self.foreign:
                        self.unclosed.append(self.open_links[-1][1])
                    self._pop()
                if t in CELLS:
                    self.unclosed = []
                return True
            if t in stop:
                return False
        return False

    def _start_body(self):
        if self.head_noscript:
            self._pop_until(("noscript",))
            self.head_noscript = False
        self.mode = _MODE_IN_BODY

    def _reopen_links(self):
        """Links whose parent ended before them go on in the next one, as further links."""
        if self.unclosed and not self.raw_pending:
            hrefs, self.unclosed = [h for h in self.unclosed if h is not None][-1:], []
            for href in hrefs:
                self._push("a")
                self._open_link({"href": href})

    # -- text ------------------------------------------------------------
    def _text(self, data):
        if self.first_line:
            data, self.first_line = data.removeprefix("\n"), False
        if not data or self.template:
            return
        self._reopen_links()
        if self.mode != _MODE_IN_BODY and self.raw_pending is None:
            stripped = data.lstrip(ASCII_WS)
            if not stripped:
                return
            data = stripped
            self._start_body()
        if self.title_buf is not None:
            self.title_buf.append(data)
        if self.mode == _MODE_IN_BODY:
            if self.noise == 0:
                self.body.append(data)
                self.seg.append(data)
                if self.open_links:
                    self.seg_links += len(data)
            for link in self.open_links:
                # Text of noise elements nested in a link is not part of its label.
                if self.noise == link[3]:
                    link[0].append(data)
            for h in self.open_headings:
                h.append(data)

    def handle_data(self, data):
        if self.raw_pending in RCDATA:
            data = _html.unescape(data)
        self._text(data)

    # -- tags ------------------------------------------------------------
    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.foreign and tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self._pop()

    def handle_starttag(self, tag, attrs):
        self.first_line = False
        if self.template:
            if tag == "template":
                self.template += 1
            return
        raw = self.get_starttag_text() or ""
        if "&" in raw:
            attrs = [(k, _unescape_attr(v) if v is not None else None) for k, v in _raw_attrs(raw)]
        first = {}
        for k, v in attrs:
            if k not in first:
                first[k] = "" if v is None else v
        if tag == "html":
            if self.lang is None and "lang" in first:
                self.lang = first["lang"]
            return
        if self.foreign:
            if tag in BREAKOUT or (tag == "font" and any(k in first for k in ("color", "face", "size"))):
                while self.foreign:
                    self._pop()
            else:
                self._foreign_start(tag, first)
                return
        if self.mode != _MODE_IN_BODY:
            if tag == "head":
                if self.mode == _MODE_BEFORE_HEAD:
                    self.mode = _MODE_IN_HEAD
                return
            if self.mode == _MODE_BEFORE_HEAD:
                self.mode = _MODE_IN_HEAD
            if self.head_noscript and tag not in HEAD_NOSCRIPT_OK:
                self._pop_until(("noscript",))
                self.head_noscript = False
            if tag == "noscript" and self.mode == _MODE_IN_HEAD and not self.head_noscript:
                self.head_noscript = True
                self._push("noscript")
                return
            if tag in HEAD_ONLY:
                self._element(tag, first)
                return
            if tag == "body":
                self._start_body()
                return
            self._start_body()
        if tag in ("body", "head"):
            return
        self._body_start(tag, first)

    def _foreign_start(self, tag, attrs):
        if tag == "a" and "href" in attrs:
            self._open_link(attrs)
            self.stack.append(("a", False))
            return
        self._push(tag)

    def _open_link(self, attrs):
        entry = [[], attrs["href"], self.noise > 0, self.noise]
        self.links.append(entry)
        self.open_links.append(entry)

    def _element(self, tag, attrs):
        """Elements that behave the same in head and body."""
        if tag == "meta":
            if "content" in attrs:
                self.metas.append((attrs["content"], self.noise > 0))
            return
        if tag in VOID or tag == "template":
            self._cut(tag)
            self.template = int(tag == "template")
            return
        self._push(tag, None)
        if tag == "title":
            self.title_buf = []
        if tag in RAW_TEXT:
            self.set_cdata_mode(tag)
            self.raw_pending = tag
        elif tag in ("script", "style"):
            self.raw_pending = tag

    def _body_start(self, tag, attrs):
        if tag in HEAD_ONLY:
            self._element(tag, attrs)
            return
        if tag in CLOSES_P:
            self._pop_until(("p",), stop=("button", "table", "td", "th", "html"))
        if tag == "li":
            self._pop_until(("li",), stop=("ul", "ol", "table", "td", "th", "html"))
        elif tag in ("dd", "dt"):
            self._pop_until(("dd", "dt"), stop=("dl", "table", "td", "th", "html"))
        elif tag in HEADINGS:
            if self.stack and self.stack[-1][0] in HEADINGS:
                self._pop()
        elif tag == "a":
            self.unclosed = []
            if any(t == "a" for t, _ in self.stack):
                self._pop_until(("a",))
        elif tag in ("td", "th"):
            self._pop_until(("td", "th"), stop=("tr", "table"))
        elif tag == "tr":
            self._pop_until(("tr",), stop=("table",))
        elif tag == "option":
            if self.stack and self.stack[-1][0] == "option":
                self._pop()
        if tag in BLOCKS:
            self._flush()
        elif tag != "a":
            self._reopen_links()
        if tag == "img":
            if "src" in attrs:
                self.images.append((attrs.get("alt", ""), attrs["src"], self.noise > 0))
            return
        if tag in VOID:
            self._cut(tag)
            return
        if tag == "a" and "href" in attrs:
            self._push(tag, attrs.items())
            self._open_link(attrs)
            return
        if tag == "a":
            self._push(tag, attrs.items())
            self.open_links.append([[], None, True, self.noise])
            return
        self._push(tag, attrs.items())
        if tag in CAPTURED_HEADINGS:
            parts = []
            self.headings.append(parts)
            self.open_headings.append(parts)
        if tag in RAW_TEXT:
            self.set_cdata_mode(tag)
            self.raw_pending = tag
        elif tag in ("script", "style"):
            self.raw_pending = tag

    def handle_endtag(self, tag):
        self.first_line = False
        if self.template:
            if tag == "template":
                self.template -= 1
            return
        if self.raw_pending == tag:
            self.raw_pending = None
            self._pop_until((tag,))
            return
        if self.mode != _MODE_IN_BODY:
            if tag == "head" and self.mode in (_MODE_BEFORE_HEAD, _MODE_IN_HEAD) and not self.head_noscript:
                self.mode = _MODE_AFTER_HEAD
                return
            if tag == "noscript" and self.head_noscript:
                self._pop_until(("noscript",))
                self.head_noscript = False
                return
            if tag not in ("body", "html", "br"):
                return
            self._start_body()
        if tag in ("body", "html"):
            return
        if tag == "br":
            self._flush()
            self._cut(tag)
            return
        if tag == "a":
            self.unclosed = []
        if tag in HEADINGS:
            self._pop_until(HEADINGS)
            return
        if tag == "li":
            self._pop_until(("li",), stop=("ul", "ol"))
            return
        if tag == "p":
            if not self._pop_until(("p",), stop=("button", "table", "td", "th", "html")):
                self._flush()
                self._cut(tag)
            return
        self._pop_until((tag,))

    def close(self):
        super().close()
        while self.stack:
            self._pop()
        self._flush()


def scan(html_text: str | None) -> _Scanner:
    """Scan a page; ``None`` counts as an empty document."""
    sc = _Scanner()
    text = html_text or ""
    if "\r" in text:
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    if "\x00" in text:
        text = text.replace("\x00", "")
    sc.feed(text)
    sc.close()
    return sc


# JavaScript's \s: ASCII whitespace, vertical tab, no-break space, U+1680,
# U+2000 to U+200A, line and paragraph separators, U+202F, U+205F, U+3000
# and the byte-order mark.
JS_SPACE = "\t\n\x0b\x0c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a" \
           "\u2028\u2029\u202f\u205f\u3000\ufeff"
_JS_SPACE_RUN = re.compile("[" + re.escape(JS_SPACE) + "]+")
# A segment with more than this share of link text counts as navigation.
MAX_LINK_DENSITY = 1.0 / 3.0


def normalize_space(text: str) -> str:
    return _JS_SPACE_RUN.sub(" ", text).strip(JS_SPACE)


def passages(sc: _Scanner) -> list[str]:
    """Body text in pieces that no element but inline ones interrupts, white space normalized, empty ones dropped."""
    edges = [0, *sc.cuts, len(sc.body)]
    pieces = (normalize_space("".join(sc.body[a:b])) for a, b in zip(edges, edges[1:]))
    return [p for p in pieces if p]


def main_content(sc: _Scanner) -> dict:
    """Article text without boilerplate, and its excerpt, of a scanned page.

    Text is split at block boundaries.  When the page has segments inside
    ``article`` or ``main``, those are the content; otherwise segments inside
    navigation, asides, footers or containers named like page furniture are
    dropped, as are segments whose link text exceeds a third of their text
    (shallow text features in the manner of Kohlschuetter et al., WSDM 2010).
    With nothing left the whole body text is used.  The excerpt is the first
    kept paragraph-like segment that is not link-dense.  Both are
    whitespace-normalized and uncut.
    """
    segs = []
    for text, link_chars, in_article, in_boiler, is_para in sc.segments:
        t = normalize_space(text)
        if t:
            segs.append((t, link_chars <= len(t) * MAX_LINK_DENSITY, in_article, in_boiler, is_para))
    kept = [x for x in segs if x[2]] or [x for x in segs if x[1] and not x[3]]
    content = " ".join(x[0] for x in kept) if kept else "".join(sc.body)
    excerpt = next((x[0] for x in kept if x[4] and x[1]), "")
    return {"content": normalize_space(content), "excerpt": excerpt}
