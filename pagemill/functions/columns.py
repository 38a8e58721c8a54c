"""Native Column expressions for the text rules the jobs share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript's \s: ASCII whitespace, vertical tab, no-break space, U+1680,
# U+2000 to U+200A, line and paragraph separators, U+202F, U+205F, U+3000
# and the byte-order mark.
JS_WS = r"[\t\n\x{000B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
ASCII_WS = r"[\t\n\f\r ]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_space(c) -> Column:
    """Runs of JavaScript whitespace become one space; both ends trimmed."""
    return F.trim(F.regexp_replace(_c(c), JS_WS + "+", " "))


def js_trim(c) -> Column:
    """Trim JavaScript whitespace from both ends."""
    return F.regexp_replace(_c(c), "^" + JS_WS + "+|" + JS_WS + "+$", "")


def collapse_ascii_space(c) -> Column:
    """Runs of ASCII whitespace become one space; both ends trimmed."""
    return F.trim(F.regexp_replace(_c(c), ASCII_WS + "+", " "))


def cut(c, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(_c(c), 1, n)


def non_empty(c) -> Column:
    c = _c(c)
    return c.isNotNull() & (c != "")


def first_non_empty(*cols) -> Column:
    """First value that is neither null nor ''."""
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in cols])


def field_label(c) -> Column:
    """Heading label of a payload key.

    '_' becomes a space; an ASCII letter a-z that starts the text or follows
    anything but an ASCII letter or digit is upper-cased.  ``initcap`` would
    also lower-case the rest, so the text is split before each such letter.
    """
    spaced = F.regexp_replace(_c(c), "_", " ")
    pieces = F.split(spaced, "(?<![A-Za-z0-9])(?=[a-z])")
    fixed = F.transform(
        pieces,
        lambda p: F.when(p.rlike("^[a-z]"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
        .otherwise(p),
    )
    return F.array_join(fixed, "")


def url_slug(c) -> Column:
    """File-name slug of a URL: non-alphanumeric runs to '_', first 40, else 'page'."""
    s = F.substring(F.regexp_replace(_c(c), "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.when(s == "", F.lit("page")).otherwise(s)


def chunks(c, size: int, limit: int | None = None) -> Column:
    """Consecutive pieces of ``size`` code points (first ``limit`` points only)."""
    c = _c(c)
    if limit is not None:
        c = F.substring(c, 1, limit)
    n = F.char_length(c)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / size).cast("int") - 1, F.lit(0)))
    return F.when(n > 0, F.transform(starts, lambda i: F.substring(c, i * size + 1, size))).otherwise(
        F.array().cast("array<string>"))


def text_lines(c, max_lines: int = 200, max_chars: int = 2000) -> Column:
    """Lines of a text: split at runs of '\\n', empty pieces dropped, then the first
    ``max_lines`` kept and each cut to ``max_chars`` code points."""
    pieces = F.filter(F.split(_c(c), "\n+"), lambda p: p != "")
    return F.transform(F.slice(pieces, 1, max_lines), lambda p: F.substring(p, 1, max_chars))


def ok_status(c) -> Column:
    c = _c(c)
    return (c >= 200) & (c <= 299)
