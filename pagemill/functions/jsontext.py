"""Strict JSON parsing and JavaScript-compatible JSON printing.

Crawler output files and model replies are JSON documents whose rendering
depends on details Spark's JSON functions do not reproduce: key order follows
JavaScript property order (canonical integer keys first, ascending, then
insertion order), numbers print as JavaScript prints them (``1`` not ``1.0``,
``1e+21``), and parsing must be strict (no ``NaN``, no single quotes, nothing
trailing).  These helpers run inside Arrow-batched UDFs, one document per row.
"""

from __future__ import annotations

import json
import math
import re

KINDS = ("string", "number", "boolean", "array", "object", "null")


def loads_lenient(text):
    """Parse JSON text strictly, or None when it is null or not valid JSON."""
    if text is None:
        return None
    try:
        return loads_strict(text)
    except (ValueError, RecursionError):
        return None


class _Strict(json.JSONDecoder):
    def __init__(self):
        super().__init__(parse_constant=_reject_constant, parse_int=_integer)


def _integer(digits):
    """An integer; one too long for Python's parser is far outside JavaScript's exact range anyway."""
    return int(digits) if len(digits) < 400 else float(digits)


def _reject_constant(name):
    raise ValueError("invalid JSON constant " + name)


_DECODER = _Strict()


def loads_strict(text: str):
    """Parse exactly one JSON value (RFC 8259); raise ``ValueError`` otherwise."""
    if text is None:
        raise ValueError("no content")
    value, end = _DECODER.raw_decode(text, _skip_ws(text, 0))
    if _skip_ws(text, end) != len(text):
        raise ValueError("trailing text at character %d" % end)
    return _as_js(value)


def _skip_ws(text, i):
    n = len(text)
    while i < n and text[i] in " \t\n\r":
        i += 1
    return i


def _as_js(value):
    """Numbers become what JavaScript's JSON.parse would hold."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, int):
        return value if abs(value) < 2 ** 53 else float(value)
    if isinstance(value, float):
        return value
    if isinstance(value, list):
        return [_as_js(v) for v in value]
    if isinstance(value, dict):
        return {k: _as_js(v) for k, v in value.items()}
    return value


def _is_index(key: str) -> bool:
    return len(key) <= 10 and key.isdigit() and key.isascii() and (key == "0" or key[0] != "0") and int(key) < 2 ** 32 - 1


def js_items(obj: dict):
    """Entries of an object in JavaScript property order."""
    idx = [k for k in obj if _is_index(k)]
    if not idx:
        return list(obj.items())
    idx.sort(key=int)
    rest = [k for k in obj if not _is_index(k)]
    return [(k, obj[k]) for k in idx + rest]


def js_number(x) -> str:
    """Number formatted as JavaScript's Number.prototype.toString."""
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if math.isnan(x) or math.isinf(x):
        return "null"
    if x == 0:
        return "0"
    sign = "-" if x < 0 else ""
    r = repr(abs(x))
    if "e" in r:
        mant, exp = r.split("e")
        exp = int(exp)
    else:
        mant, exp = r, 0
    if "." in mant:
        ip, fp = mant.split(".")
    else:
        ip, fp = mant, ""
    if fp == "0":
        fp = ""
    digits = (ip + fp).lstrip("0")
    lead = len(ip + fp) - len((ip + fp).lstrip("0"))
    n = len(ip) + exp - lead
    digits = digits.rstrip("0") or "0"
    k = len(digits)
    if k <= n <= 21:
        s = digits + "0" * (n - k)
    elif 0 < n <= 21:
        s = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        s = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        es = ("+" if e >= 0 else "-") + str(abs(e))
        s = digits[0] + ("." + digits[1:] if k > 1 else "") + "e" + es
    return sign + s


_SURROGATE = re.compile("[\ud800-\udfff]")


def _str(s: str) -> str:
    """A JSON string; half of a surrogate pair, which no encoding can hold, stays an escape."""
    return _SURROGATE.sub(lambda m: "\\u%04x" % ord(m[0]), json.dumps(s, ensure_ascii=False))


def encodable(value):
    """``value`` with every half surrogate pair in its texts replaced by U+FFFD."""
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    if isinstance(value, (list, tuple)):
        return type(value)(encodable(v) for v in value)
    if isinstance(value, dict):
        return {k: encodable(v) for k, v in value.items()}
    return value


def dumps(value, indent: int = 0, _level: int = 0, js_order: bool = True) -> str:
    """JSON text as JavaScript's JSON.stringify(value, null, indent) prints it.

    With ``js_order=False`` object keys keep their stored order.
    """
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (int, float)):
        return js_number(value)
    if isinstance(value, str):
        return _str(value)
    if isinstance(value, list):
        if not value:
            return "[]"
        parts = [dumps(v, indent, _level + 1, js_order) for v in value]
        return _wrap("[", "]", parts, indent, _level)
    if isinstance(value, dict):
        if not value:
            return "{}"
        sep = ": " if indent else ":"
        items = js_items(value) if js_order else value.items()
        parts = [_str(k) + sep + dumps(v, indent, _level + 1, js_order) for k, v in items]
        return _wrap("{", "}", parts, indent, _level)
    return _str(str(value))


def _wrap(open_, close, parts, indent, level):
    if not indent:
        return open_ + ",".join(parts) + close
    pad = "\n" + " " * (indent * (level + 1))
    return open_ + pad + ("," + pad).join(parts) + "\n" + " " * (indent * level) + close


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def falsy(value) -> bool:
    """JavaScript falsiness for JSON values: null, false, 0 and ''."""
    if value is None or value is False or value == "":
        return True
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return value == 0 or (isinstance(value, float) and math.isnan(value))
    return False


def as_text(value) -> str:
    """Text of a value as the page renderer prints it: strings as is, the rest as compact JSON."""
    if isinstance(value, str):
        return value
    return dumps(value)
