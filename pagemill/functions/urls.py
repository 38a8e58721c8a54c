"""URL parsing and serialization following the WHATWG URL standard.

Links on crawled pages are resolved against the page's requested URL the way
a browser does it: scheme and host lower-cased, default ports dropped, dot
segments removed, non-ASCII percent-encoded as UTF-8 and hosts converted with
IDNA.  Python's ``urllib.parse`` does none of these, so this module carries a
small parser for the parts of the standard that web pages use.  It runs per
row inside Arrow-batched UDFs (see ``url_key`` and ``resolve_url``).
"""

from __future__ import annotations

import ipaddress
import re

SPECIAL_PORTS = {"http": 80, "https": 443, "ws": 80, "wss": 443, "ftp": 21, "file": None}

_C0_SPACE = "".join(chr(i) for i in range(0x21))
_TAB_NL = re.compile(r"[\t\n\r]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+\-.]*:")

# Percent-encode sets of the URL standard, as the extra ASCII characters each
# set adds on top of C0 controls and everything above U+007E.
_FRAGMENT_SET = frozenset(' "<>`')
_QUERY_SET = frozenset(' "#<>')
_SPECIAL_QUERY_SET = _QUERY_SET | frozenset("'")
_PATH_SET = _QUERY_SET | frozenset("?^`{}")
_USERINFO_SET = _PATH_SET | frozenset("/:;=@[\\]|")
_FORBIDDEN_HOST = frozenset("\x00\t\n\r #/:<>?@[\\]^|")
_FORBIDDEN_DOMAIN = _FORBIDDEN_HOST | frozenset("%\x7f") | frozenset(chr(i) for i in range(0x20))


class URLError(ValueError):
    """Raised when a string is not a valid URL."""


def _encode(text: str, extra: frozenset) -> str:
    out = []
    for ch in text:
        o = ord(ch)
        if o < 0x20 or o > 0x7E or ch in extra:
            out.append("".join("%%%02X" % b for b in ch.encode("utf-8", "replace")))
        else:
            out.append(ch)
    return "".join(out)


def _percent_decode(text: str) -> bytes:
    raw = text.encode("utf-8", "replace")
    out = bytearray()
    i = 0
    while i < len(raw):
        b = raw[i]
        if b == 0x25 and i + 2 < len(raw) and re.match(rb"[0-9A-Fa-f]{2}", raw[i + 1:i + 3]):
            out.append(int(raw[i + 1:i + 3], 16))
            i += 3
        else:
            out.append(b)
            i += 1
    return bytes(out)


def _parse_ipv4_number(part: str):
    if part == "":
        return None
    base = 10
    if part[:2] in ("0x", "0X"):
        part, base = part[2:], 16
    elif len(part) > 1 and part[0] == "0":
        part, base = part[1:], 8
    if part == "":
        return 0
    try:
        return int(part, base)
    except ValueError:
        return None


def _ends_in_number(host: str) -> bool:
    parts = host.split(".")
    if parts[-1] == "":
        if len(parts) == 1:
            return False
        parts = parts[:-1]
    last = parts[-1]
    if last and all(c in "0123456789" for c in last):
        return True
    return _parse_ipv4_number(last) is not None and last[:2] in ("0x", "0X")


def _parse_ipv4(host: str) -> str:
    parts = host.split(".")
    if parts[-1] == "" and len(parts) > 1:
        parts = parts[:-1]
    if len(parts) > 4:
        raise URLError("ipv4")
    nums = []
    for p in parts:
        n = _parse_ipv4_number(p)
        if n is None:
            raise URLError("ipv4")
        nums.append(n)
    if any(n > 255 for n in nums[:-1]) or nums[-1] >= 256 ** (5 - len(nums)):
        raise URLError("ipv4")
    value = nums[-1]
    for i, n in enumerate(nums[:-1]):
        value += n * 256 ** (3 - i)
    return ".".join(str((value >> s) & 255) for s in (24, 16, 8, 0))


def _domain_to_ascii(domain: str) -> str:
    labels = domain.split(".")
    out = []
    for label in labels:
        if label and any(ord(c) > 0x7F for c in label):
            try:
                out.append(label.encode("idna").decode("ascii"))
            except UnicodeError as exc:
                raise URLError("idna") from exc
        else:
            out.append(label.lower())
    return ".".join(out)


def _parse_host(text: str, special: bool) -> str:
    if text.startswith("["):
        if not text.endswith("]"):
            raise URLError("ipv6")
        try:
            addr = ipaddress.IPv6Address(text[1:-1])
        except ValueError as exc:
            raise URLError("ipv6") from exc
        return "[" + addr.compressed + "]"
    if not special:
        if any(c in _FORBIDDEN_HOST for c in text):
            raise URLError("host")
        return _encode(text, frozenset())
    domain = _percent_decode(text).decode("utf-8", "replace")
    ascii_domain = _domain_to_ascii(domain.lower() if domain.isascii() else domain)
    if ascii_domain == "" or any(c in _FORBIDDEN_DOMAIN for c in ascii_domain):
        raise URLError("host")
    if _ends_in_number(ascii_domain):
        return _parse_ipv4(ascii_domain)
    return ascii_domain


_SINGLE_DOT = {".", "%2e"}
_DOUBLE_DOT = {"..", ".%2e", "%2e.", "%2e%2e"}


def _apply_path(segments: list, text: str, special: bool) -> list:
    """Append the path ``text`` (no leading slash) to ``segments``."""
    parts = re.split(r"[/\\]", text) if special else text.split("/")
    for i, seg in enumerate(parts):
        last = i == len(parts) - 1
        low = seg.lower()
        if low in _DOUBLE_DOT:
            if segments:
                segments.pop()
            if last:
                segments.append("")
        elif low in _SINGLE_DOT:
            if last:
                segments.append("")
        else:
            segments.append(_encode(seg, _PATH_SET))
    return segments


class URL:
    __slots__ = ("scheme", "userinfo", "host", "port", "path", "opaque", "query", "fragment")

    def __init__(self):
        self.scheme = ""
        self.userinfo = ""
        self.host = None
        self.port = None
        self.path = []
        self.opaque = None
        self.query = None
        self.fragment = None

    @property
    def special(self) -> bool:
        return self.scheme in SPECIAL_PORTS

    def copy(self) -> "URL":
        u = URL()
        for k in URL.__slots__:
            v = getattr(self, k)
            setattr(u, k, list(v) if isinstance(v, list) else v)
        return u

    def serialize(self, fragment: bool = True) -> str:
        out = [self.scheme, ":"]
        if self.host is not None:
            out.append("//")
            if self.userinfo:
                out.append(self.userinfo + "@")
            out.append(self.host)
            if self.port is not None:
                out.append(":%d" % self.port)
        if self.opaque is not None:
            out.append(self.opaque)
        else:
            if self.host is None and len(self.path) > 1 and self.path[0] == "":
                out.append("/.")
            out.append("".join("/" + s for s in self.path))
        if self.query is not None:
            out.append("?" + self.query)
        if fragment and self.fragment is not None:
            out.append("#" + self.fragment)
        return "".join(out)


def _split_tail(rest: str, special: bool):
    """Split ``rest`` into (before, query, fragment)."""
    fragment = None
    if "#" in rest:
        rest, fragment = rest.split("#", 1)
    query = None
    if "?" in rest:
        rest, query = rest.split("?", 1)
    return rest, query, fragment


def _set_tail(url: URL, query, fragment):
    if query is not None:
        url.query = _encode(query, _SPECIAL_QUERY_SET if url.special else _QUERY_SET)
    if fragment is not None:
        url.fragment = _encode(fragment, _FRAGMENT_SET)


def _parse_authority(url: URL, rest: str) -> str:
    """Parse ``host[:port]`` at the start of ``rest``; return what follows."""
    special = url.special
    stop = re.search(r"[/?#\\]" if special else r"[/?#]", rest)
    end = stop.start() if stop else len(rest)
    authority, rest = rest[:end], rest[end:]
    if "@" in authority:
        info, authority = authority.rsplit("@", 1)
        user, _, password = info.partition(":")
        userinfo = _encode(user, _USERINFO_SET)
        if password:
            userinfo += ":" + _encode(password, _USERINFO_SET)
        url.userinfo = userinfo
    hostport = authority
    port = None
    m = re.match(r"^(\[[^\]]*\]|[^:]*)(?::(.*))?$", hostport, re.S)
    if m is None:
        raise URLError("authority")
    host_text, port_text = m.group(1), m.group(2)
    if port_text:
        if not port_text.isdigit() or not port_text.isascii():
            raise URLError("port")
        port = int(port_text)
        if port > 65535:
            raise URLError("port")
    if host_text == "":
        if special or url.userinfo or port is not None:
            raise URLError("empty host")
        url.host = ""
    else:
        url.host = _parse_host(host_text, special)
    if port is not None and SPECIAL_PORTS.get(url.scheme, -1) != port:
        url.port = port
    return rest


def parse(text: str, base: URL | None = None) -> URL:
    """Parse ``text`` against ``base``; raise ``URLError`` on failure."""
    s = _TAB_NL.sub("", text.strip(_C0_SPACE))
    m = _SCHEME.match(s)
    if m:
        scheme = m.group(0)[:-1].lower()
        rest = s[m.end():]
        special = scheme in SPECIAL_PORTS
        if special and base is not None and base.scheme == scheme and not rest[:1] in ("/", "\\"):
            return _relative(rest, base)
        url = URL()
        url.scheme = scheme
        if special:
            rest = rest.lstrip("/\\")
            rest = _parse_authority(url, rest)
            path, query, fragment = _split_tail(rest, True)
            url.path = _apply_path([], path[1:] if path[:1] in ("/", "\\") else path, True)
        elif rest.startswith("//"):
            rest = _parse_authority(url, rest[2:])
            path, query, fragment = _split_tail(rest, False)
            url.path = _apply_path([], path[1:], False) if path else []
        elif rest.startswith("/"):
            path, query, fragment = _split_tail(rest, False)
            url.path = _apply_path([], path[1:], False)
        else:
            path, query, fragment = _split_tail(rest, False)
            url.opaque = _encode(path.rstrip(" ") if (query is None and fragment is None) else path, frozenset())
        _set_tail(url, query, fragment)
        return url
    if base is None:
        raise URLError("relative URL without a base")
    if base.opaque is not None:
        if s.startswith("#"):
            url = base.copy()
            url.fragment = None
            _set_tail(url, None, s[1:])
            return url
        raise URLError("relative URL against an opaque base")
    return _relative(s, base)


def _relative(s: str, base: URL) -> URL:
    special = base.special
    slashes = ("/", "\\") if special else ("/",)
    url = base.copy()
    url.fragment = None
    if s[:1] in slashes and s[1:2] in slashes:
        url = URL()
        url.scheme = base.scheme
        rest = _parse_authority(url, s[2:].lstrip("/\\") if special else s[2:])
        path, query, fragment = _split_tail(rest, special)
        url.path = _apply_path([], path[1:], special) if path else ([""] if special else [])
        _set_tail(url, query, fragment)
        return url
    path, query, fragment = _split_tail(s, special)
    if path == "" and query is None:
        # Empty reference or fragment only: keep the base path and query.
        _set_tail(url, None, fragment)
        return url
    url.query = None
    if path == "":
        pass
    elif path[:1] in slashes:
        url.path = _apply_path([], path[1:], special)
    else:
        segs = list(base.path)
        if segs:
            segs.pop()
        url.path = _apply_path(segs, path, special)
    _set_tail(url, query, fragment)
    return url


def serialize(text: str | None, base: str | None = None, fragment: bool = True) -> str | None:
    """Serialized form of ``text`` resolved against ``base``; None if invalid."""
    if text is None:
        return None
    try:
        b = parse(base) if base is not None else None
        return parse(text, b).serialize(fragment)
    except (URLError, ValueError):
        return None


def host_of(serialized: str | None) -> str | None:
    """Host of an already serialized URL, or None when it has none."""
    if serialized is None:
        return None
    try:
        u = parse(serialized)
    except (URLError, ValueError):
        return None
    return u.host or None
