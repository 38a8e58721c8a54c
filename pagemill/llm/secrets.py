"""Secrets in texts, including those wrapped in layers of encoding.

A worklist starts with the text itself.  Every layer taken from it is scanned
for secrets, then unwrapped: URL, Unicode and character-reference escapes are
decoded in place, and runs of base64, also those wrapped over several lines,
are decoded on their own and decompressed if they hold gzip or zlib data.
Other text may run into base64 without a break, as in a path or after a prefix;
so a run that makes no sense from its start is also read from every other one.
Bytes that are not readable text are replaced, so they hide nothing around
them.  New layers go back to the worklist until none is left.  A layer whose content was already
seen at the same place is dropped, so self-reproducing data ends too.  Spans
are always positions in the original text: each layer knows which original
characters every one of its own characters came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DOCUMENTS, map_batches, read

#: Kinds of secrets in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SHORTEST_VALUE = 6
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u(?:([0-9A-Fa-f]{4})|\{([0-9A-Fa-f]{1,6})\})|\\x([0-9A-Fa-f]{2})"
                      r"|&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));")
#: A run of base64 with the lines that follow it; line ends may be escaped as in JSON.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:(?:\r|\\r)?(?:\n|\\n)[A-Za-z0-9+/_-]+)*+={0,2}")
_LINE_END = re.compile(r"(?:\r|\\r)?(?:\n|\\n)")
_SHORTEST_RUN = 16
_UNREADABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
#: Compressed data that unpacks to more bytes is scanned in pieces of this size, which share ``OVERLAP`` bytes.
LARGEST_LAYER, OVERLAP = 64 << 20, 64 << 10
#: What shifted data must hold to be worth a look, and how compressed data starts in base64.
_PROMISING = re.compile(rb"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\[ux]|&#|[A-Za-z0-9+/_-]{16}")
_COMPRESSED = re.compile(r"H4sI|eJ[w-z0-3]|eNo|eAE|eF4")
MASK = "[SECRET]"


def scan(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets written plainly in ``text``."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= _SHORTEST_VALUE]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


class _Layer:
    """Decoded text; ``starts`` and ``ends`` give the original span of each character, or of all of them."""

    def __init__(self, text: str, starts, ends):
        self.text, self.starts, self.ends = text, starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        if isinstance(self.starts, int):
            return self.starts, self.ends
        return int(self.starts[start]), int(self.ends[end - 1])

    def inner(self, text: str, places: np.ndarray, stop: int) -> _Layer:
        """A layer whose characters start at ``places`` of this one, the last of them ending before ``stop``."""
        if isinstance(self.starts, int):
            return _Layer(text, self.starts, self.ends)
        # A character reaches to where the one after the next starts, at most two places on.
        last = np.minimum(places + 1, stop - 1) if places[0] != places[-1] else np.full(len(places), stop - 1)
        return _Layer(text, self.starts[places], self.ends[last])


def _character(code: str, base: int) -> str:
    point = int(code, base)
    return chr(point) if point < 0xD800 or 0xDFFF < point < 0x110000 else "�"


def _unescaped(layer: _Layer) -> _Layer | None:
    """The layer with its escapes decoded once, or None if it has none."""
    parts, starts, ends, at = [], [], [], 0
    for m in _ESCAPES.finditer(layer.text):
        if m[0][0] == "%":
            new = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")
        else:
            new = _character(m[m.lastindex], 10 if m[5] else 16)
        parts += [layer.text[at:m.start()], new]
        if not isinstance(layer.starts, int):
            starts.append(layer.starts[at:m.start()])
            ends.append(layer.ends[at:m.start()])
            if len(new) * 3 == len(m[0]):  # one escape for each character
                starts.append(layer.starts[m.start():m.end():3])
                ends.append(layer.ends[m.start() + 2:m.end():3])
            else:
                starts.append(np.full(len(new), layer.starts[m.start()]))
                ends.append(np.full(len(new), layer.ends[m.end() - 1]))
        at = m.end()
    if not parts:
        return None
    text = "".join(parts) + layer.text[at:]
    if isinstance(layer.starts, int):
        return _Layer(text, layer.starts, layer.ends)
    return _Layer(text, np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 6 and int.from_bytes(data[:2]) % 31 == 0


def _bytes(run: str) -> bytes:
    """What a run of base64 in either alphabet holds; a last character that completes no byte is left out."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _pieces(run: str) -> Iterator[str]:
    """Decompressed data in overlapping pieces, however large it is."""
    def inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
        unpack = zlib.decompressobj(47)
        try:
            for chunk in chunks:
                while chunk:
                    yield unpack.decompress(chunk, LARGEST_LAYER)
                    chunk = unpack.unconsumed_tail
        except zlib.error:
            return

    chunks = iter([_bytes(run)])
    while _is_compressed(first := next(chunks, b"")):
        chunks = inflated(chain([first], chunks))
    before = b""
    for chunk in chain([first], chunks):
        yield _UNREADABLE.sub("\ufffd", (before + chunk).decode("utf-8", "replace"))
        before = chunk[-OVERLAP:]


def _shifted(block: str) -> Iterator[tuple[str, np.ndarray]]:
    """Data in ``block`` that does not begin where a run does, with the place in ``block`` of each of its bytes."""
    for lines in _wrapped(block):
        run = "".join(block[a:b] for a, b in lines).rstrip("=")
        try:
            if len(run) < _SHORTEST_RUN or _unpacked(run)[1]:
                continue
        except OverflowError:
            continue
        starts = {o: _bytes(run[o:]) for o in (1, 2, 3)}
        for m in _COMPRESSED.finditer(run, 1):
            data = _bytes(run[m.start():])
            if _is_compressed(data):
                unpack = zlib.decompressobj(47)
                try:
                    starts[-m.start()] = unpack.decompress(data, LARGEST_LAYER)
                except zlib.error:
                    continue
        for offset, data in starts.items():
            if _PROMISING.search(data):
                places = np.concatenate([np.arange(a, b) for a, b in lines])
                at = offset + np.arange(len(data)) * 4 // 3 if offset > 0 else np.full(len(data), -offset)
                yield _UNREADABLE.sub("\ufffd", data.decode("latin-1")), places[at]


def _unpacked(run: str) -> tuple[str, bool]:
    """The text in a run of base64, decompressed if need be, and whether all of it is readable.

    Raises OverflowError if it is too large.
    """
    whole, data = len(run.rstrip("=")) % 4 != 1, _bytes(run)
    while _is_compressed(data):
        unpack = zlib.decompressobj(47)
        try:
            before, data = data, unpack.decompress(data, LARGEST_LAYER)
        except zlib.error:
            break
        if unpack.unconsumed_tail:
            raise OverflowError
        if data == before:
            return "", True
        whole = unpack.eof and not unpack.unused_data
    text = data.decode("utf-8", "replace")
    readable = _UNREADABLE.sub("\ufffd", text)
    return readable, whole and "\ufffd" not in readable


def _wrapped(block: str) -> list[list[tuple[int, int]]]:
    """Groups of lines that an encoder may have wrapped: equally long ones and a shorter last one.

    A first line that shares its line with other text may be shorter too; the
    lines after it are then also a group without it.
    """
    ends = [m.span() for m in _LINE_END.finditer(block)]
    lines = list(zip([0, *(e for _, e in ends)], [*(s for s, _ in ends), len(block)]))
    size = [len(block[a:b].rstrip("=")) for a, b in lines]
    groups, at = [], 0
    while at < len(lines):
        end = at + 1
        while end < len(lines) and size[end] == size[at]:
            end += 1
        end += end < len(lines) and size[end] < size[at]
        if at == 1 and size[0] < size[1]:
            groups.append(lines[:end])
        groups.append(lines[at:end])
        at = end
    return groups


def _runs(block: str) -> Iterator[tuple[int, int, str | None]]:
    """``(start, end, text)`` of what the base64 in ``block`` holds; the text is None if it is too large.

    Lines that make readable text together are not decoded one by one.
    """
    def read(lines):
        try:
            text, whole = _unpacked("".join(block[a:b] for a, b in lines))
        except OverflowError:
            text, whole = None, True
        return (lines[0][0], lines[-1][1], text), whole

    for lines in _wrapped(block):
        if len(lines) > 1:
            joined, whole = read(lines)
            if not whole:
                # The last line may be a word of the text that follows.
                shorter, whole = read(lines[:-1])
                joined = shorter if whole else joined
            yield joined
            if whole:
                continue
        for line in lines:
            if line[1] - line[0] >= _SHORTEST_RUN:
                yield read([line])[0]


def find_secrets(text: str | None) -> list[tuple[int, int, str, bool]]:
    """``(start, end, kind, plain)`` of every secret, sorted; ``plain`` ones are written without encoding."""
    if not text:
        return []
    found = {(start, end, kind): True for start, end, kind in scan(text)}
    work, seen = [], set()

    def unwrap(layer: _Layer) -> None:
        new = _unescaped(layer)
        if new:
            work.append(new)
        for m in _BASE64.finditer(layer.text):
            for start, end, inner in _runs(m[0]):
                span = layer.span(m.start() + start, m.start() + end)
                if inner is None:
                    for piece in _pieces(_LINE_END.sub("", m[0][start:end])):
                        work.append(_Layer(piece, *span))
                        drain()
                elif inner:
                    work.append(_Layer(inner, *span))
            for inner, places in _shifted(m[0]):
                work.append(layer.inner(inner, m.start() + places, m.start() + len(m[0])))

    def drain() -> None:
        while work:
            layer = work.pop()
            key = layer.span(0, len(layer.text)) if layer.text else None, hash(layer.text)
            if not layer.text or key in seen:
                continue
            seen.add(key)
            for start, end, kind in scan(layer.text):
                found.setdefault((*layer.span(start, end), kind), False)
            unwrap(layer)

    if _ESCAPES.search(text):
        places = np.arange(len(text) + 1)
        unwrap(_Layer(text, places[:-1], places[1:]))
    else:
        unwrap(_Plain(text))
    drain()
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((*k, plain) for k, plain in found.items()), key=lambda x: (x[0], order[x[2]], x[1]))


class _Plain(_Layer):
    """The original text without escapes: positions are their own."""

    def __init__(self, text: str):
        super().__init__(text, None, None)

    def span(self, start: int, end: int) -> tuple[int, int]:
        return start, end

    def inner(self, text: str, places: np.ndarray, stop: int) -> _Layer:
        last = np.minimum(places + 2, stop) if places[0] != places[-1] else np.full(len(places), stop)
        return _Layer(text, places, last)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(start, end, kind, plain)`` in text order.

    One row per row of ``docs``, which needs ``doc_id`` and ``text``; other
    columns are ignored.  Positions are code points, ends exclusive.  A null
    or empty text has no secrets.
    """
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("plain", pa.bool_())])

    def each(batches):
        for b in batches:
            found = [[dict(zip(("start", "end", "kind", "plain"), s)) for s in find_secrets(t.as_py())] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), each,
                       "doc_id long, secrets array<struct<start:int,end:int,kind:string,plain:boolean>>")


def _masked(text: str | None) -> str | None:
    out, at = [], 0
    for start, end, _, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``, wrapped ones by their whole wrapping.

    All columns stay.  ``n_chars``, if there is one, follows the new text;
    rows without secrets do not change.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    at = docs.columns.index("text")

    def each(batches):
        for b in batches:
            yield b.set_column(at, b.schema.field(at), pa.array([_masked(t.as_py()) for t in b.column(at)], b.schema.field(at).type))

    out = map_batches(docs, each, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").contains(MASK), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and a digest of the plainly written secrets, and all spans as text, per document."""
    found = secret_spans(docs)
    plain = F.filter("secrets", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias("n_" + k) for k in KINDS],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def run_secret_report(spark, folder):
    return secret_report(read(spark, folder, DOCUMENTS))
