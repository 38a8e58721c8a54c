"""Passages of benchmark items inside documents, by the q-gram lemma.

Texts are compared as lower-case letters and digits with single spaces, so
case, punctuation and line breaks do not hide a copy.  A passage is any
``PIECE`` characters of a benchmark item, or the whole of a shorter item.
Items under ``SHORTEST`` characters occur in many texts by chance, so they
match only a text that says nothing else.  A
stretch of text that matches m characters with at most e edits shares at least
m - q + 1 - q * e of their q-grams, and all of them lie within e diagonals of
each other.  So q-gram hits are counted per item in overlapping bands of
diagonals, in a window that slides along the text.  Where they reach the
bound, that part of the item is aligned with the text inside the band, and
every passage within the edit budget is reported, wherever in the item it
starts.

Documents are read once per block of benchmark text; a block has a fixed
size, so what each task holds does not grow with either table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import BENCHMARK, DOCUMENTS, map_batches, read

Q = 12
PIECE = 80
#: One edit is allowed for so many characters of a passage.
PER_EDIT = 20
#: Items with fewer characters are too short to tell a copy inside a text from chance.
SHORTEST = 24
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK = 2_000_000
#: Width of a step between overlapping bands of diagonals, above the largest budget.
STEP = PIECE // PER_EDIT + 1
#: Diagonals that are aligned around a band.
WIDTH = 4 * STEP
#: No alignment; others are the offset of their start times ``WIDTH`` plus its column.
NONE = np.int16(1 << 14)
SLICE = 1 << 20
_PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_KINDS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def plain(text: str | None) -> bytes:
    """Lower-case letters, digits and non-ASCII characters in UTF-8, all else as single spaces."""
    return b" ".join((text or "").encode("utf-8", "replace").translate(_PLAIN).split())


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from each position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    x = data.astype(np.uint64)
    two = x[:-1] | x[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    mixed = eight[:len(data) - Q + 1] * _KINDS[0]
    return (mixed ^ mixed >> np.uint64(29)) + four[Q - 4:] * _KINDS[1]


class Items:
    """A block of benchmark items and an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        plained = [(i, plain(t)) for i, t in items]
        kept = [(item, data) for item, data in plained if len(data) >= SHORTEST]
        #: Short items by their text.
        self.whole: dict[bytes, set[int]] = {}
        for item, data in plained:
            if 0 < len(data) < SHORTEST:
                self.whole.setdefault(data, set()).add(item)
        self.ids = [item for item, _ in kept]
        length = np.array([len(data) for _, data in kept], np.int64)
        self.size = np.minimum(length, PIECE)
        self.edits = self.size // PER_EDIT
        self.least = np.maximum(1, self.size - Q + 1 - Q * self.edits)
        grams = [_grams(np.frombuffer(data, np.uint8)) for _, data in kept]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(kept)), [len(g) for g in grams])[order]
        self.offset = (np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64))[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True
        #: All items in a row, each followed by bytes that never equal a character of a document.
        self.text = np.frombuffer(b"".join(data + b"\1" * (2 * PIECE) for _, data in kept), np.uint8)
        self.starts = np.cumsum(length + 2 * PIECE) - length - 2 * PIECE

    def _hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, item and offset in the item of every shared q-gram."""
        found = []
        for at in range(0, len(data), SLICE):
            grams = _grams(data[at:at + SLICE + Q - 1])
            pos = np.flatnonzero(self.seen[grams >> np.uint64(42)])
            low = np.searchsorted(self.hashes, grams[pos], "left")
            n = np.searchsorted(self.hashes, grams[pos], "right") - low
            index = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append((np.repeat(pos + at, n), self.item[index], self.offset[index]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def _candidates(self, data: np.ndarray) -> np.ndarray:
        """Items, bands and parts of the item (axis 0) where enough q-grams lie close together.

        A part holds all passages that start in the same ``PIECE`` characters.
        """
        pos, item, offset = self._hits(data)
        band = (pos - offset) // STEP
        pos, item, offset, band = np.tile(pos, 2), np.tile(item, 2), np.tile(offset, 2), np.concatenate([band, band - 1])
        order = np.lexsort((pos, band, item))
        pos, item, offset, band = pos[order], item[order], offset[order], band[order]
        ahead = np.arange(len(pos)) + self.least[item] - 1
        ok = ahead < len(pos)
        i, j = np.flatnonzero(ok), ahead[ok]
        i = i[(item[i] == item[j]) & (band[i] == band[j]) & (pos[j] - pos[i] <= (self.size + self.edits)[item[i]] - Q)]
        # The first q-gram of a passage lies at most a passage behind its start.
        parts = np.concatenate([offset[i], np.maximum(offset[i] - PIECE + Q, 0)]) // PIECE
        return np.unique(np.stack([np.tile(item[i], 2), np.tile(band[i], 2), parts]), axis=1)

    def search(self, data: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` for each part of an item with a passage in ``data``.

        ``data`` is texts separated by line ends, which no passage crosses.
        """
        found, out = self._candidates(data), []
        for at in range(0, found.shape[1], 4096):
            item, band, part = found[:, at:at + 4096]
            first = part * PIECE + (band - 1) * STEP
            places = first[:, None] + np.arange(2 * PIECE + WIDTH)
            text = np.where((places >= 0) & (places < len(data)), data[np.clip(places, 0, len(data) - 1)], 10)
            own = self.text[(self.starts[item] + part * PIECE)[:, None] + np.arange(2 * PIECE)]
            start, end, edits = self._aligned(text, own, self.size[item], self.edits[item])
            out += [(int(item[k]), int(first[k] + start[k]), int(first[k] + end[k]), int(edits[k])) for k in np.flatnonzero(end)]
        return out

    @staticmethod
    def _aligned(text: np.ndarray, own: np.ndarray, size: np.ndarray, budget: np.ndarray):
        """First start, last end and least edits of the passages in each row; the end is 0 if there is none.

        For every diagonal and number of edits, ``best`` is the earliest start
        from which the characters so far can be aligned.  Starts and ends are
        equal characters; edits left over stand for characters beyond them.
        """
        most = PIECE // PER_EDIT
        best = np.full((most + 1, len(text), WIDTH), NONE)
        start, end, edits = np.full(len(text), 1 << 14), np.zeros(len(text), np.int64), np.full(len(text), most + 1)
        columns = np.arange(WIDTH, dtype=np.int16)
        for i in range(own.shape[1]):
            here = text[:, i:i + WIDTH]
            same, bar = here == own[:, i, None], here == 10
            step = np.empty_like(best)
            step[0] = np.where(same, np.minimum(best[0], i * WIDTH + columns), NONE)
            for e in range(1, most + 1):
                step[e] = np.where(same, np.minimum(best[e], step[0]), np.where(bar, NONE, best[e - 1]))
            for e in range(most + 1):
                length = i + 1 - step[e] // WIDTH
                rows, column = np.nonzero(same & (step[e] < NONE) & (length + (budget - e)[:, None] >= size[:, None]) & (budget >= e)[:, None])
                if len(rows):
                    old = step[e][rows, column].astype(np.int64)
                    np.minimum.at(start, rows, old // WIDTH + old % WIDTH)
                    np.maximum.at(end, rows, i + 1 + column)
                    np.minimum.at(edits, rows, e + np.maximum(size[rows] - length[rows, column], 0))
            after = text[:, i + 1:i + WIDTH] == 10
            for e in range(1, most + 1):
                step[e, :, :-1] = np.minimum(step[e, :, :-1], best[e - 1, :, 1:])
                step[e, :, 1:] = np.minimum(step[e, :, 1:], np.where(after, NONE, step[e - 1, :, :-1]))
            best = step
        return start, end, edits


def _original(text: str, start: int, end: int) -> tuple[int, int]:
    """Code-point span in ``text`` of the bytes ``start`` to ``end`` of ``plain(text)``."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    space = np.frombuffer(bytes(_PLAIN), np.uint8)[raw] == 32
    kept = np.flatnonzero(~space | np.append(~space[1:], False))
    kept = kept[np.argmax(~space[kept]):]
    points = np.cumsum((raw & 0xC0) != 0x80) - 1
    return int(points[kept[start]]), int(points[kept[min(end, len(kept)) - 1]]) + 1


def _search_block(items: list[tuple[int, str]]):
    def each(batches):
        index = Items(items)
        for b in batches:
            texts = [plain(t.as_py()) for t in b.column(1)]
            starts = np.cumsum([0] + [len(t) + 1 for t in texts])
            found: dict[tuple[int, int], list[int]] = {}
            for item, start, end, edits in index.search(np.frombuffer(b"\n".join(texts), np.uint8)):
                row = int(np.searchsorted(starts, start, "right")) - 1
                span = max(start - starts[row], 0), min(end - starts[row], len(texts[row]))
                key = row, index.ids[item]
                old = found.get(key, [*span, edits])
                found[key] = [min(old[0], span[0]), max(old[1], span[1]), min(old[2], edits)]
            for row, text in enumerate(texts):
                found.update({(row, item): [0, len(text), 0] for item in index.whole.get(text, ())})
            rows = []
            for (row, item), (start, end, edits) in sorted(found.items()):
                rows.append((b.column(0)[row].as_py(), item, *_original(b.column(1)[row].as_py(), start, end), edits))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "start", "end", "edits"])

    return each


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    ``start`` and ``end`` are code points of the text from the first to the
    last passage found; ``edits`` is the smallest edit count among the passages.
    Null or empty texts and items match nothing; an item under ``SHORTEST``
    characters matches a text that is equal to it but for case, punctuation
    and spaces.  Repeated rows of either table give repeated or merged rows of
    the same content.  Without benchmark items the result is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for item in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text IS NOT NULL") \
            .toLocalIterator():
        if size > BLOCK:
            blocks.append([])
            size = 0
        blocks[-1].append((item[0], item[1]))
        size += len(item[1])
    schema = "doc_id long, item_id long, start int, end int, edits int"
    out = None
    for items in blocks:
        part = map_batches(docs, _search_block(items), schema)
        out = part if out is None else out.union(part)
    return out


def run_benchmark_passages(spark, folder):
    return benchmark_passages(read(spark, folder, DOCUMENTS), read(spark, folder, BENCHMARK))
