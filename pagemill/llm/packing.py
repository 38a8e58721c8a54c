"""Packing tokenized documents into fixed windows at target source proportions.

Every source is a queue of its documents' tokens.  Windows of ``WINDOW``
tokens are filled by deficit round-robin: each token of a source costs the
inverse of the source's target share, and the next token always comes from the
source that is furthest behind its share.  What a source lacks in one window
is carried to the next, so the mixture holds over any stretch of windows, and
a source that runs dry leaves its share to the others.

How many tokens each queue has given before a window follows from the queue
lengths alone (``Schedule.taken``).  So no task has to wait for another: each
finds the windows of its own documents from their place in the queue, and the
deficits agree across tasks.  Only the queue lengths, one number per source,
reach the driver.
"""

from __future__ import annotations

import os
import string
import zlib
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import DOCUMENTS, map_batches, read, slices, staged

WINDOW = 4096
VOCABULARY = "word_bpe_49k.json"
#: Token that ends every document.
END = 2
#: Bytes of text tokenized at a time, and different words whose tokens a worker remembers.
SLICE, REMEMBERED = 1 << 20, 500_000
#: Words passed to the tokenizer at a time.
ENCODED = 10_000


class WordTokenizer:
    """Token ids by a vocabulary that drops case and white space, one word at a time.

    Such a tokenizer gives the same ids for a text as for its words, so each
    different word is tokenized once and remembered.
    """

    def __init__(self, definition: str):
        """``definition``: the content of a vocabulary file."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a run of letters or other characters.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.places = _Places()
        self.places[None] = 0
        self.flat, self.start, self.size = np.array([END], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)
        #: How often each word was asked for since words were last forgotten.
        self.uses = np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Forgets at least half of the words: those asked for least, and all asked for only once."""
        least = max(1, int(np.partition(self.uses, len(self.uses) // 2)[len(self.uses) // 2]))
        keep = self.uses > least
        keep[0] = True
        kept = np.flatnonzero(keep)
        self.flat, self.size = self._gathered(kept), self.size[kept]
        self.start, self.uses = np.cumsum(self.size) - self.size, np.zeros(len(kept), np.int64)
        # Words are listed in the order of their places.
        words, self.places = self.places, _Places()
        self.places.update(zip(compress(words, keep.tolist()), range(len(kept))))

    def _encoded(self, words: list[str], plain: bool) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and their number per word; ``plain`` words are all letters, so many are encoded as one text."""
        ids, sizes = [], []
        for at in range(0, len(words), ENCODED):
            some = words[at:at + ENCODED]
            if plain:
                own = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self.last[own])
                if len(ends) == len(some):
                    ids.append(own)
                    sizes.append(np.diff(ends, prepend=-1))
                    continue
            each = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ids.append(np.array([i for e in each for i in e], np.uint32))
            sizes.append(np.fromiter(map(len, each), np.int64, len(each)))
        return ids, sizes

    def _learn(self) -> None:
        """Finds the ids of the new words; letters before punctuation are looked up as words of their own."""
        first, new = len(self.start), self.places.new
        letters, others, joined, at = ([], []), ([], []), [], 0
        while at < len(new):
            word = new[at].decode("utf-8", "replace")
            stem = word.rstrip(string.punctuation)
            if stem != word and stem.isalpha():
                cut = len(stem.encode())
                joined.append((first + at, self.places[new[at][:cut]], self.places[new[at][cut:]]))
            else:
                places, words = letters if word.isalpha() else others
                places.append(first + at)
                words.append(word)
            at += 1
        new.clear()
        self.start, self.size = (np.concatenate([x, np.zeros(at, np.int64)]) for x in (self.start, self.size))
        flat = [self.flat]
        for (places, words), plain in ((letters, True), (others, False)):
            if words:
                ids, sizes = self._encoded(words, plain)
                self.size[places] = sizes = np.concatenate(sizes)
                self.start[places] = sum(map(len, flat)) + np.cumsum(sizes) - sizes
                flat += ids
        self.flat = np.concatenate(flat)
        if joined:
            places, stems, ends = np.array(joined).T
            parts = np.column_stack([stems, ends]).ravel()
            self.size[places] = self.size[stems] + self.size[ends]
            self.start[places] = len(self.flat) + np.cumsum(self.size[places]) - self.size[places]
            self.flat = np.concatenate([self.flat, self._gathered(parts)])

    def _gathered(self, places: np.ndarray) -> np.ndarray:
        """The ids of known words in a row."""
        size = self.size[places]
        ends = np.cumsum(size)
        return self.flat[np.repeat(self.start[places] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def ids(self, words: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has; None is the end of a document."""
        if len(self.places) > REMEMBERED:
            self._forget()
        at = np.array(list(map(self.places.__getitem__, words)), np.int64)
        if self.places.new:
            self._learn()
        uses = np.bincount(at, minlength=len(self.size))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return self._gathered(at), self.size[at]

    def documents(self, texts: list[str | None]):
        """The ids of each text, with its end token, in order."""
        words, ends, size = [], [], 0

        def flush():
            ids, sizes = self.ids(words)
            yield from np.split(ids, np.cumsum(sizes)[np.array(ends) - 1][:-1]) if ends else ()

        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            # Markup of special tokens depends on case, so such a text keeps its own.
            data = data if b"<|" in data else data.lower()
            if len(data) > SLICE:
                yield from flush()
                words, ends, size = [], [], 0
                yield np.concatenate([*(self.ids(part.split())[0] for part in slices(data, SLICE)), np.array([END], np.uint32)])
                continue
            words += data.split()
            words.append(None)
            ends.append(len(words))
            size += len(data)
            if size > SLICE:
                yield from flush()
                words, ends, size = [], [], 0
        yield from flush()


class _Places(dict):
    """Numbers words as they are first asked for and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, word):
        self.new.append(word)
        self[word] = place = len(self)
        return place


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a Python worker, whose later tasks find the words that earlier ones learned."""
    return WordTokenizer(definition)


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """Each document's ids and its place in its source's queue within its own task (``part``).

    Ids take two bytes each where the vocabulary allows it, else four.  The
    file is read here and its content sent to the tasks, so only this machine
    needs it.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def each(batches):
        part, given = TaskContext.get().partitionId(), {}
        tokenizer = _tokenizer(definition)
        encode, kind = tokenizer.documents, "<u2" if len(tokenizer.last) <= 1 << 16 else "<u4"
        for b in batches:
            ids, start = list(encode(b.column(2).to_pylist())), []
            for source, x in zip(b.column(1).to_pylist(), ids):
                start.append(given.get(source, 0))
                given[source] = start[-1] + len(x)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([part] * len(ids), pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype(kind).tobytes() for x in ids], pa.binary())],
                ["doc_id", "source", "part", "start", "tokens", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")),
                                   F.col("text").cast("string")), each,
                       "doc_id long, source string, part int, start long, tokens long, ids binary")


class Schedule:
    """Which tokens of which queue fill each window."""

    def __init__(self, lengths: list[int], shares: list[float], window: int = WINDOW):
        self.lengths, self.window = np.array(lengths, np.int64), window
        self.shares = np.array(shares, float) / sum(shares)
        self.total = int(self.lengths.sum())
        #: Rounds after which each queue is dry, and the tokens taken from all queues by then.
        self.rounds = np.unique(np.concatenate([[0.0], self.lengths / self.shares]))
        self.filled = np.minimum(self.lengths, self.shares * self.rounds[:, None]).sum(axis=1)

    def taken(self, windows: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has given before each window (row)."""
        goal = np.minimum(windows * self.window, self.total)
        rounds = np.interp(goal, self.filled, self.rounds)
        out = np.maximum(np.minimum(self.lengths, np.floor(self.shares * rounds[:, None]).astype(np.int64)) - 2, 0)
        missing = goal - out.sum(axis=1)
        rows = np.flatnonzero(missing > 0)
        while len(rows):
            own = out[rows]
            behind = np.where(own < self.lengths, (own + 1) / self.shares, np.inf).argmin(axis=1)
            out[rows, behind] += 1
            missing[rows] -= 1
            rows = rows[missing[rows] > 0]
        return out

    def around(self, queue: int, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Windows among which the tokens of some documents of a queue surely are."""
        rounds = np.stack([start + 1, start + size]) / self.shares[queue]
        low, high = np.interp(rounds, self.rounds, self.filled).astype(np.int64) // self.window
        slack = 2 + len(self.lengths) // self.window
        low, n = np.maximum(low - slack, 0), high - low + 2 * slack
        return np.unique(np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()))

    @staticmethod
    def pieces(queue: int, start: np.ndarray, size: np.ndarray, windows: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, place in the queue, length, window and offset there of the pieces of some documents of a queue."""
        edges = taken[:, queue]
        first, last = np.searchsorted(edges, start, "right") - 1, np.searchsorted(edges, start + size - 1, "right") - 1
        n = last - first + 1
        row = np.repeat(np.arange(len(start)), n)
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        begin, end = np.maximum(edges[at], start[row]), np.minimum(edges[at + 1], (start + size)[row])
        before = (taken[at + 1, :queue] - taken[at, :queue]).sum(axis=1)
        keep = end > begin
        return tuple(x[keep] for x in (row, begin, end - begin, windows[at], before + begin - edges[at]))


def pack(docs: DataFrame, path: str, mixture: dict[str, float] | None = None, window: int = WINDOW,
         checksums: bool = False) -> DataFrame:
    """Documents as token pieces placed in windows (``sequence_id``) of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``source``.  With ``checksums``, the column
    ``ids_crc32`` takes the place of ``ids``.  ``docs`` needs ``doc_id``,
    ``source`` and ``text``; other columns are ignored.  ``path`` names the
    vocabulary file.  ``mixture`` gives target weights by source; sources
    without one weigh as little as the smallest given.  By default targets are
    the corpus's own proportions, so all queues end together.  Every token is
    placed exactly once and only the last window can be partly filled.  A null
    or empty text is one end token; null sources share a queue; repeated rows
    are packed as often as they occur.  Meant for up to about a thousand
    sources.
    """
    own = staged(tokenized(docs, path), "packing")
    sums = own.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = staged(sums.select("source", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "packing_queues")
    lengths = {r[0]: r[1] for r in sums.groupBy("source").agg(F.sum("n")).orderBy("source").collect()}
    names = list(lengths)
    if mixture and min(mixture.values()) <= 0:
        raise ValueError("mixture weights must be positive")
    least = min(mixture.values()) if mixture else 0
    shares = [mixture.get(s, least) if mixture else lengths[s] for s in names]

    name = "ids_crc32" if checksums else "ids"

    def each(batches):
        if not names:
            return
        schedule, queue = Schedule(list(lengths.values()), shares, window), {s: i for i, s in enumerate(names)}
        for b in batches:
            sources = np.array([queue[s] for s in b.column(1).to_pylist()], np.int64)
            start, size = (b.column(i).to_numpy() for i in (2, 3))
            present = {int(q): np.flatnonzero(sources == q) for q in np.unique(sources)}
            windows = np.unique(np.concatenate([schedule.around(q, start[r], size[r]) for q, r in present.items()]))
            taken = schedule.taken(windows)
            for q, rows in present.items():
                row, begin, length, sequence, offset = schedule.pieces(q, start[rows], size[rows], windows, taken)
                row = rows[row]
                begin = begin - start[row]
                ids = [np.frombuffer(b.column(4)[r].as_buffer(), f"<u{len(b.column(4)[r].as_buffer()) // size[r]}") for r in rows]
                place = np.searchsorted(rows, row)
                cut = [ids[p][s:s + n].astype("<u4").tobytes() for p, s, n in zip(place.tolist(), begin.tolist(), length.tolist())]
                content = pa.array(list(map(zlib.crc32, cut)), pa.int64()) if checksums else pa.array(cut, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(row)), pa.array(begin), pa.array(length), content,
                     pa.array(size[row]), pa.array(sequence), pa.array(offset), b.column(1).take(pa.array(row))],
                    ["doc_id", "start", "length", name, "doc_tokens", "sequence_id", "offset", "source"])

    placed = own.join(sums.select("source", "part", "before"), ["source", "part"]) \
        .select("doc_id", "source", (F.col("start") + F.col("before")).alias("start"), "tokens", "ids")
    return map_batches(placed, each, f"doc_id long, start long, length long, {name} {'long' if checksums else 'binary'}, "
                                     "doc_tokens long, sequence_id long, offset long, source string")


def vocabulary() -> str:
    """The vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_packing(spark, folder):
    return pack(read(spark, folder, DOCUMENTS), vocabulary(), checksums=True)
