"""Language of every text by unigram pieces, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over its bytes adds up, and a text is as probable as its words
together.

1. Words of the training texts are counted per language over the whole corpus.
2. Expectation maximisation fits the pieces: every round shares each word's
   count out over its segmentations, by a forward and a backward pass, and
   Spark adds up the shares per piece.
3. Texts are scored under all languages at once.  A worker scores each
   different word once and remembers it.

Only sums per piece and language reach the driver: at most the size of the
vocabulary times the number of languages.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DOCUMENTS, held_out, map_batches, read, staged

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FOLDS = 4
UNKNOWN = "und"
#: Letters without a break that are scored as one word; longer runs are scored in parts of this length.
LONGEST = 24
WORD = re.compile(r"[^\W\d_]{1,%d}" % LONGEST)
ROUNDS = 3
#: Pieces of the languages together that each language's own counts are smoothed with.
PRIOR = 1000.0
#: Factor per byte that keeps products of piece probabilities within range.
SCALE = 64.0
#: Characters taken from a text, words counted and words remembered at a time.
SLICE, COUNTED, REMEMBERED = 1 << 20, 500_000, 500_000
#: Words that wait to be scored together, and words in one lattice.
WAITING, SCORED = 500_000, 20_000


def vocabulary(path: str | None = None) -> tuple[bytes, ...]:
    """Pieces of a file of base64 pieces and ranks that can cover lower-case words: letters and single bytes.

    Without ``path`` the file comes from the folder named by ``TOKENIZER_DIR``.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    letters = re.compile(rb" ?[a-z\x80-\xff]+")
    return tuple(sorted({p for p in pieces if letters.fullmatch(p)} | {bytes([i]) for i in range(256)}))


class Pieces:
    """A trie over the vocabulary that finds all pieces in many words at once."""

    def __init__(self, pieces: tuple[bytes, ...]):
        used = sorted({c for p in pieces if len(p) > 1 for c in p} | set(b" abcdefghijklmnopqrstuvwxyz") | set(range(128, 256)))
        self.code = np.zeros(256, np.int16)
        self.code[used] = np.arange(1, len(used) + 1)
        self.sizes = np.array([len(p) for p in pieces])
        nodes: dict[bytes, int] = {b"": 0}
        for p in pieces:
            for i in range(1, len(p) + 1):
                nodes.setdefault(p[:i], len(nodes))
        self.step = np.zeros((len(nodes), len(used) + 1), np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        for prefix, node in nodes.items():
            if prefix and self.code[prefix[-1]]:
                self.step[nodes[prefix[:-1]], self.code[prefix[-1]]] = node
        self.piece[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self, words)


@lru_cache(maxsize=1)
def _pieces(pieces: tuple[bytes, ...]) -> Pieces:
    return Pieces(pieces)


class Lattice:
    """All pieces found in a list of words, as edges between byte positions."""

    def __init__(self, pieces: Pieces, words: list[str]):
        data = np.frombuffer((" " + "\n ".join(words) + "\n").encode("utf-8", "replace"), np.uint8)
        codes = pieces.code[data]
        self.size = len(data)
        self.ends = np.flatnonzero(data == 10)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        start, node = np.arange(self.size), np.zeros(self.size, np.int32)
        found = []
        for length in range(1, pieces.sizes.max() + 1):
            node = pieces.step[node, codes[start + length - 1]]
            alive = node > 0
            start, node = start[alive], node[alive]
            piece = pieces.piece[node]
            hit = piece >= 0
            found.append((start[hit], start[hit] + length, piece[hit]))
            if not len(start):
                break
        self.start, self.end, self.piece = (np.concatenate(x) for x in zip(*found))
        self.word = np.repeat(np.arange(len(words)), self.ends - self.starts + 1)[self.start]

    def _groups(self, place: np.ndarray) -> list[np.ndarray]:
        """Edges by how far into its word ``place`` is; within a group no other end occurs twice."""
        offset = place - self.starts[self.word]
        order = np.argsort(offset, kind="stable")
        return np.split(order, np.cumsum(np.bincount(offset))[:-1])

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Per position the sum over all segmentations of what comes before it; ``weight`` has a row per edge."""
        total = np.zeros((self.size + 1, *weight.shape[1:]))
        total[self.starts] = 1
        for edges in self._groups(self.start):
            total[self.end[edges]] += total[self.start[edges]] * weight[edges]
        return total

    def backward(self, weight: np.ndarray) -> np.ndarray:
        """The same for what comes after a position in its word."""
        total = np.zeros((self.size + 1, *weight.shape[1:]))
        total[self.ends] = 1
        for edges in reversed(self._groups(self.end)):
            total[self.start[edges]] += total[self.end[edges]] * weight[edges]
        return total

    def log_scores(self, scaled: np.ndarray) -> np.ndarray:
        """Log-probability of each word per language, from piece probabilities times ``SCALE`` per byte."""
        total = self.forward(scaled[self.piece])[self.ends]
        return np.log(np.maximum(total, 1e-300)) - np.log(SCALE) * (self.ends - self.starts)[:, None]


def words_of(text: str):
    """Lower-case words of a text, a bounded part of it at a time."""
    for at in range(0, len(text), SLICE):
        yield WORD.findall(text[at:at + SLICE].lower())


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n`` over all ``texts`` (``lang``, ``text``); workers add up before rows are shuffled."""
    def each(batches):
        counts: dict[str, Counter] = {}

        def flush():
            for lang, own in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.string()),
                                                  pa.array(list(own.values()), pa.int64())], ["lang", "word", "n"])
            counts.clear()

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                own = counts.setdefault(lang, Counter())
                for words in words_of(text.as_py()):
                    own.update(words)
            if sum(map(len, counts.values())) > COUNTED:
                yield from flush()
        yield from flush()

    return map_batches(texts, each, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _joined(batches):
    """Batches of about ``SCORED`` rows, made of smaller ones."""
    waiting = []
    for b in batches:
        waiting.append(b)
        if sum(x.num_rows for x in waiting) >= SCORED:
            yield pa.concat_batches(waiting)
            waiting = []
    if any(b.num_rows for b in waiting):
        yield pa.concat_batches(waiting)


def _piece_counts(words: DataFrame, vocab: tuple[bytes, ...], langs: list[str], scaled: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in each language, a row per piece."""
    place = {lang: i for i, lang in enumerate(langs)}

    def each(batches):
        counts = np.zeros(scaled.size)
        for b in _joined(batches):
            lattice = _pieces(vocab).lattice(b.column(1).to_pylist())
            lang = np.array([place[x] for x in b.column(0).to_pylist()])[lattice.word]
            weight = scaled[lattice.piece, lang]
            before, after = lattice.forward(weight), lattice.backward(weight)
            share = b.column(2).to_numpy() / np.maximum(before[lattice.ends], 1e-300)
            counts += np.bincount(lattice.piece * len(langs) + lang, minlength=scaled.size,
                                  weights=before[lattice.start] * weight * after[lattice.end] * share[lattice.word])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

    sums = map_batches(words.select("lang", "word", "n"), each, "place long, n double").groupBy("place").agg(F.sum("n")).toPandas()
    counts = np.zeros(scaled.size)
    counts[sums.iloc[:, 0].to_numpy(np.int64)] = sums.iloc[:, 1]
    return counts.reshape(scaled.shape)


def fit(texts: DataFrame, vocab: tuple[bytes, ...]) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities (times ``SCALE`` per byte), from texts with a language."""
    words = staged(_word_counts(texts), "language_words")
    langs = sorted(r[0] for r in words.select("lang").distinct().collect())
    lift = SCALE ** np.array([len(p) for p in vocab])[:, None]
    scaled = np.full((len(vocab), len(langs)), 1 / len(vocab)) * lift
    for _ in range(ROUNDS if langs else 0):
        counts = _piece_counts(words, vocab, langs, scaled)
        together = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + len(vocab))
        scaled = (counts + PRIOR * together) / (counts.sum(axis=0) + PRIOR) * lift
    return langs, scaled


class _WordScores:
    """Log-probabilities of words per language; each different word is scored once while it is remembered."""

    def __init__(self, pieces: Pieces, scaled: np.ndarray):
        self.pieces, self.scaled = pieces, scaled
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, self.scaled.shape[1]))

    def add(self, totals: np.ndarray, texts: list[tuple[int, list[str]]]) -> None:
        """Adds the scores of each text's words to its row of ``totals``."""
        if len(self.place) > REMEMBERED:
            self.forget()
        new = [w for w in dict.fromkeys(w for _, words in texts for w in words) if w not in self.place]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        parts = [self.pieces.lattice(new[at:at + SCORED]).log_scores(self.scaled) for at in range(0, len(new), SCORED)]
        if parts:
            self.scores = np.concatenate([self.scores, *parts])
        for row, words in texts:
            if words:
                totals[row] += self.scores[[self.place[w] for w in words]].sum(axis=0)


def predict_languages(docs: DataFrame, vocab: tuple[bytes, ...], folds: int = FOLDS) -> DataFrame:
    """Columns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  Languages are learned from rows outside the held-out fold whose
    text and language are not null.  ``score`` is the probability of the
    predicted language among the learned ones, all taken as equally likely
    beforehand; ties go to the name that sorts first.  A text that is null or
    has no letter, and any text if no language was learned, is ``und`` with
    score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")) \
        .withColumn("held_out", held_out("doc_id", folds))
    langs, scaled = fit(rows.filter("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL").select("lang", "text"), vocab)

    def each(batches):
        memory = _WordScores(_pieces(vocab), scaled)
        for b in batches:
            totals, waiting, n_words = np.zeros((b.num_rows, len(langs))), [], 0
            for i, text in enumerate(b.column(2)):
                for words in words_of(text.as_py() or "") if langs else ():
                    waiting.append((i, words))
                    n_words += len(words)
                    if n_words > WAITING:
                        memory.add(totals, waiting)
                        waiting, n_words = [], 0
            memory.add(totals, waiting)
            known = b.column(2).is_valid().to_numpy(zero_copy_only=False) & bool(langs)
            best = totals.argmax(axis=1) if langs else np.zeros(b.num_rows, int)
            score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1) if langs else np.zeros(b.num_rows)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([langs[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["doc_id", "held_out", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return map_batches(rows.select("doc_id", "held_out", lettered.alias("text")), each,
                       "doc_id long, held_out boolean, lang_pred string, score double")


def run_languages(spark, folder):
    return predict_languages(read(spark, folder, DOCUMENTS), vocabulary())
