"""Text quality by a regularised quadratic discriminant.

Every text is reduced to a few statistics of its whole content: shares of
character kinds, word lengths, repetition.  Shares are smoothed towards common
values, so short texts are not judged by a handful of characters, and
transformed to be roughly normal.  Each class is then a normal distribution:
its mean and covariance come from sums over all labelled training rows, which
Spark adds up, and the covariance is shrunk towards the pooled one and towards
the identity.  The score is the posterior probability of the good class, from
the difference of the two log densities; the Cholesky factors are computed
once and travel with the scoring function.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DOCUMENTS, LABELS, held_out, map_batches, read, row_key, staged

FOLDS = 4
THRESHOLD = 0.7
#: Weight of the pooled covariance in each class's own, and of the identity in the result.
TO_POOLED, TO_IDENTITY = 0.1, 0.05
#: Characters (or words) of typical text that each share is smoothed with.
PRIOR = 100.0

_KINDS = {
    "letters": (b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), 0.78),
    "capitals": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.02),
    "digits": (b"0123456789", 0.005),
    "stops": (b".,;:?'\"-", 0.02),
    "exclamations": (b"!", 0.001),
    "symbols": (b"#$%&*+/<=>@[\\]^_`{|}~()", 0.001),
}
STATISTICS = [*_KINDS, "word_length", "long_words", "different_words", "words_doubled", "different_passages"]


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS`` for one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = len(data) + PRIOR
    out = []
    for kind, usual in _KINDS.values():
        share = (counts[list(kind)].sum() + usual * PRIOR) / size
        out.append(float(np.log(share / (1 - share))))
    words = data.split()
    n, prior = len(words), PRIOR / 5
    out.append(float(np.log((len(data) + 6.0 * prior) / (n + prior))))
    out.append(float(np.sqrt((sum(len(w) > 12 for w in words) + 0.02 * prior) / (n + prior))))
    # Long texts repeat more words, so the number of different ones is taken as a power of the length.
    out.append(float(np.log(len(set(words)) + prior) / np.log(n + prior)))
    same = sum(a == b for a, b in zip(words, words[1:]))
    out.append(float(np.log((same + 0.01 * prior) / (n + prior))))
    passages = [b" ".join(words[i:i + 4]) for i in range(0, n, 4)]
    out.append(float(np.sqrt((len(set(passages)) + prior) / (len(passages) + prior))))
    return out


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` and ``x``, the statistics of each row's text."""
    def each(batches):
        for b in batches:
            x = pa.array([statistics(t.as_py()) for t in b.column(2)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), x], ["doc_id", "row_key", "x"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), F.col("text").cast("string")), each,
                       "doc_id long, row_key long, x array<double>")


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per class the row count, mean and covariance of ``x``, from one aggregation."""
    d = len(STATISTICS)
    at = lambda i: F.col("x")[i]
    sums = [F.sum(at(i)) for i in range(d)] + [F.sum(at(i) * at(j)) for i in range(d) for j in range(i, d)]
    out = {}
    for r in rows.groupBy("good").agg(F.count("*"), F.array(*sums[:d]), F.array(*sums[d:])).collect():
        n, mean = r[1], np.array(r[2]) / r[1]
        second = np.zeros((d, d))
        second[np.triu_indices(d)] = np.array(r[3]) / n
        second = second + np.triu(second, 1).T
        out[r[0]] = (n, mean, second - np.outer(mean, mean))
    return out


class Discriminant:
    """Two normal densities with shrunken covariances and cached Cholesky factors."""

    def __init__(self, classes: dict[int, tuple[float, np.ndarray, np.ndarray]]):
        total = sum(n for n, _, _ in classes.values())
        #: With one class (or none) in training there is nothing to tell apart: every text gets that share.
        self.constant = None if len(classes) == 2 else (classes[1][0] / total if 1 in classes else 0.0) if total else 0.5
        if self.constant is not None:
            return
        within = sum(n * cov for n, _, cov in classes.values()) / total
        self.scale = np.sqrt(np.diag(within)) + 1e-6
        pooled = within / np.outer(self.scale, self.scale)
        self.parts = {}
        for c, (n, mean, cov) in classes.items():
            own = (1 - TO_POOLED) * cov / np.outer(self.scale, self.scale) + TO_POOLED * pooled
            root = np.linalg.cholesky((1 - TO_IDENTITY) * own + TO_IDENTITY * np.eye(len(mean)))
            self.parts[c] = (mean, root, np.log(n / total) - np.log(np.diag(root)).sum())

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of the good class for each row of ``x``."""
        if self.constant is not None:
            return np.full(len(x), self.constant)
        log = {c: offset - 0.5 * (np.linalg.solve(root, ((x - mean) / self.scale).T) ** 2).sum(axis=0)
               for c, (mean, root, offset) in self.parts.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Columns ``doc_id``, ``held_out``, ``row_key``, ``score`` and ``predicted``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  Documents of the
    held-out fold never train the model, and neither do rows whose label or
    id is null.  A null text is scored as an empty one.  If training has rows
    of one class only, every score is the share of good rows; without any it
    is 0.5.
    """
    own = staged(features(docs), "quality").withColumn("held_out", held_out("doc_id", folds))
    marked = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("good")).filter("good IN (0, 1)")
    model = Discriminant(_moments(own.filter("NOT held_out").join(marked, "doc_id")))

    def each(batches):
        for b in batches:
            x = b.column(3).flatten().to_numpy().reshape(-1, len(STATISTICS)) if b.num_rows else np.zeros((0, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(model.score(x))],
                                             ["doc_id", "held_out", "row_key", "score"])

    scored = map_batches(own.select("doc_id", "held_out", "row_key", "x"), each,
                         "doc_id long, held_out boolean, row_key long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_quality_scores(spark, folder):
    return quality_scores(read(spark, folder, DOCUMENTS), read(spark, folder, LABELS))
