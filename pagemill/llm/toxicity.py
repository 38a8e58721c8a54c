"""Toxic texts by a weighted finite-state grammar over clauses.

Two kinds of transducers read a clause word by word.  The first turns words
into signs.  For insults it is a tree of word beginnings whose arcs carry
evidence: how much more often labelled toxic texts have a word that starts this
way, where rare beginnings borrow from shorter ones.  So inflected and compound
insults of any language are found once their stem is known.  Threats, intent,
those who threaten, targets, negation and reported speech are short word lists.

The second kind is composed with the first: ordered patterns over the signs.
They decide what kind of clause an insult stands in (plain, aimed at someone, a
threat, negated, or reported), and they find threats that need no insult: who
means to do what to whom, in the word orders of four languages.

A text is judged by the evidence of its clauses of each kind, with weights
fitted to the labelled texts around fixed prior weights; a word alone, without
its clause, has no score.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DOCUMENTS, LABELS, held_out, map_batches, read, staged

FOLDS = 4
THRESHOLD = 0.3
#: Labelled training texts that the grammar is fitted to, at most (about).
SAMPLE = 50_000
#: Characters of the shortest and the longest word beginning, and the end of a word.
ROOT, DEEPEST, STOP = 4, 10, "$"
#: Texts that the opinion of a shorter beginning counts for in a longer one's.
STRENGTH = 3.0
#: Log-odds from which a word counts as an insult.
LEAST = 1.5

#: Words that the grammar knows before it has seen any label.
INSULTS = ["clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
INSULT_EVIDENCE = 4.0
#: Signs of words: what is done (t) or befalls someone (d, and e for the English word that is a German article), who
#: does it (a), to whom (y, g, and j for forms that are never the subject, s for oneself), either of them (b),
#: intent (w), negation (n) and reported speech (r).  Other words are o, the insult in question is x.
SIGNS = {
    "t": "kill hurt destroy beat burn tuer töten matar", "d": "sterben mourir morir", "e": "die",
    "a": "i we ich wir er je nous il ils yo nosotros ellos", "y": "you your you're", "g": "him them du ihr tu toi vous usted ustedes",
    "j": "dich euch te", "s": "yourself yourselves", "b": "he she they sie",
    "w": "will shall gonna going want to are am is werde werden wird wirst werdet vais va vas allons vont voy vamos van a quiero",
    "n": "not no never isn't aren't won't nicht kein keine jamais pas nunca", "r": "said says wrote called quoted sagte schrieb dit écrit dijo escribió",
}
_SIGN = {word: sign for sign, words in SIGNS.items() for word in words.split()}
#: Contractions of someone and an intent.
_SIGN |= {who + "'ll": sign + "w" for who, sign in (("i", "a"), ("we", "a"), ("they", "b"), ("he", "b"), ("she", "b"), ("you", "y"))}
#: Clauses around an insult, the first that fits.
AROUND = [("negated", re.compile("n.{0,2}x")), ("reported", re.compile("r.*x")), ("threat", re.compile("[tde].*x|xo?w+[tde]")),
          ("aimed", re.compile("[yjgb].*x|x.*[yjgb]"))]
#: Threats: someone will do it to someone, in either order; someone will suffer it; or is told to do it to himself.
MENACE = re.compile("[ab][wn]+o?to{0,2}[yjgb]|[ab][wn]+[yjgb]o?t|j[wn]+t|[gb][wn]+o?d|y[wn]+o?e|ts")
#: Kinds of clauses, and the weight of their evidence before fitting.
KINDS = {"plain": 1.0, "aimed": 1.2, "threat": 1.5, "negated": 0.6, "reported": 0.6, "menace": 1.5}
#: Evidence of a threat with its target, and how many toxic texts with one the fit assumes beside the labelled ones.
MENACE_EVIDENCE, MENACES = 4.0, 20
PRIOR_BIAS = -3.0

_LETTERS = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.,;:!?\n\"()]+")
#: Words without one of which no clause is a threat.
_THREATS = {word for word, sign in _SIGN.items() if sign in "tde"}


def _runs(text: str) -> set[str]:
    """The different runs of letters in ``text``."""
    tokens = set(text.split())
    mixed = [t for t in tokens if not t.isalpha()]
    return tokens.difference(mixed).union(_LETTERS.findall(" ".join(mixed)))


def _states(word: str) -> list[str]:
    """The states that the insult transducer passes on ``word``: its beginnings, then its end."""
    return [word[:n] for n in range(min(ROOT, len(word)), min(DEEPEST, len(word)) + 1)] + [word[:DEEPEST] + STOP]


class Insults:
    """Evidence of words, from counts of toxic and clean texts by state."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, clean: int):
        self.counts = counts
        self.base = (toxic + 1) / (toxic + clean + 10)
        self.roots = {state[:ROOT] for state in [*counts, *INSULTS]}
        self.known: dict[str, float] = {}

    def _of(self, word: str) -> float:
        share = self.base
        for state in _states(word):
            if state not in self.counts:
                break
            toxic, clean = self.counts[state]
            share = (toxic + STRENGTH * share) / (toxic + clean + STRENGTH)
        share = min(share, 1 - 1e-6)
        evidence = np.log(share / (1 - share)) - np.log(self.base / (1 - self.base))
        return float(max(evidence, INSULT_EVIDENCE if word in INSULTS else 0))

    def __call__(self, token: str) -> float:
        """The strongest evidence among the runs of letters in ``token``, 0 below ``LEAST``."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) > 1_000_000:
                self.known.clear()
            found = max(map(self._of, _LETTERS.findall(token)), default=0.0)
            self.known[token] = found = found if found >= LEAST else 0.0
        return found

    def among(self, words: set[str]) -> list[str]:
        """The insults among ``words``, which are runs of letters; most words do not even begin like one."""
        return [w for w in words if w[:ROOT] in self.roots and self(w)]


def signs(words: list[str]) -> list[str]:
    return [_SIGN.get(w, "o") for w in words]


def clause_kind(words: list[str], at: int) -> str:
    """The kind of clause in which the insult at ``at`` stands."""
    clause = "".join([*signs(words[:at]), "x", *signs(words[at + 1:])])
    return next((kind for kind, pattern in AROUND if pattern.search(clause)), "plain")


def menace(words: list[str]) -> str | None:
    """The kind of match that a threat makes in a clause, None if it has none."""
    clause = "".join(signs(words))
    found = MENACE.search(clause)
    if not found:
        return None
    return "negated" if "n" in found[0] else "reported" if "r" in clause[:found.start()] else "menace"


def clause_evidence(text: str | None, insults: Insults) -> list[float]:
    """Per kind of clause, the damped sum of its clauses' strongest insults and of their threats."""
    text = (text or "").lower()
    sums = dict.fromkeys(KINDS, 0.0)
    runs = _runs(text)
    insulting, threatening = insults.among(runs), not _THREATS.isdisjoint(runs)
    if insulting or threatening:
        for clause in _CLAUSE.split(text):
            insulted = any(map(clause.__contains__, insulting))
            if not (insulted or threatening):
                continue
            words = clause.split()
            if insulted:
                evidence = list(map(insults, words))
                at = int(np.argmax(evidence))
                if evidence[at]:
                    sums[clause_kind(words, at)] += evidence[at]
            kind = None if _THREATS.isdisjoint(words) else menace(words)
            if kind:
                sums[kind] += MENACE_EVIDENCE
    return [float(np.log1p(s)) for s in sums.values()]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a ridge around the prior weights.

    Threats may be too rare for the labels to say anything about them, while
    many clean texts push the bias down.  So some toxic texts with one threat
    each are assumed; labelled clean texts with threats can outweigh them.
    """
    prior = np.array([*KINDS.values(), PRIOR_BIAS])
    weights = prior.copy()
    if len(y):
        threat = [np.log1p(MENACE_EVIDENCE) * (kind == "menace") for kind in KINDS]
        x, y = np.vstack([x, [threat] * MENACES]), np.concatenate([y, np.ones(MENACES)])
    x = np.column_stack([x, np.ones(len(x))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (p - y) + (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _roots(words: set[str]) -> set[str]:
    """The states of at most ``ROOT`` characters that a text with these words passes."""
    return {w[:ROOT] for w in words} | {w + STOP for w in words if len(w) < ROOT}


def _grown(roots: set[str]):
    """Finds the states that begin with one of ``roots``."""
    def states(words: set[str]) -> set[str]:
        return {s for w in words if w[:ROOT] in roots or w + STOP in roots for s in _states(w) if s[:ROOT] in roots}

    return states


def _counts(marked: DataFrame, states) -> DataFrame:
    """Per state that ``states`` finds in a text's words, how many texts pass it: ``n01`` of half 0 are toxic, and so on."""
    def each(batches):
        counts: dict[tuple[int, int], Counter] = {(half, toxic): Counter() for half in (0, 1) for toxic in (0, 1)}

        def rows():
            for (half, toxic), n in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array([half] * len(n), pa.int32()),
                                                  pa.array([toxic] * len(n), pa.int32()), pa.array(n.values(), pa.int64())],
                                                 ["state", "half", "toxic", "n"])
                n.clear()

        for b in batches:
            for text, half, toxic in zip(b.column(0), b.column(1).to_pylist(), b.column(2).to_pylist()):
                counts[half, toxic].update(states(_runs((text.as_py() or "").lower())))
                if sum(map(len, counts.values())) > 500_000:
                    yield from rows()
        yield from rows()

    n = lambda half, toxic: F.coalesce(F.sum(F.when((F.col("half") == half) & (F.col("toxic") == toxic), F.col("n"))), F.lit(0))
    return map_batches(marked.select("text", "half", "toxic"), each, "state string, half int, toxic int, n long") \
        .groupBy("state").agg(*[n(h, t).alias(f"n{h}{t}") for h in (0, 1) for t in (0, 1)])


def _learn(marked: DataFrame) -> tuple[Insults, np.ndarray]:
    """The insult transducer and the clause weights, from ``text``, ``half`` and ``toxic``.

    Clause weights are fitted to texts judged by the counts of the other half,
    as new texts are judged by words of texts they are not among.
    """
    sizes = {(r[0], r[1]): r[2] for r in marked.groupBy("half", "toxic").agg(F.count("*")).collect()}
    # Only beginnings that are clearly commoner in toxic texts are kept, with all that follows them.  They are few, so
    # they are found first, and longer states are counted for them alone.
    toxic, clean = F.col("n01") + F.col("n11"), F.col("n00") + F.col("n10")
    share = sum(v for (_, t), v in sizes.items() if t) / max(1, sum(sizes.values()))
    common = _counts(marked, _roots).filter((toxic >= 2) & (toxic > 2 * share * (toxic + clean)))
    kept = _counts(marked, _grown({r["state"] for r in common.select("state").collect()})).filter(toxic + clean >= 2).collect()
    halves = []
    for halves_used in ((1,), (0,), (0, 1)):
        counts = {r["state"]: (sum(r[f"n{h}1"] for h in halves_used), sum(r[f"n{h}0"] for h in halves_used)) for r in kept}
        halves.append(Insults(counts, *(sum(sizes.get((h, t), 0) for h in halves_used) for t in (1, 0))))

    def each(batches):
        for b in batches:
            x = [clause_evidence(t.as_py(), halves[h]) for t, h in zip(b.column(0), b.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column(2), pa.array(x, pa.list_(pa.float64()))], ["toxic", "x"])

    rows = map_batches(marked.select("text", "half", "toxic"), each, "toxic int, x array<double>").collect()
    x = np.array([r[1] for r in rows]).reshape(-1, len(KINDS))
    return halves[2], _fit(x, np.array([r[0] for r in rows], float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, sample: int = SAMPLE) -> DataFrame:
    """Columns ``doc_id``, ``held_out``, ``score`` and ``predicted``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1); other columns are ignored.  The grammar learns from
    about ``sample`` labelled texts outside the held-out fold, chosen by a hash
    of their id, and judges all texts.  Null or empty texts have no clauses and
    get the lowest score.  Without labels the built-in words and weights apply.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out("doc_id", folds).alias("held_out"))
    chosen = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")) \
        .filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", folds))
    part = min(1.0, sample / max(1, chosen.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = staged(chosen.filter(place < int(part * 1_000_000)), "toxicity_labels")
    marked = staged(docs.join(chosen, "doc_id").select("text", F.pmod(place, F.lit(2)).cast("int").alias("half"), "toxic"),
                    "toxicity_sample")
    insults, weights = _learn(marked)

    def each(batches):
        for b in batches:
            x = np.array([clause_evidence(t.as_py(), insults) for t in b.column(2)]).reshape(-1, len(KINDS))
            score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -700, 700)))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(score)], ["doc_id", "held_out", "score"])

    scored = map_batches(docs.select("doc_id", "held_out", "text"), each, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_toxicity_scores(spark, folder):
    return toxicity_scores(read(spark, folder, DOCUMENTS), read(spark, folder, LABELS))
