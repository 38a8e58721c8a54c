"""Probability of every text under a bit model trained on the corpus.

1. Documents are sorted into a few classes by their commonest words, so that
   languages and styles do not dilute each other.  All training texts shape the
   class centres; naming its class is charged to each text.
2. Each task replaces words by numbers in a dictionary of its own and counts
   how often training documents use them.
3. All dictionaries meet, sorted by word: this gives the corpus count of every
   word, and each different word is spelled once to fill the bit predictors.
4. Every task learns online, from its share of all training words, how to mix
   the predictors.  Then every different word is scored once, and the scores go
   back to the dictionaries that asked.
5. A word is spelled only where it is not the one that the two words before it
   let expect (``continuations``), so the order of words counts.

Words cross the network once per dictionary instead of once per occurrence.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bitmodel import SLOTS, BitModel, Lessons, tally
from .common import DOCUMENTS, held_out, map_batches, read, slices, staged
from .continuations import blocks, continuations, folded, learned, outcomes, pack, pairs, unfolded, unpack, width

FOLDS = 7
CLASSES = 16
#: Different words of the class centres: those that most training texts use.
MARKERS = 300
#: A word counts as common where at least one in so many texts read together uses it.
COMMON = 100
#: Words and tokens after which a task starts a new dictionary.
DICTIONARY, TOKENS = 600_000, 6_000_000
#: Different words that fill one copy of the predictor tables before copies are added up.
WORDS_PER_TABLE = 1_500_000
#: Table places that are added up together, the tasks that share this work, and the copies that one task adds.
BLOCK, ADDERS, COPIES = 1 << 16, 32, 64
#: Rows handled at a time where words are compared or scored.
ROWS = 100_000
#: A word's class and its uses travel as one number: the class in front of so many bits for the uses.
USES = 40


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs without ASCII white space, and an empty word for the end."""
    return [w for part in slices((text or "").encode("utf-8", "replace").lower()) for w in part.split()] + [b""]


def centred(x: np.ndarray, weight: np.ndarray, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``classes`` centres of weighted unit vectors, and the weight that each gathers."""
    draw, near, centres = np.random.default_rng(0), np.full(len(x), -1.0), [x[int(weight.argmax())]]
    while len(centres) < min(classes, len(x)):
        near = np.maximum(near, x @ centres[-1])
        far = np.maximum(1 - near, 1e-12) * weight
        centres.append(x[draw.choice(len(x), p=far / far.sum())])
    centres = np.array(centres)
    for _ in range(12):
        own = (x @ centres.T).argmax(axis=1)
        sums = (own == np.arange(len(centres))[:, None]) * weight @ x
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / (lengths + 1e-12), centres)
    return centres, np.bincount((x @ centres.T).argmax(axis=1), weight, len(centres))


class Classes:
    """Classes of documents by the words that most texts use."""

    def __init__(self, markers: list[bytes]):
        self.places = {w: i for i, w in enumerate(sorted(markers))}
        self.centres = np.zeros((1, len(markers)))

    def vector(self, text: list[bytes]) -> np.ndarray:
        found = map(self.places.__getitem__, filter(self.places.__contains__, text))
        v = np.sqrt(np.bincount(np.fromiter(found, np.int64), minlength=len(self.places)))
        return v / (np.linalg.norm(v) + 1e-12)

    def of(self, text: list[bytes]) -> int:
        return int((self.centres @ self.vector(text)).argmax())


def _common(batches):
    """In how many texts each common word occurs."""
    found = Counter()
    for b in batches:
        uses = Counter(chain.from_iterable(set(words(t.as_py())) for t in b.column(0)))
        found.update({w: n for w, n in uses.items() if n * COMMON >= b.num_rows})
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def _gathered(classes: Classes):
    """Centres of all texts of a task: those so far and the next texts are centred together."""
    def each(batches):
        centres, weight = np.zeros((0, len(classes.places))), np.zeros(0)
        for b in batches:
            x = np.array([classes.vector(words(t.as_py())) for t in b.column(0)]).reshape(b.num_rows, -1)
            if len(x):
                centres, weight = centred(np.concatenate([centres, x]), np.append(weight, np.ones(len(x))))
        yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in centres], pa.binary()), pa.array(weight)], ["centre", "weight"])

    return each


def _classes(docs: DataFrame) -> Classes:
    """Class centres from all training texts."""
    train = docs.filter("NOT held_out").select("text")
    common = map_batches(train, _common, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    classes = Classes([bytes(r[0]) for r in common.orderBy(F.desc("n"), "word").limit(MARKERS).collect()])
    rows = map_batches(train, _gathered(classes), "centre binary, weight double").collect()
    if rows:
        classes.centres = centred(np.array([np.frombuffer(r[0]) for r in rows]), np.array([r[1] for r in rows]))[0]
    return classes


class _Dictionary:
    """Words of some documents by number, per class, and the tokens of the documents as numbers."""

    def __init__(self):
        # A word that is looked up for the first time gets the next number.
        self.numbers: dict[int, dict[bytes, int]] = defaultdict(lambda new=count().__next__: defaultdict(new))
        self.docs, self.codes, self.size = [], [], 0

    def __len__(self) -> int:
        return sum(map(len, self.numbers.values()))

    def add(self, doc_id: int | None, out: bool, text: list[bytes], kind: int) -> None:
        self.codes.append(np.fromiter(map(self.numbers[kind].__getitem__, text), np.int32, len(text)))
        self.docs.append((doc_id, out, len(text), sum(map(len, text)) + len(text)))
        self.size += len(text)

    def row(self, number: int) -> pa.RecordBatch:
        ids, out, sizes, spelled = (list(x) for x in zip(*self.docs))
        train = [c for c, o in zip(self.codes, out) if not o]
        uses = np.bincount(np.concatenate(train), minlength=len(self)) if train else np.zeros(len(self), np.int64)
        order = np.argsort(np.fromiter(chain.from_iterable(d.values() for d in self.numbers.values()), np.int64, len(self)))
        found = pa.array(list(chain.from_iterable(self.numbers.values())), pa.binary()).take(pa.array(order))
        kinds = np.repeat(np.array(list(self.numbers), np.int64), [len(d) for d in self.numbers.values()])[order]
        columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([out]), pa.array([sizes]), pa.array([spelled]),
                   pa.array([pack(np.concatenate(self.codes))], pa.binary()), pa.ListArray.from_arrays([0, len(self)], found),
                   pa.ListArray.from_arrays([0, len(self)], pa.array(kinds << USES | uses))]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "outs", "sizes", "n_bytes", "codes", "words", "uses"])


def _numbered(docs: DataFrame, classes: Classes) -> DataFrame:
    """One row per dictionary: its words with training counts, and its documents as word numbers."""
    def each(batches):
        number, own = TaskContext.get().partitionId() << 32, _Dictionary()
        for b in batches:
            for doc_id, out, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                tokens = words(text.as_py())
                own.add(doc_id, out, tokens, classes.of(tokens))
                if len(own) > DICTIONARY or own.size > TOKENS:
                    yield own.row(number)
                    number, own = number + 1, _Dictionary()
        if own.docs:
            yield own.row(number)

    return map_batches(docs, each, "chunk long, doc_ids array<long>, outs array<boolean>, sizes array<long>, n_bytes array<long>, codes binary, "
                                   "words array<binary>, uses array<long>")


def _changes(column: pa.Array) -> np.ndarray:
    """Where a sorted column has a new value; the first row counts as new."""
    return np.append(True, pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False))


def _tables(batches, rows: int = ROWS):
    """Batches joined to tables of at least ``rows`` rows, but for the last."""
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += b.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _counted(batches):
    """Adds classes and corpus counts to rows sorted by word and uses, which begin with the class.

    ``count``: of the word.  ``own``: of the word in its class, on the first row
    of the two only.  ``new``: 1 on the first row of each word seen in training.
    """
    rest = None
    for last, table in _with_last(_tables(batches)):
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        word = table["word"].chunk(0)
        new_word = _changes(word)
        # The last word may go on in the next table.
        end = len(table) if last else int(np.flatnonzero(new_word)[-1])
        rest = table.slice(end)
        if not end:
            continue
        new_word = new_word[:end]
        uses = table["uses"].to_numpy()[:end]
        kind, n = (uses >> USES).astype(np.int32), uses & (1 << USES) - 1
        new_pair = new_word | np.append(True, kind[1:] != kind[:-1])
        count, own = np.add.reduceat(n, np.flatnonzero(new_word)), np.zeros(end, np.int64)
        own[new_pair] = np.add.reduceat(n, np.flatnonzero(new_pair))
        count = count[np.cumsum(new_word) - 1]
        head = table.slice(0, end).drop_columns("uses").append_column("class", pa.array(kind)).append_column("count", pa.array(count)) \
            .append_column("own", pa.array(own)).append_column("new", pa.array((new_word & (count > 0)).astype(np.int64)))
        yield from head.to_batches()


def _with_last(items):
    """Each item with whether it is the last."""
    before = None
    for item in items:
        if before is not None:
            yield False, before
        before = item
    if before is not None:
        yield True, before


def _filled(batches):
    """One copy of the predictor tables, filled with the words of a task, in blocks."""
    zero, one = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    for t in _tables(batches):
        tally(t["word"].to_pylist(), t["class"].to_numpy(), t["own"].to_numpy(), zero, one)
    copy = TaskContext.get().partitionId()
    yield from _blocks({(at // BLOCK, copy): (zero[at:at + BLOCK], one[at:at + BLOCK]) for at in range(0, SLOTS, BLOCK)})


def _blocks(sums):
    for (block, copy), (zero, one) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([copy], pa.int32()), pa.array([zero.tobytes()], pa.binary()),
                                          pa.array([one.tobytes()], pa.binary())], ["block", "copy", "zero", "one"])


def _added(batches):
    """Adds up the copies of each block."""
    sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for b in batches:
        for block, copy, *parts in zip(*(c.to_pylist() for c in b.columns)):
            old = sums.setdefault((block, copy), (np.zeros(BLOCK, np.float32), np.zeros(BLOCK, np.float32)))
            for total, part in zip(old, parts):
                total[:len(part) // 4] += np.frombuffer(part, np.float32)
    yield from _blocks(sums)


def _learned(zero: np.ndarray, one: np.ndarray):
    """What the words of a task teach about mixing."""
    tables = folded(zero), folded(one)

    def each(batches):
        lessons, (zero, one) = Lessons(), (unfolded(t, SLOTS) for t in tables)
        for t in _tables(batches):
            # Neighbours in the alphabet are alike; a step should see all kinds of words.
            t = t.take(np.random.default_rng(0).permutation(len(t)))
            lessons.learn(t["word"].to_pylist(), t["class"].to_numpy(), t["own"].to_numpy(), zero, one)
        yield pa.RecordBatch.from_arrays([pa.array([lessons.sums().tobytes()], pa.binary())], ["sums"])

    return each


def _train(found: DataFrame, different: int) -> BitModel:
    """The bit model, its tables and its mixing, from all training words."""
    schema = "block int, copy int, zero binary, one binary"
    trained = found.filter("own > 0").select("word", "class", "own")
    left = max(1, math.ceil(different / WORDS_PER_TABLE))
    copies = map_batches(trained.coalesce(left), _filled, schema)
    while left > COPIES:
        left = math.ceil(left / COPIES)
        copies = copies.withColumn("copy", F.pmod("copy", F.lit(left)))
        copies = map_batches(copies.repartition(ADDERS * left, "block", "copy"), _added, schema)
    copies = copies.withColumn("copy", F.lit(0))
    zero, one = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    for r in map_batches(copies.repartition(ADDERS, "block"), _added, schema).toLocalIterator():
        at = r["block"] * BLOCK
        zero[at:at + BLOCK], one[at:at + BLOCK] = (np.frombuffer(r[c], np.float32)[:SLOTS - at] for c in ("zero", "one"))
    lessons = map_batches(trained, _learned(zero, one), "sums binary").toLocalIterator()
    return BitModel(zero, one, sum((np.frombuffer(r[0]) for r in lessons), Lessons().sums()))


def _scored(model: BitModel):
    """Number, count and log10 probability of the words, packed by dictionary; equal neighbours are spelled once."""
    def each(batches):
        for t in _tables(batches):
            new = _changes(t["word"].chunk(0)) | _changes(t["class"].chunk(0))
            first = t.filter(pa.array(new))
            score = model.log10(first["word"].to_pylist(), first["class"].to_numpy())[np.cumsum(new) - 1]
            chunk = t["chunk"].to_numpy()
            order = np.lexsort((t["number"].to_numpy(), chunk))
            chunk, columns = chunk[order], [x[order] for x in (t["number"].to_numpy(), t["count"].to_numpy(), score.astype(np.float32))]
            starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
            parts = [[pack(p) for p in np.split(x, starts[1:])] for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(chunk[starts]), pa.array(np.diff(starts, append=len(chunk)).astype(np.int32)),
                                              *(pa.array(p, pa.binary()) for p in parts)], ["chunk", "size", "numbers", "counts", "scores"])

    return each


def _summed(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document of a dictionary, the sums over its tokens and the outcomes of its guesses."""
    judged = answers.filter(pc.is_valid(answers["bucket"])).sort_by("bucket").to_pylist()
    scored = answers.filter(pc.is_null(answers["bucket"])).to_pylist()
    number, count, spelled = (np.concatenate([unpack(r[c], r["size"], kind) for r in scored])
                              for c, kind in (("numbers", np.int32), ("counts", np.int64), ("scores", np.float32)))
    order = np.argsort(number)
    count, spelled = count[order], spelled[order].astype(float)
    row = asked.to_pylist()[0]
    sizes, outs, hashes = np.array(row["sizes"]), np.array(row["outs"]), np.array(row["hashes"], np.int32)
    codes = unpack(row["codes"], int(sizes.sum()), np.int32)
    parts = list(blocks(sizes))
    place = np.unique(np.concatenate([pairs(hashes[codes[t]], sizes[d], row["context"]) for d, t in parts]), return_inverse=True)[1]
    without, full = (np.concatenate([unpack(r[c], r["size"], np.uint8) for r in judged]) for c in ("without", "full"))
    known, logs, kinds, times, sums = (count > 0).astype(np.int64), np.log10(count + 1.0), [], [], []
    for d, t in parts:
        history = np.where(np.repeat(outs[d], sizes[d]), full[place[t]], without[place[t]])
        for found, new in zip((kinds, times), outcomes(history, sizes[d])):
            found += new
        starts = np.cumsum(sizes[d]) - sizes[d]
        sums.append([np.add.reduceat(x, starts) for x in (known[codes[t]], logs[codes[t]], np.where(history & 1, 0, spelled[codes[t]]))])
    sums = [np.concatenate(x) for x in zip(*sums)]
    return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(row["outs"], pa.bool_()), pa.array(sizes),
                     pa.array(row["n_bytes"], pa.int64()), *map(pa.array, sums),
                     pa.array(kinds, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", "held_out", "n_tokens", "n_bytes", "n_known", "log_counts", "spelled", "kinds", "times"])


def text_scores(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Log10 probabilities of all texts, one row per row of ``docs``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies), ``score`` (the bit model, over
    lower-cased words with single spaces) and ``bits_per_byte`` (what the model
    needs for a byte of that text).  Training texts are scored as if each word at
    hand had not followed the two before it.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  The model learns from all documents outside the
    held-out fold.  A null text is empty and consists of its end.
    """
    docs = docs.select(F.col("doc_id").cast("long"), held_out("doc_id", folds).alias("held_out"), F.col("text").cast("string"))
    classes = _classes(docs)
    numbered = staged(_numbered(docs, classes), "language_model_texts")
    entry = F.posexplode(F.arrays_zip("words", "uses")).alias("number", "e")
    entries = numbered.select("chunk", entry).select("chunk", "number", F.col("e.words").alias("word"), F.col("e.uses").alias("uses"))
    found = staged(map_batches(entries.repartition("word").sortWithinPartitions("word", "uses"), _counted,
                               "chunk long, number int, word binary, class int, count long, own long, new long"), "language_model_words")
    tokens, vocabulary, different = (x or 0 for x in found.agg(F.sum("own"), F.sum("new"), F.sum((F.col("own") > 0).cast("int"))).first())
    model = _train(found, different)
    scored = map_batches(found.select("chunk", "number", "word", "class", "count"), _scored(model),
                         "chunk long, size int, numbers binary, counts binary, scores binary")
    hashed = numbered.withColumn("hashes", F.transform("words", lambda w: F.hash(w))).drop("words", "uses")
    # A dictionary gets its answers about words and about contexts in one table.
    answers = scored.unionByName(continuations(hashed, tokens), allowMissingColumns=True)
    sums = staged(hashed.withColumn("context", F.lit(width(tokens))).groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _summed, "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, log_counts double, spelled double, "
                 "kinds array<long>, times array<long>"), "language_model_sums")
    trust = F.array(*map(F.lit, learned(sums).tolist()))
    guesses = F.aggregate(F.zip_with("kinds", "times", lambda k, n: n * F.get(trust, k.cast("int"))), F.lit(0.0), lambda a, b: a + b)
    score = F.col("spelled") + guesses - F.lit(math.log10(len(classes.centres)))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.lit(math.log10(tokens + vocabulary + 1))).alias("base_score"),
        score.alias("score"), (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


def run_text_scores(spark, folder):
    return text_scores(read(spark, folder, DOCUMENTS))
