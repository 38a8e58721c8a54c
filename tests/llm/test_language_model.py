"""Word frequencies against a plain count, and a better score than theirs on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pagemill.llm.bitmodel import SLOTS, BitModel, Lessons, tally
from pagemill.llm.continuations import WIDTH, blocks, histories, pack, unpack
from pagemill.llm.language_model import USES, Classes, _Dictionary, _gathered, text_scores


def texts(n, size=80, longest=3):
    draw = random.Random(5)
    tongues = [["ka", "lo", "mi", "ter", "sun"], ["ço", "ße", "nué", "är", "vi"]]
    words = [["".join(draw.choice(t) for _ in range(draw.randrange(1, longest + 1))) for _ in range(size)] for t in tongues]
    return [(i, " ".join(draw.choice(words[i % 2]) for _ in range(150)).capitalize()) for i in range(n)]


def test_scores(documents):
    docs = texts(120) + [(1000, None), (1001, " \n"), (1002, "never seen")]
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in docs}
    train = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(train.values())
    rows = text_scores(documents(docs)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in train for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in own))
    held = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_counts_shape_the_model():
    zero, one = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    tally([b"ab", b"a", b""], np.zeros(3, int), np.array([50, 20, 10]), zero, one)
    often, seldom, end, new = BitModel(zero, one).log10([b"ab", b"a", b"", b"zq"], np.zeros(4, int))
    assert 0 > often > seldom > end > new
    assert 10 ** often + 10 ** seldom + 10 ** end <= 1


def test_odd_rows(odd_documents, documents):
    rows = text_scores(odd_documents).collect()
    assert len(rows) == 8 and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert text_scores(documents([])).count() == 0


def test_word_order_counts(documents):
    docs = texts(80, 600, 6)
    # Some texts occur twice, so the model learns that texts go on as others did.
    docs += [(i + 400, t) for i, t in docs[20:60]]
    draw = random.Random(1)
    held = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 7 == 2][:8]
    seen = docs[10][1].split()
    mixed = draw.sample(seen, len(seen))
    rows = {r.doc_id: r for r in text_scores(documents(docs + [(held[0], " ".join(seen)), (held[1], " ".join(mixed))])).collect()}
    assert rows[held[0]].score > rows[held[1]].score + 50
    assert rows[held[0]].base_score == pytest.approx(rows[held[1]].base_score)
    r = rows[held[1]]
    assert r.bits_per_byte == pytest.approx(-r.score * math.log2(10) / (len(" ".join(mixed).encode()) + 2))


def test_histories_match_a_plain_count():
    draw = random.Random(2)
    seen = Counter((draw.randrange(40), draw.randrange(4)) for _ in range(200))
    seen.update({(c, 9): 0 for c in range(45)})
    keys = sorted(seen)
    without, full = histories(np.array([c << 16 | w for c, w in keys], np.uint64), np.array([seen[k] for k in keys]))
    level = lambda n: sum(n >= x for x in (1, 2, 3, 5, 9, 17, 65))

    def plain(counts, w):
        best = max(sorted(counts), key=counts.get)
        won = counts[best]
        return (level(won) * WIDTH + level(sum(counts.values()) - won)) * 2 + (best == w) if won else 0

    for (c, w), a, b in zip(keys, without, full):
        own = {x: n for (d, x), n in seen.items() if d == c}
        assert b == plain(own, w)
        if own[w]:
            assert a == plain({**own, w: own[w] - 1}, w)


def test_packed_numbers_come_back():
    for kind in (np.uint8, np.int32, np.uint64):
        x = np.arange(1000).astype(kind) * 3
        assert (unpack(pack(x), len(x), kind) == x).all()


def test_mixing_learns_from_every_word():
    zero, one = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
    seen = [b"ab", b"a", b"zebra", b"zoo", b""]
    classes, counts = np.zeros(5, int), np.array([50, 20, 3, 2, 10])
    tally(seen, classes, counts, zero, one)
    total = Lessons()
    total.learn(seen, classes, counts, zero, one)
    # Each bit of each occurrence is evidence, however rare its word.
    assert total.came.sum() == pytest.approx(8 * sum(n * (len(w) + 1) for w, n in zip(seen, counts)))
    parts = [Lessons(), Lessons()]
    parts[0].learn(seen[:2], classes[:2], counts[:2], zero, one)
    parts[1].learn(seen[2:], classes[2:], counts[2:], zero, one)
    words = [b"ab", b"zoo", b"new"]
    whole, shared = (BitModel(zero, one, s).log10(words, np.zeros(3, int)) for s in (total.sums(), sum(p.sums() for p in parts)))
    assert shared == pytest.approx(whole, rel=0.2)


def test_all_texts_shape_the_classes():
    # One text in 500 is in a tongue of its own, and must get a class of its own.
    texts = ["ka lo mi" if i % 500 == 7 else "the of and" for i in range(6000)]
    classes = Classes([w.encode() for w in "the of and ka lo mi".split()])
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[at:at + 1000])], ["text"]) for at in range(0, 6000, 1000)]
    (found,) = _gathered(classes)(iter(batches))
    assert sum(found.column(1).to_pylist()) == 6000
    classes.centres = np.array([np.frombuffer(c) for c in found.column(0).to_pylist()])
    rare = classes.of([b"ka", b"lo", b"mi"])
    assert rare != classes.of([b"the", b"of", b"and"]) and found.column(1)[rare].as_py() == 12


def test_blocks_cover_all_tokens():
    sizes = np.array([5, 1, 30, 2, 2, 9])
    parts = list(blocks(sizes, 10))
    assert len(parts) > 2
    assert np.concatenate([np.arange(6)[d] for d, _ in parts]).tolist() == list(range(6))
    assert all(t.stop - t.start == sizes[d].sum() for d, t in parts) and parts[-1][1].stop == sizes.sum()


def test_dictionary_rows():
    own = _Dictionary()
    own.add(1, False, [b"b", b"a", b"b", b""], 3)
    own.add(2, True, [b"a", b"c", b""], 3)
    own.add(3, False, [b"c", b"b", b""], 0)
    (row,) = own.row(7).to_pylist()
    assert row["words"] == [b"b", b"a", b"", b"c", b"c", b"b", b""]
    # The class and the uses in training share one number.
    assert [(u >> USES, u % (1 << USES)) for u in row["uses"]] == [(3, 2), (3, 1), (3, 1), (3, 0), (0, 1), (0, 1), (0, 1)]
    assert unpack(row["codes"], 10, np.int32).tolist() == [0, 1, 0, 2, 1, 3, 2, 4, 5, 6]
