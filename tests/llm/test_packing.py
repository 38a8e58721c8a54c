"""Every token is placed once, windows are full and keep the mixture."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pagemill.llm import packing
from pagemill.llm.packing import Schedule, WordTokenizer, pack

TEXTS = ["don't stop", "a,b.c... '.' 'll", "Éa <|endoftext|>x <|ENDOFTEXT|>", "İstanbul ΣΑΣ. x²³ ½", "", None, "日本語。123abc", "e\u0301. 😀!!"]


def test_word_tokenizer_equals_the_whole_text(vocabulary):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    for text, ids in zip(TEXTS * 2, WordTokenizer(Path(vocabulary).read_text("utf-8")).documents(TEXTS * 2)):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids + [2]


def test_words_in_use_stay_remembered(vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    whole, tokenizer = Tokenizer.from_file(vocabulary), WordTokenizer(Path(vocabulary).read_text("utf-8"))
    monkeypatch.setattr(packing, "REMEMBERED", 8)
    for text in ("sun moon, sun moon, a bc d e f g h", "moon, e sun", "sun i j kl m n o p q", "kl sun moon, a"):
        assert next(tokenizer.documents([text])).tolist() == whole.encode(text, add_special_tokens=False).ids + [2]
        assert b"sun" in tokenizer.places and tokenizer.places[b"sun"] == 1
        assert len(tokenizer.places) == len(tokenizer.size) == len(tokenizer.uses)


@pytest.mark.parametrize("lengths,shares", [([1000, 10, 300], [1000, 10, 300]), ([500, 500, 7], [1, 5, 2]), ([1], [3.5])])
def test_schedule_is_deficit_round_robin(lengths, shares):
    schedule, given, order = Schedule(lengths, shares, 16), [0] * len(lengths), []
    while len(order) < sum(lengths):
        ready = [i for i in range(len(lengths)) if given[i] < lengths[i]]
        at = min(ready, key=lambda i: ((given[i] + 1) / schedule.shares[i], i))
        given[at] += 1
        order.append(at)
    windows = np.arange(len(order) // 16 + 2)
    expected = [[Counter(order[:16 * w])[i] for i in range(len(lengths))] for w in windows]
    assert schedule.taken(windows).tolist() == expected


@pytest.mark.parametrize("mixture", [None, {"a": 3.0, "": 1.0}])
def test_every_token_has_one_place(documents, vocabulary, mixture):
    draw = random.Random(2)
    docs = [(i, " ".join(draw.choice("sun moon stars sky".split()) for _ in range(draw.randrange(60)))) for i in range(90)]
    rows = pack(documents(docs), vocabulary, mixture, window=64).collect()
    ids = {i: x.tolist() for (i, _), x in zip(docs, WordTokenizer(Path(vocabulary).read_text("utf-8")).documents([t for _, t in docs]))}
    for doc, expected in ids.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4")] == expected
    windows = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert [w * 64 + o for w, o, _ in windows] == [sum(n for *_, n in windows[:k]) for k in range(len(windows))]


def test_odd_rows(odd_documents, documents, vocabulary):
    rows = pack(odd_documents, vocabulary).collect()
    assert sum(r.length for r in rows if r.doc_id in (1, 2, 3)) == 3
    assert sum(r.length for r in rows if r.doc_id == 5) == 2 * 3
    assert pack(documents([]), vocabulary).count() == 0
    with pytest.raises(ValueError):
        pack(odd_documents, vocabulary, {"a": 0.0})
