"""Segmentation sums against brute force, and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pagemill.llm import language_id
from pagemill.llm.language_id import SCALE, Pieces, predict_languages

SMALL = tuple(sorted({bytes([i]) for i in range(256)} | {b" the", b" th", b"he", b"ein", b" ei", b"ne", b"ing", "ñ".encode()}))


def all_cuts(word: bytes, p: dict[bytes, float]) -> float:
    return sum(p[word[:i]] * all_cuts(word[i:], p) for i in range(1, len(word) + 1) if word[:i] in p) if word else 1.0


def test_sums_over_all_segmentations():
    words = ["the", "then", "eine", "ñu", "einheit", "x", "thing"]
    draw = np.random.default_rng(1)
    p = draw.random((len(SMALL), 3)) / len(SMALL)
    lattice = Pieces(SMALL).lattice(words)
    found = lattice.log_scores(p * SCALE ** np.array([[len(x)] for x in SMALL]))
    for i, word in enumerate(words):
        for j in range(3):
            assert found[i, j] == pytest.approx(np.log(all_cuts(b" " + word.encode(), dict(zip(SMALL, p[:, j])))))
    weight = p[lattice.piece, 0]
    # The sum is the same from either end of a word.
    assert lattice.backward(weight)[lattice.starts] == pytest.approx(lattice.forward(weight)[lattice.ends])


def rows(spark, texts):
    return spark.createDataFrame([(i, t, lang, "s", 0.5) for i, t, lang in texts], "doc_id long, text string, lang string, word string, score double")


WORDS = {"en": "the of and river stone garden letter window morning".split(), "de": "der die und fluss stein garten brief fenster morgen".split(),
         "fr": "le la et rivière pierre jardin lettre fenêtre matin".split()}


def test_held_out_accuracy(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choice(WORDS[lang]) for _ in range(draw.randrange(3, 40))), lang)
             for i in range(300) for lang in [draw.choice(list(WORDS))]]
    found = predict_languages(rows(spark, texts), SMALL).filter("held_out").collect()
    truth = {i: lang for i, _, lang in texts}
    assert len(found) > 40 and sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.95 * len(found)


def test_odd_rows(spark):
    long = "der die das " * 100_000
    texts = [(0, "the and of", "en"), (1, long, "de"), (3, "the river", None), (None, "die das", "de"), (4, None, "en"), (5, "", "de"),
             (6, "12 + 7 = ½ _", "en"), (7, "z" * 5000, None), (7, "z" * 5000, None), (8, "中文中文", None)]
    found = predict_languages(rows(spark, texts), SMALL).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[3].lang_pred == "en" and by_id[1].lang_pred == "de" and by_id[None].lang_pred == "de"
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (4, 5, 6))
    unlearned = predict_languages(rows(spark, [(3, "the river", None)]), SMALL).first()
    assert (unlearned.lang_pred, unlearned.score) == ("und", 0)
    assert predict_languages(rows(spark, []), SMALL).count() == 0


def test_stored_vocabulary_tells_stored_texts_apart(spark, sf_small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    found = language_id.run_languages(spark, sf_small).filter("held_out AND lang_pred != 'und'").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.selectExpr("avg(IF(lang_pred = lang, 1, 0))").first()[0]
    assert right > 0.97
