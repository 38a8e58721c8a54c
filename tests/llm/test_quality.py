"""Held-out accuracy on invented good and bad texts, and odd rows."""

from __future__ import annotations

import random

from pagemill.llm.quality import quality_scores

WORDS = "river stone garden letter window morning quiet table summer road the of and to in it was".split()


def texts(n):
    draw = random.Random(1)
    for i in range(n):
        words = [draw.choice(WORDS) for _ in range(draw.randrange(20, 200))]
        yield i, " ".join(words) + "." if i % 4 < 3 else " ".join(w + draw.choice(["###", "&&&", "%%%"]) for w in words), int(i % 4 < 3)


def test_held_out_accuracy(spark, documents):
    rows = list(texts(400))
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows], "doc_id long, quality int, text string")
    found = quality_scores(documents([(i, t) for i, t, _ in rows]), labels).filter("held_out").collect()
    good = {i: y for i, _, y in rows}
    assert len(found) > 60 and sum(r.predicted == good[r.doc_id] for r in found) >= 0.95 * len(found)


def test_odd_rows(spark, odd_documents, documents):
    labels = spark.createDataFrame([(5, 1), (4, 1), (None, 0), (1, None)], "doc_id long, quality int")
    found = quality_scores(odd_documents, labels).collect()
    assert len(found) == 8 and all(r.score == 1 for r in found)
    assert {r.score for r in quality_scores(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(documents([]), labels).count() == 0
