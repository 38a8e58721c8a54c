"""Copies of benchmark passages are found, edited ones too; other texts are left alone."""

from __future__ import annotations

import random

import pytest

from pagemill.llm.decontamination import benchmark_passages


def prose(seed, n):
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "vo", "ran", "el", "dis", "pu"]
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4))) for _ in range(n))


ITEM = prose(1, 60)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(7, ITEM, 1), (8, prose(2, 40), 1), (9, None, 1), (10, "short", 1)], "item_id long, text string, doc_id int")


def test_passages(documents, benchmark):
    upper = ITEM.upper().replace(" ", ",\n ")
    edited = ITEM[:100] + "x" + ITEM[101:200] + ITEM[202:]
    docs = {1: prose(3, 80) + " " + ITEM + " é " + prose(4, 50), 2: prose(5, 500), 3: upper, 4: edited + " " + prose(6, 9),
            5: prose(7, 30) + ITEM[:130], 6: " Short!", 7: "in short"}
    found = {r.doc_id: r for r in benchmark_passages(documents(docs.items()), benchmark).collect()}
    assert sorted(found) == [1, 3, 4, 5, 6] and {found[i].item_id for i in (1, 3, 4, 5)} == {7}
    assert tuple(found[6]) == (6, 10, 1, 6, 0)
    assert docs[1][found[1].start:found[1].end] == ITEM
    assert found[3].start == 0 and found[3].end == len(upper)


def test_passages_at_any_offset(documents, benchmark):
    docs = {at: f"{prose(at + 20, 40)} . {ITEM[at:at + 82]} . {prose(at + 21, 40)}" for at in range(0, len(ITEM) - 82, 3)}
    found = {r.doc_id: r for r in benchmark_passages(documents(docs.items()), benchmark).collect()}
    assert sorted(found) == sorted(docs)
    assert all(ITEM[at + 6:at + 76] in docs[at][r.start:r.end] and r.end - r.start < 110 for at, r in found.items())
    # Half a passage at the end of one text and half at the start of the next are no copy.
    assert benchmark_passages(documents([(1, "x " + ITEM[100:142]), (2, ITEM[142:184] + " x")]).coalesce(1), benchmark).count() == 0


def test_odd_rows(odd_documents, documents, benchmark):
    assert benchmark_passages(odd_documents, benchmark).count() == 0
    assert benchmark_passages(documents([]), benchmark).count() == 0
    assert benchmark_passages(documents([(1, ITEM), (1, ITEM)]), benchmark.union(benchmark)).count() == 2
    assert benchmark_passages(documents([(1, ITEM)]), benchmark.limit(0)).count() == 0
