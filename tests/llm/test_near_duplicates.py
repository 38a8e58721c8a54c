"""Fingerprints against a plain reimplementation, links and components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from pagemill.llm.components import components
from pagemill.llm.near_duplicates import fingerprint, links, near_duplicates


def plain_fingerprint(text, shingle=3):
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, near):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if near(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", ["", "one", "one two", "One TWO three", "a b c d a b c d", "é ß\u00a0x y\x0bz " * 40])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("family", [12, 150])
def test_links_find_every_close_pair(spark, max_bits, family):
    draw = random.Random(family)
    centre = draw.getrandbits(64)
    prints = {centre} | {draw.getrandbits(64) for _ in range(20)}
    while len(prints) < family + 20:
        prints.add(draw.choice(sorted(prints)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    found = {signed(p): signed(p) for p in prints} | {r.node: r.root for r in components(links(rows, max_bits)).collect()}
    expected = brute_components([signed(p) for p in prints], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert found == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 500), (None, 3)], "a long, b long"))
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(1, 200)}


def test_odd_rows(odd_documents, documents):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(odd_documents).collect()}
    assert {c for i, _, c in rows if i in (1, 2, 3)} == {1}
    assert {c for i, _, c in rows if i == 5} == {5}
    assert near_duplicates(odd_documents).count() == 8
    assert near_duplicates(documents([])).count() == 0
