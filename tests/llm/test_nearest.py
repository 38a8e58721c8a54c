"""Recall against brute force, ties, and vectors that take no part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pagemill.llm import nearest as module
from pagemill.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall(spark):
    x = np.random.default_rng(0).normal(size=(1500, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], SCHEMA)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    rows = nearest(table, table.filter("vec_id % 50 = 0")).collect()
    assert len(rows) == 30 * 5
    for r in rows:
        cosine = unit @ unit[r.query_id]
        assert abs(r.score - cosine[r.vec_id]) < 1e-12 and r.vec_id != r.query_id
        cosine[r.query_id] = -2
        hits += r.vec_id in np.argsort(-cosine)[:5]
    assert hits >= 0.9 * len(rows)


def test_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(20)] + [(30, [2.0, 1.0]), (31, None), (32, [0.0, 0.0]), (33, [nan, 1.0]), (34, [inf, 1.0]),
                                                   (35, [None, 1.0]), (30, [2.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {}
    for r in sorted(nearest(table, table).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == [*range(20), 30]
    assert found[0] == [1, 2, 3, 4, 5] and found[3] == [0, 1, 2, 4, 5] and found[30] == [0, 1, 2, 3, 4]
    assert nearest(table.limit(0), table).count() == 0


def _orders_of(v, pivots):
    return np.argsort(np.argsort(-(v @ pivots.T), axis=1), axis=1).astype(module.PLACE)


def test_each_query_of_a_part_is_ranked_by_footrule_and_then_by_cosine():
    rng = np.random.default_rng(4)
    v = rng.normal(size=(300, 8))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    places = _orders_of(v, v[:40])
    table = lambda rows: pa.table({"ids": [[i] for i in rows], "v": v[rows].tolist(), "places": [places[i].tobytes() for i in rows]})
    found = {}
    for r in module._search(3)(table(range(5, 300)), table(range(5))).to_pylist():
        found.setdefault(r["query"], []).append(r["ids"][0])
    for q in range(5):
        footrule = np.abs(places[5:].astype(int) - places[q]).sum(axis=1)
        reach = np.sort(footrule)[module.RERANKED_LEAST - 1]
        sure, maybe = (5 + np.flatnonzero(keep) for keep in (footrule < reach, footrule <= reach))
        best = lambda rows: rows[np.argsort(-(v[rows] @ v[q]))][:3].tolist()
        assert found[q] in (best(sure), best(maybe))


def test_vectors_of_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [1.0, 2.0, 3.0, 4.0], "x")], SCHEMA)
    with pytest.raises(Exception):
        nearest(table, table).collect()


def test_postings_carry_one_byte_a_pivot(spark):
    v = np.random.default_rng(2).normal(size=(module.PIVOTS, 8))
    rows = spark.createDataFrame([(x.tolist(), [i]) for i, x in enumerate(v)], "v array<double>, ids array<long>")
    for r in module._orders(rows, module._unit(v), 3).collect():
        places = np.frombuffer(r.places, module.PLACE)
        assert len(r.places) == module.PIVOTS and sorted(places) == [*range(module.PIVOTS)]
        assert [int(places[f]) for f in r.files] == [0, 1, 2] and r.files[0] == r.ids[0]
