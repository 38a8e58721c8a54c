"""Edits compared with a search over all edits; all conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from pagemill.llm.conversation_repair import FAULTS, audit_conversations, cheapest_edits, repair_conversations, repair_report

COLUMNS = "conv_id long, turn long, role string, text string, audit string, digest long"


def all_edits(turns):
    """Cheapest edits of ``(initial, fault)`` turns, ties by letters, found by exploring states in order of cost."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        heapq.heappush(queue, (cost + 3, edits + "I", at, follow[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role == follow[last] or (role == "s" and last == ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role))
                heapq.heappush(queue, (cost + extra + 3, edits + "R", at + 1, follow[last]))


def test_cheapest_edits_match_a_search():
    draw = random.Random(5)
    for _ in range(1500):
        turns = [(draw.choice("sua?"), draw.choice(["none", "none", *FAULTS])) for _ in range(draw.randrange(12))]
        codes = bytes("?sua".index(r) + 4 * FAULTS.index(f) for r, f in turns)
        assert cheapest_edits(codes) == all_edits(turns), turns


def test_a_long_conversation_keeps_few_vectors():
    cost, edits = cheapest_edits(bytes([2, 3] * 50_000 + [2]))
    assert cost == 3 and edits == "K" * 100_001 + "I"


def rows(spark, turns):
    return spark.createDataFrame([(*t, "x", 1) for t in turns], COLUMNS)


def test_repairs_rows(spark):
    said = [(1, 0, "user", "Hi there."), (1, 1, "user", "Hi again."), (1, 1, "user", "Hi again."), (1, 5, "assistant", "I am"),
            (2, 3, "assistant", " \n "), (3, None, None, None), (4, 1, "user", "One?")]
    found = {r.conv_id: r for r in repair_report(rows(spark, said)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 0, 1, 1, 2)
    assert (one.cost, one.audit) == (10, "KIKDK")
    assert (found[2].cost, found[2].audit, found[2].blank) == (4, "D", 1)
    assert (found[3].cost, found[3].audit, found[3].gaps) == (0, "", 0)
    assert (found[4].cost, found[4].audit) == (3, "KI")
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2].repaired_sha256 == found[3].repaired_sha256 == empty
    mended = {}
    for r in sorted(repair_conversations(rows(spark, said)).collect(), key=lambda r: (r.conv_id, r.place)):
        mended.setdefault(r.conv_id, []).append(r)
    assert [(r.role, r.text, r.turn, r.edit) for r in mended[4]] == [("user", "One?", 1, "K"), ("assistant", "", None, "I")]
    for i, turns in mended.items():
        assert [r.role for r in turns] == ["user", "assistant"] * (len(turns) // 2)
        text = "\n".join(r.role + ":" + r.text for r in turns)
        assert hashlib.sha256(text.encode()).hexdigest() == found[i].repaired_sha256


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    said = [(None, 0, "user", long), (None, 1, "assistant", "Yes."), (7, None, "system", "Be brief."), (7, None, None, "No role."),
            (7, 2, "tool", None), (8, 1, "user", "Same."), (8, 1, "user", "Same.")]
    found = {r.conv_id: r for r in audit_conversations(rows(spark, said)).collect()}
    assert found[None].audit == "KK" and found[7].blank == 1 and found[8].duplicate == 1 and found[8].cost == 7
    assert repair_report(rows(spark, [])).count() == 0 and repair_conversations(rows(spark, [])).count() == 0
