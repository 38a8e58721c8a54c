"""The trie compared with one built in memory; all conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pagemill.llm.conversation_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth long, n_convs long"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Nodes by (smallest conversation, depth), from every opening of every conversation."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        kids = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(path))
        out[min(own), len(path)] = (min(members[path[:-1]]) if path else None, len(own), len(kids), len(leaves),
                                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                                    hashlib.sha256(ends.encode()).hexdigest())
    return out


def build(spark, conversations):
    rows = [(i, t, r, x, 0, 0) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    return spark.createDataFrame(rows + [(i, None, None, None, 0, 0) for i in conversations], COLUMNS)


def found(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in df.collect()}


def test_matches_a_trie_in_memory(spark):
    draw = random.Random(3)
    talks = {}
    for i in range(150):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(12))]
        start = talks[draw.choice(list(talks))] if talks and i % 3 else []
        talks[i * 7 % 151] = start[:draw.randrange(14)] + turns[:draw.randrange(12)]
    assert found(prefix_trie(build(spark, talks))) == trie(talks)


def test_growing_logs_of_one_conversation(spark):
    talk = [("user", f"line {i}") for i in range(20)]
    talks = {100 - i: talk[:i] + [("user", "other")] * (i % 2) for i in range(20)}
    assert found(prefix_trie(build(spark, talks))) == trie(talks)


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, None, "user", "first"), (1, 1, None, long), (2, None, "user", "first"), (2, 0, "", long), (2, 0, "", long),
            (None, 1, "user", "lost"), (3, None, None, None)]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], COLUMNS)
    got = found(prefix_trie(df))
    assert got == trie({1: [("user", "first"), ("", long)], 2: [("user", "first"), ("", long), ("", long)], 3: []})
    assert prefix_trie(df.limit(0)).count() == 0
