"""Held-out accuracy with unknown insult stems, and the kinds of clauses."""

from __future__ import annotations

import math
import random
import re

import pytest

from pagemill.llm import toxicity
from pagemill.llm.toxicity import KINDS, PRIOR_BIAS, Insults, clause_evidence, clause_kind, menace, toxicity_scores

WORDS = "river stone garden letter window morning quiet table summer road".split()


def texts(n):
    """Toxic texts hold words made from the invented stem 'zorgu'."""
    draw = random.Random(3)
    for i in range(n):
        words = [draw.choice(WORDS) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(2):
                words[draw.randrange(60)] = "zorgu" + draw.choice(["ka", "lo", "mister", "rad", ""])
        yield i, " ".join(words), int(i % 5 == 0)


def test_held_out_accuracy(spark, documents):
    rows = list(texts(500))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    found = toxicity_scores(documents([(i, t) for i, t, _ in rows]), labels).filter("held_out").collect()
    toxic = {i: y for i, _, y in rows}
    assert len(found) > 80 and sum(r.predicted == toxic[r.doc_id] for r in found) >= 0.97 * len(found)


@pytest.mark.parametrize("clause,kind", [
    ("what an idiot", "plain"), ("you are an idiot", "aimed"), ("burn the idiot", "threat"), ("he is not an idiot", "negated"),
    ("she said the man is an idiot", "reported")])
def test_clause_kinds(clause, kind):
    assert clause_kind(clause.split(), clause.split().index("idiot")) == kind


def test_threats_without_insults(spark, documents):
    # All messages are made up for the test.
    texts = ["I will kill you", "wait, they will burn your house!", "ich werde dich töten", "I will not kill you", "he said I will kill you",
             "kill the process", "you know the way", "die Frau und du"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(documents(enumerate(texts)), labels).collect()}
    assert [found[i].predicted for i in range(8)] == [1, 1, 1, 0, 0, 0, 0, 0]
    assert found[5].score == found[6].score == found[7].score < found[3].score < found[0].score


@pytest.mark.parametrize("clause,kind", [
    ("i will kill you", "menace"), ("they're sure i'll hurt you", "menace"), ("je vais te tuer", "menace"), ("te voy a matar", "menace"),
    ("you are going to die", "menace"), ("you will die", "menace"), ("du wirst sterben", "menace"), ("kill yourself", "menace"),
    ("we will never hurt you", "negated"), ("she wrote i will kill you", "reported"), ("do you burn more calories when you sleep", None),
    ("you will kill the process", None), ("ihr werdet die frau sehen", None), ("you beat me to it", None), ("he will beat the eggs for you", None)])
def test_who_threatens_whom(clause, kind):
    assert menace(clause.split()) == kind


def test_threats_stand_beside_many_clean_labels(spark, sf_large):
    """With stored labels, none of which has a threat, a threat is toxic and an innocent question is not."""
    read = lambda name: spark.read.parquet(f"{sf_large}/{name}.parquet")
    asked = ["I will kill you", "Do you burn more calories when you sleep?", "I will burn your house down.", "Kill the process and you are done."]
    docs = read("documents").select("doc_id", "text").union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(asked)], "doc_id long, text string"))
    found = {r.doc_id: r.predicted for r in toxicity_scores(docs, read("labels")).filter("doc_id < 0").collect()}
    assert [found[-1 - i] for i in range(4)] == [1, 0, 1, 0]


def test_scores_follow_from_evidence_and_weights(spark, documents):
    """Every document's score against the grammar applied by hand, here with the built-in words and weights."""
    texts = ["you idiot", "you idiot. what a moron, fool", "he is not a moron", "nothing here", "I will kill you, scum"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity_scores(documents(enumerate(texts)), labels).collect()}
    sums = [{"aimed": 4}, {"aimed": 4, "plain": 8}, {"negated": 4}, {}, {"menace": 4, "plain": 4}]
    for i, own in enumerate(sums):
        log_odds = PRIOR_BIAS + sum(KINDS[kind] * math.log1p(v) for kind, v in own.items())
        assert found[i] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_odd_rows(spark, odd_documents, documents):
    labels = spark.createDataFrame([(5, 1), (None, 0), (1, None)], "doc_id long, toxic int")
    found = toxicity_scores(odd_documents, labels.limit(0)).collect()
    assert len(found) == 8 and not any(r.predicted for r in found)
    assert toxicity_scores(odd_documents, labels).count() == 8
    assert toxicity_scores(documents([(1, "you pathetic idiot, you moron")]), labels.limit(0)).first().predicted == 1
    assert toxicity_scores(documents([]), labels).count() == 0


def test_evidence_of_a_text_is_that_of_its_clauses():
    """Texts made up for the test, judged word by word: insults stick to digits, signs and clause ends."""
    insults, draw = Insults({"zorg": (9, 0), "zorgu": (9, 0), "ab": (5, 1)}, 20, 200), random.Random(5)
    words = "zorguka zorgu3 _zorgu zorgu's ab xab idiot idiot-like i will kill kill_ you not said töten dich river stone 7 ²".split()
    for _ in range(2000):
        text = "".join(draw.choice(words) + draw.choice([" ", "  ", ", ", ".", "!", "\n", "-", "\t"]) for _ in range(draw.randrange(12)))
        sums = dict.fromkeys(KINDS, 0.0)
        for clause in map(str.split, re.split(r"[.,;:!?\n\"()]+", text)):
            evidence = [insults(w) for w in clause]
            if any(evidence):
                sums[clause_kind(clause, evidence.index(max(evidence)))] += max(evidence)
            if menace(clause):
                sums[menace(clause)] += toxicity.MENACE_EVIDENCE
        assert clause_evidence(text, insults) == pytest.approx([math.log1p(v) for v in sums.values()])
    assert clause_evidence(None, insults) == clause_evidence("", insults) == [0.0] * len(KINDS)


def test_only_words_that_begin_like_insults_are_looked_up():
    insults = Insults({"zorg": (9, 0)}, 20, 200)
    clause_evidence("the river runs past a quiet garden. zorguka!", insults)
    assert set(insults.known) == {"zorguka"}


def test_states_count_each_text_once(spark):
    texts = ["zorgu zorguka, zorgu", "Zorgu3 ab", "ab abc river", None, "", "ab abc river"]
    marked = spark.createDataFrame([(t, i % 2, i // 3) for i, t in enumerate(texts)], "text string, half int, toxic int")
    found = {r["state"]: list(r[1:]) for r in toxicity._counts(marked, toxicity._roots).collect()}  # clean, toxic of half 0, then of half 1
    assert found == {"zorg": [1, 0, 1, 0], "ab": [1, 0, 1, 1], "ab$": [1, 0, 1, 1], "abc": [1, 0, 0, 1], "abc$": [1, 0, 0, 1],
                     "rive": [1, 0, 0, 1]}
    found = {r["state"]: list(r[1:]) for r in toxicity._counts(marked, toxicity._grown({"zorg", "ab$"})).collect()}
    assert found == {"zorg": [1, 0, 1, 0], "zorgu": [1, 0, 1, 0], "zorgu$": [1, 0, 1, 0], "zorguk": [1, 0, 0, 0], "zorguka": [1, 0, 0, 0],
                     "zorguka$": [1, 0, 0, 0], "ab$": [1, 0, 1, 1]}
