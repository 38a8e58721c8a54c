"""Small tables for the corpus operators, odd rows included."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fingerprint long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from ``(doc_id, text)`` pairs; two columns carry names that operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, "a" if (i or 0) % 3 else None, len(t or ""), "x", 1) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null ids and texts, an empty and a very long text, repeated rows."""
    long = "word and another word. " * 20_000
    return documents([(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "one two"), (5, "one two"), (None, "one two"), (None, None)])


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from pagemill.llm import packing

    return packing.vocabulary()
