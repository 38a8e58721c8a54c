"""The stages in a row on a small corpus."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, drop_benchmark_leaks, hide_secrets, keep_good_texts, keep_one_copy, pack_windows


def test_stages(spark, sf_tiny, vocabulary, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    columns, count = docs.columns, docs.count()
    for name, stage in STAGES:
        out = stage(spark, docs, sf_tiny)
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == columns and 0.7 * count < docs.count() <= count
    assert docs.select("doc_id").distinct().count() > 0.7 * count


def test_one_copy_stays(spark, documents, sf_tiny):
    text = "the quick brown fox jumps over the lazy dog near the river bank today"
    docs = documents([(3, text), (2, text), (2, text), (9, "something else entirely written here for once"), (None, text),
                      (None, "nobody knows where this one came from at all"), (2, "a second text under an id that is taken already")])
    kept = keep_one_copy(spark, docs, sf_tiny).collect()
    assert sorted((r.doc_id or 0, r.text[:9]) for r in kept) == [(0, "nobody kn"), (2, "a second "), (2, "the quick"), (9, "something")]


def test_leaks_go_by_text_not_by_id(spark, documents, tmp_path):
    item = "which of these rivers crosses the equator twice on its way to the sea, and where does it do so"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents([(None, "see: " + item), (None, "harmless"), (4, item), (4, "harmless too"), (5, None)])
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(str(r.text) for r in kept) == ["None", "harmless", "harmless too"]


def test_odd_rows(spark, odd_documents, sf_tiny, vocabulary):
    for stage in (keep_good_texts, keep_one_copy, drop_benchmark_leaks, hide_secrets, pack_windows):
        out = stage(spark, odd_documents, sf_tiny)
        assert out.count() <= 8 or stage is pack_windows
        assert stage is pack_windows or out.columns == odd_documents.columns
        assert stage(spark, odd_documents.limit(0), sf_tiny).count() == 0
