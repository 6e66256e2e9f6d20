"""Stages of the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

from corpus_pipeline import drop_contaminated, drop_near_duplicates

DOCS = "doc_id long, text string"
TEXTS = [" ".join(f"{name}{i}" for i in range(60)) for name in ("river", "stone", "cloud", "maple", "fern")]


def test_near_duplicates_lose_no_text_without_an_id_of_its_own(spark):
    a, b, c, d, e = TEXTS
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (7, e), (3, e), (None, e)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, c), (1, d), (3, e)])


def test_only_texts_with_benchmark_items_go(spark, tmp_path):
    a, b, c, d, _ = TEXTS
    spark.createDataFrame([(1, a), (2, c)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, a), (None, b), (1, c), (1, d), (2, None)], DOCS)
    kept = drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(0, b), (1, d), (2, "")])
