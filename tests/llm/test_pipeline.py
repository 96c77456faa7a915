"""Deduplication stages of the corpus pipeline on rows that repeat an id or have none."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_contents])
def test_repeated_rows_and_null_ids(spark, tmp_path, stage):
    """Made-up texts: a row that comes twice, an id with two texts, texts without an id, one of them a copy."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in ("oak", "elm", "ash", "fir"))
    rows = [(7, one), (7, one), (8, two), (8, three), (None, four), (None, two), (3, one)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "docs"))
    kept = stage(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(3, one), (8, two), (8, three), (None, four)}
    assert kept.count() == 4
