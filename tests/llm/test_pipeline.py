"""The corpus pipeline on the small stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf001, odd_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, docs.cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == columns, name
    assert corpus_pipeline.run(spark, sf001).where("length(ids) > 0").count() > 0
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(3, text)] * 50 + [(2, text + " more"), (None, text), (None, other), (None, other), (7, "c d e"), (7, "f g h"), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string").repartition(5)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [
        (0, other), (2, text + " more"), (7, "c d e"), (7, "f g h"), (8, ""), (9, "")]
