"""The whole pipeline on the smallest tables: every stage keeps the documents' columns and drops something or nothing."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= n
        n = docs.count()
    assert 0 < corpus_pipeline.run(spark, sf0001).count() < n
