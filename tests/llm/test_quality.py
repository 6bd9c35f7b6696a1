"""Quality scores on held-out texts of two kinds, made up for the test, and odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from runnel.llm.quality import fit_on_labels, held_out, reject_bad, score

DOCS = "doc_id long, text string, n int"
LABELS = "doc_id long, quality int"


def corpus(n):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["ta", "re", "mi", "son", "el"], k=rng.randint(1, 4)))
    prose = lambda: " ".join(word() for _ in range(rng.randint(20, 120))) + "."
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(rng.randint(20, 120)))
    return [(i, junk() if i % 4 == 0 else prose(), 0) for i in range(n)]


def test_held_out_accuracy(spark):
    rows = corpus(800)
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, *_ in rows] + [(None, 1), (3, None)], LABELS)
    model = fit_on_labels(docs, labels)
    new = spark.createDataFrame([(i + 5000, t, n) for i, t, n in corpus(1600)[800:]] + [(1, None, 0), (2, "", 0), (None, "a", 0)], DOCS)
    got = score(new, model).collect()
    assert len(got) == 803 and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in got if (r.doc_id or 0) >= 5000]
    assert sum(right) / len(right) > 0.98
    kept = reject_bad(new, model)
    assert kept.columns == new.columns
    assert 590 < kept.count() < 615


def test_without_labels(spark):
    docs = spark.createDataFrame(corpus(10), DOCS)
    labels = spark.createDataFrame([], LABELS)
    assert {r.score for r in score(docs, fit_on_labels(docs, labels)).collect()} == {0.5}
    assert score(docs.where("false"), fit_on_labels(docs.where("false"), labels)).count() == 0


def test_labels_of_held_out_documents_and_of_texts_labelled_both_ways_change_nothing(spark):
    rows = corpus(300)
    docs = spark.createDataFrame([*rows, (900, rows[1][1], 0), (901, rows[1][1], 0)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, *_ in rows] + [(900, 0), (901, 0)], LABELS)
    turned = labels.withColumn("quality", F.col("quality").bitwiseXOR(held_out("doc_id").cast("int")))
    assert turned.exceptAll(labels).count() > 30
    models = [fit_on_labels(docs, t) for t in (labels, turned, labels.repartition(5))]
    assert models[0] == models[1] == models[2]
