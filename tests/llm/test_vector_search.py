"""Top-k search against brute force."""

from __future__ import annotations

import random

import runnel.llm.vector_search as search
from runnel.llm.vector_search import top_k, whole_numbers


def brute(queries, vectors, k):
    out = []
    for q, a in sorted(set(queries)):
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), v) for v, b in sorted(set(vectors)) if v != q and len(a) == len(b))
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD", 150)
    monkeypatch.setattr(search, "BLOCK", 10)
    rng = random.Random(2)
    rows = [(i, tuple(rng.randint(-20, 20) for _ in range(24))) for i in range(600)]
    rows += [(600 + i, rows[7][1]) for i in range(60)] + [rows[0], rows[20], (700, (0,) * 24), (720, (10**9,) * 24), (740, (3, 4)), (741, (5, 6))]
    df = spark.createDataFrame([(*r, 1) for r in rows] + [(None, rows[0][1], 1), (5, None, 1)], "vec_id long, vector array<long>, score int")
    got = top_k(df.where("vec_id % 20 = 0"), df, 12).collect()
    assert sorted(map(tuple, got)) == brute([r for r in rows if r[0] % 20 == 0], rows, 12)


def test_whole_numbers_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, None), (5, [float("inf"), 0.0])], "i int, v array<float>")
    assert [r.w for r in df.select("i", whole_numbers(df.v).alias("w")).orderBy("i").collect()] == [[32, -1], None, None, None, None]
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(none, none).count() == 0
