"""Whitening: against numpy over all rows at once, exact distances, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from runnel.llm.whitening import finite, on_grid, whiten

SCHEMA = "vec_id long, v array<double>, vector string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).where(finite("v")).select("vec_id", on_grid("v", 64, 1000).alias("x"))


@pytest.mark.parametrize("by_rows", [False, True])
def test_equals_numpy(spark, by_rows):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))
    made = np.concatenate([made, np.repeat(made[:1], 40, axis=0)])
    odd = [(None, made[1].tolist(), ""), (7, made[7].tolist(), ""), (900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0], ""),
           (903, [float("nan")] * 5, ""), (904, [float("inf")] * 5, ""), (905, [1.0, 2.0], "")]
    got = whiten(table(spark, [(i, v.tolist(), "clash") for i, v in enumerate(made)] + odd), "vec_id", "x", 3, by_rows).collect()

    x = np.floor(np.concatenate([made, made[[1, 7]]]) * 64).astype(int) + 1000
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 102 * 3 and {r.n for r in got} == {n}
    assert sorted(r.vec_id for r in got if r.component == 1 and r.vec_id is not None) == sorted([*range(100), 7])
    for r in got:
        own = x[1 if r.vec_id is None else r.vec_id]
        assert r.deviation == sum(int(d) ** 2 for d in n * own - sums)
        want = (own - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_distances_beyond_64_bits_stay_exact(spark):
    big = 1 << 40
    df = spark.createDataFrame([(1, [big, 0]), (2, [-big, 0])], "vec_id long, x array<long>")
    assert {(r.vec_id, r.component, int(r.deviation)) for r in whiten(df, "vec_id", "x").collect()} == {(1, 1, (2 * big) ** 2), (2, 1, (2 * big) ** 2)}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")]])
def test_nothing_varies(spark, rows):
    assert whiten(table(spark, rows), "vec_id", "x").collect() == []
