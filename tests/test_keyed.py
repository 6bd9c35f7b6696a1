"""Keyed sums: hand-made cases, blocked against plain prefixes, and agreement with DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.operators import keyed
from runnel.plans import salaries as plans

ROWS = [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("a", 4, 4), ("b", 1, 9), ("a", 5, 5), ("a", 6, 6),
        ("a", 7, 7), (None, 1, None), (None, 2, 4)]


def _df(spark, rows=ROWS):
    return spark.createDataFrame(rows, "key string, seq bigint, value bigint")


# Blocks of two seq values, then of four: exercises the two-level path on tiny input.
SMALL_LEVELS = [lambda c: F.floor(c / 2), lambda b: F.floor(b / 2)]


@pytest.mark.parametrize("levels", [(), SMALL_LEVELS], ids=["plain", "blocked"])
def test_running_sum(spark, levels):
    got = keyed.running_sum(_df(spark), ["key"], ["seq"], "value", levels=levels)
    assert_same_rows(got.select("key", "seq", "total"), [
        ("a", 1, 1), ("a", 2, 3), ("a", 3, 6), ("a", 4, 10), ("a", 5, 15), ("a", 6, 21), ("a", 7, 28),
        ("b", 1, 9), (None, 1, 0), (None, 2, 4)])


@pytest.mark.parametrize("levels", [(), SMALL_LEVELS], ids=["plain", "blocked"])
@pytest.mark.parametrize("size,slide,want", [
    (3, 2, [("a", 1, 3), ("a", 2, 9), ("a", 3, 15), (None, 1, 4)]),
    (3, 3, [("a", 1, 6), ("a", 2, 15)]),
    (2, 3, [("a", 1, 5), ("a", 2, 11)]),
    (2, 2, [("a", 1, 3), ("a", 2, 7), ("a", 3, 11), (None, 1, 4)]),
])
def test_count_window(spark, levels, size, slide, want):
    got = keyed.count_window_sum(_df(spark), ["key"], ["seq"], "value", size=size, slide=slide, levels=levels)
    assert_same_rows(got, want)


def test_keyed_sum_null_group(spark):
    assert_same_rows(keyed.keyed_sum(_df(spark), ["key"], "value"), [("a", 28), ("b", 9), (None, 4)])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(-50, 50) | st.none()),
                min_size=1, max_size=60),
       st.integers(1, 7), st.integers(1, 7))
def test_blocked_equals_brute_force(spark, items, size, slide):
    rows = [(k, i, v) for i, (k, v) in enumerate(items)]
    df = _df(spark, rows)
    want_running, want_windows = [], []
    for key in {k for k, _, _ in rows}:
        vals = [v or 0 for k, _, v in rows if k == key]
        seqs = [s for k, s, _ in rows if k == key]
        total = 0
        for n, (s, v) in enumerate(zip(seqs, vals), start=1):
            total += v
            want_running.append((key, s, total))
            if n % slide == 0:
                want_windows.append((key, n // slide, sum(vals[max(0, n - size):n])))
    got = keyed.running_sum(df, ["key"], ["seq"], "value", levels=SMALL_LEVELS)
    assert_same_rows(got.select("key", "seq", "total"), want_running)
    got_w = keyed.count_window_sum(df, ["key"], ["seq"], "value", size=size, slide=slide, levels=SMALL_LEVELS)
    assert_same_rows(got_w, want_windows)


CASES = [
    ("salary_total_per_name", plans.salary_total_per_name, plans.SALARY_TOTAL_PER_NAME_SQL),
    ("running_salary_per_name", plans.running_salary_per_name, plans.RUNNING_SALARY_PER_NAME_SQL),
    ("salary_count_window", plans.salary_count_window, plans.SALARY_COUNT_WINDOW_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck_rows(sf001, sql, ("salaries",)))


def test_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for query, sql in [(plans.running_salary_per_name, plans.RUNNING_SALARY_PER_NAME_SQL),
                       (plans.salary_count_window, plans.SALARY_COUNT_WINDOW_SQL)]:
        assert_same_rows(query(spark, odd), duck_rows(odd, sql, ("salaries",)))


def test_blocks_spread_a_hot_key(spark):
    # Made-up skew: key "hot" holds a third of 60,000 rows, the rest spread over 1,000 keys.
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string")))
        .alias("key"), F.col("id").alias("seq"), F.lit(1).cast("long").alias("value"))
    levels = [lambda c: F.floor(c / 1000), lambda b: F.floor(b / 20)]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        def largest_task_share(out):
            # Counting `total` keeps the window in the plan, so the partition is the window's task.
            tasks = out.select(F.spark_partition_id().alias("task"), "total")
            sizes = [r["rows"] for r in tasks.groupBy("task").agg(F.count("total").alias("rows")).collect()]
            return max(sizes) / n

        plain = keyed.running_sum(df, ["key"], ["seq"], "value")
        blocked = keyed.running_sum(df, ["key"], ["seq"], "value", levels=levels)
        assert largest_task_share(plain) >= 1 / 3
        assert largest_task_share(blocked) < 0.25
        last = blocked.groupBy("key").agg(F.max("total").alias("total"))
        assert_same_rows(last, [(r.key, r.total) for r in keyed.keyed_sum(df, ["key"], "value").collect()])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
