"""Window joins and pair generation: hand-made cases, salting, and agreement with DuckDB."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from conftest import assert_same_rows, duck_rows
from runnel.plans import joins as plans

T0 = datetime(2024, 1, 1)


def _side(spark, rows, value):
    return spark.createDataFrame([(n, T0 + timedelta(milliseconds=ms), v) for n, ms, v in rows],
                                 f"name string, ts timestamp, {value} bigint")


GRADES = [("tom", 0, 1), ("tom", 1999, 2), ("bob", 500, 4), ("tom", 2000, 3), ("tom", 9000, 5),
          ("tom", 9500, 1), ("tom", 100, 5), ("tom", 8100, 2), (None, 10, 7)]
SALARIES = [("tom", 10, 100), ("tom", 1500, 200), ("alice", 700, 400), ("tom", 2001, 300),
            ("bob", 2500, 500), ("tom", 9001, 600), ("john", 9501, 700), ("john", 9502, 800), (None, 10, 9)]
WANT = [(1, 100), (1, 200), (2, 100), (2, 200), (5, 100), (5, 200), (3, 300), (5, 600), (1, 600), (2, 600)]


CASES = [
    ("grade_salary_window_join", plans.grade_salary_window_join, plans.GRADE_SALARY_WINDOW_JOIN_SQL),
    ("render_join_triples", plans.render_join_triples, plans.RENDER_JOIN_TRIPLES_SQL),
    ("rate_pair_source", plans.rate_pair_source, plans.RATE_PAIR_SOURCE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck_rows(sf001, sql, ("grades", "salaries")))


def test_late_join_rows_matches_duckdb(spark, sf001):
    assert_same_rows(plans.late_join_rows(spark, sf001), duck_rows(sf001, plans.LATE_JOIN_ROWS_SQL, ("grades", "salaries")))


def test_generated_join_job_matches_duckdb(spark, sf0001):
    from runnel.plans import jobs

    assert_same_rows(jobs.generated_grade_salary_join_job(spark, sf0001),
                     duck_rows(sf0001, jobs.GENERATED_GRADE_SALARY_JOIN_JOB_SQL, ("grades",)))
