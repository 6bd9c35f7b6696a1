"""Plan shape: batch queries stay in the JVM and read only the columns they need."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from runnel.jobs.history import pay_periods
from runnel.operators import text as ops
from runnel.plans import joins, salaries, text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    (text.text_lines, {"rel_path", "content", "file_id"}),
    (text.tokenize_lines, {"rel_path", "content", "file_id"}),
    (text.word_count, {"rel_path", "content"}),
    (text.running_word_count, {"rel_path", "content"}),
    (text.windowed_word_count, {"rel_path", "content"}),
    (salaries.salary_total_per_name, {"name", "salary"}),
    (salaries.running_salary_per_name, {"name", "salary", "salary_id", "arrived_at"}),
    (salaries.salary_count_window, {"name", "salary", "salary_id", "arrived_at"}),
    (joins.grade_salary_window_join, {"name", "grade", "salary", "ts"}),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,allowed", BATCH_QUERIES, ids=[q.__name__ for q, _ in BATCH_QUERIES])
def test_jvm_only_and_pruned(spark, sf0001, query, allowed):
    plan = _plan(query(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= allowed, f"scan reads {read - allowed} it does not need"


def test_word_count_aggregates_before_shuffle(spark, sf0001):
    plan = _plan(text.word_count(spark, sf0001))
    assert plan.count("HashAggregate") >= 2 or "partial_count" in plan


def test_visibility_filter_reaches_scan(spark, sf0001):
    plan = _plan(text.word_count(spark, sf0001))
    filters = [line for line in plan.splitlines() if "Filter" in line and "rel_path" in line]
    assert any("RLIKE" in line for line in filters), plan


def test_pay_records_are_shuffled_by_name_and_block_alone(spark):
    records = spark.createDataFrame([], "side string, id long, name string, value int, ts timestamp")
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(pay_periods(records)))
    assert keys and not [k for k in keys if "ts#" in k], keys


def test_pay_records_are_shuffled_once(spark, tmp_path):
    rows = [("grade", 1, "a", 1, datetime(2024, 1, 1)), ("salary", 1, "a", 9, datetime(2024, 1, 2))]
    spark.createDataFrame(rows, "side string, id long, name string, value int, ts timestamp").write.parquet(f"{tmp_path}/records")
    periods = pay_periods(spark.read.parquet(f"{tmp_path}/records"))
    periods.collect()
    plan = _plan(periods).split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert ["ReusedExchange" in line for line in shuffles].count(False) == 1, plan


def test_lines_are_split_into_words_once(spark):
    lines = spark.createDataFrame([], "file_id long, line_no long, line string")
    assert _plan(ops.tokenize(lines)).count("split(") == 1
