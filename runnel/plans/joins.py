"""Grade and salary window joins over the `grades` and `salaries` tables.

Each query is a function of (spark, tables_dir). `ts` is the event time of windows; `arrived_at`
plays no part in the bounded joins. Names are compared as stored, so case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.render import tuple_line
from runnel.operators.window_join import late_rows, window_join
from runnel.sources import pairs
from runnel.sources.tables import load_table

WINDOW_MS = 2000


def grade_salary_window_join(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """(name, window_start, grade, salary) for every grade and salary of one name and window."""
    grades = load_table(spark, tables_dir, "grades").select("name", "grade", "ts")
    salaries = load_table(spark, tables_dir, "salaries").select("name", "salary", "ts")
    return window_join(grades, salaries, ["name"], "ts", "ts", size_ms=size_ms).select(
        "name", "window_start", "grade", "salary")


def render_join_triples(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """(line): '(name,grade,salary)' per joined pair, null values as 'null'."""
    joined = grade_salary_window_join(spark, tables_dir, size_ms)
    return joined.select(tuple_line("name", "grade", "salary").alias("line"))


def rate_pair_source(spark: SparkSession, tables_dir: str, rows_per_second: int = 3) -> DataFrame:
    """(kind, id, name, value, ts): generated grade and salary pairs, stamped at a steady rate.

    The bounded form of the endless rate source: pair i of a side is a pure function of i. Each side
    draws as many pairs as its table holds rows, so the work grows with the tables.
    """
    out = []
    for table, kind, top in (("grades", "grade", pairs.GRADE_MAX), ("salaries", "salary", pairs.SALARY_MAX)):
        ids = spark.range(load_table(spark, tables_dir, table).count())
        gen = pairs.generate_pairs(ids, "id", kind, top, rows_per_second=rows_per_second)
        out.append(gen.select(F.lit(kind).alias("kind"), "id", "name", F.col(kind).alias("value"), "ts"))
    return out[0].unionByName(out[1])


def late_join_rows(spark: SparkSession, tables_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """(side, id, name, ts, arrived_at, window_start, watermark): rows a zero-delay join drops as late.

    The audit of the streaming grade–salary join: which grade and salary rows arrive after their
    2 s window has closed under watermarks that trail each input's highest `ts` by nothing.
    """
    grades = load_table(spark, tables_dir, "grades")
    salaries = load_table(spark, tables_dir, "salaries")
    return late_rows(grades, salaries, "grade_id", "salary_id", size_ms=size_ms, sides=("grade", "salary"))


# Reference SQL (DuckDB).
GRADE_SALARY_WINDOW_JOIN_SQL = """
WITH g AS (SELECT name, grade, epoch_us(ts) // 2000000 AS w FROM grades WHERE name IS NOT NULL),
     s AS (SELECT name, salary, epoch_us(ts) // 2000000 AS w FROM salaries WHERE name IS NOT NULL)
SELECT g.name, make_timestamp(g.w * 2000000) AS window_start, g.grade, s.salary
FROM g JOIN s ON g.name = s.name AND g.w = s.w"""

RENDER_JOIN_TRIPLES_SQL = f"""
SELECT '(' || name || ',' || coalesce(CAST(grade AS VARCHAR), 'null') || ','
       || coalesce(CAST(salary AS VARCHAR), 'null') || ')' AS line
FROM ({GRADE_SALARY_WINDOW_JOIN_SQL})"""

RATE_PAIR_SOURCE_SQL = """
WITH sides AS (
  SELECT 'grade' AS kind, 5 AS hi, (SELECT count(*) FROM grades) AS n
  UNION ALL SELECT 'salary', 10000, (SELECT count(*) FROM salaries)),
ids AS (SELECT kind, hi, range AS id FROM sides, range(n))
SELECT kind, id,
       ['tom', 'jerry', 'alice', 'bob', 'john', 'grace'][
         CAST(('0x' || substr(md5('42:' || kind || ':k:' || id), 1, 8))::BIGINT % 6 + 1 AS INTEGER)] AS name,
       CAST(('0x' || substr(md5('42:' || kind || ':v:' || id), 1, 8))::BIGINT % hi + 1 AS INTEGER) AS value,
       make_timestamp(epoch_us(TIMESTAMP '2024-03-01 00:00:00') + (id * 1000000) // 3) AS ts
FROM ids"""

LATE_JOIN_ROWS_SQL = """
WITH both_sides AS (
  SELECT 'grade' AS side, grade_id AS id, name, ts, arrived_at FROM grades
  UNION ALL SELECT 'salary', salary_id, name, ts, arrived_at FROM salaries),
marks AS (
  SELECT *,
    max(CASE WHEN side = 'grade' THEN epoch_us(ts) END) OVER w AS m1,
    max(CASE WHEN side = 'salary' THEN epoch_us(ts) END) OVER w AS m2,
    epoch_us(ts) - (epoch_us(ts) % 2000000) AS ws
  FROM both_sides
  WINDOW w AS (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT side, id, name, ts, arrived_at, make_timestamp(ws) AS window_start, make_timestamp(least(m1, m2)) AS watermark
FROM marks WHERE m1 IS NOT NULL AND m2 IS NOT NULL AND ws + 2000000 <= least(m1, m2)"""
