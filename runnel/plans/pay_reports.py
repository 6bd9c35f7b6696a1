"""Reports over grades and salaries: pay by grade, pay histories, source runs, and what each watermark delay would lose.

Each query is a function of (spark, tables_dir).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.times import floor_time
from runnel.jobs.history import person_history_job
from runnel.jobs.pay import pay_by_grade_job, pay_rows
from runnel.operators import runs
from runnel.operators.window_join import late_rows
from runnel.plans.joins import LATE_JOIN_ROWS_SQL, WINDOW_MS
from runnel.sources.tables import load_table, work_dir

DELAYS = (0, 1, 5, 10, 30, 60, 120)


def pay_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(grade, people, salaries, avg_salary, median_salary), null being salaries before any grade."""
    out = work_dir(spark, "pay-by-grade")
    return pay_by_grade_job(load_table(spark, tables_dir, "grades"), load_table(spark, tables_dir, "salaries"),
                            f"{out}/matched", f"{out}/rejected")


def person_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, valid_from, valid_to, grade, salary): the history table, written and read back."""
    out = work_dir(spark, "person-history")
    person_history_job(load_table(spark, tables_dir, "grades"), load_table(spark, tables_dir, "salaries"), f"{out}/history", f"{out}/rejected")
    return spark.read.parquet(f"{out}/history")


def source_runs(spark: SparkSession, tables_dir: str, gap_seconds: int = 30) -> DataFrame:
    """(source, started, ended, records, repeats, unusable, late) for each time a source was running."""
    rows = pay_rows(load_table(spark, tables_dir, "grades"), load_table(spark, tables_dir, "salaries"))
    source = F.when(F.col("side") == "grade", "grades").otherwise("salaries")
    return runs.source_runs(rows.withColumn("source", source), gap_seconds)


def watermark_delay_report(spark: SparkSession, tables_dir: str, delays: Sequence[int] = DELAYS) -> DataFrame:
    """(delay_seconds, late_grades, late_salaries, pairs, lost_pairs) of the 2 s window join's stream.

    A row late by some time without any delay is late under every delay up to that time, so one look
    at the late rows serves all delays. Pairs follow from counts per name and window.
    """
    grades, salaries = load_table(spark, tables_dir, "grades"), load_table(spark, tables_dir, "salaries")
    window = floor_time("ts", WINDOW_MS // 1000).alias("window")
    late = late_rows(grades, salaries, "grade_id", "salary_id", size_ms=WINDOW_MS, sides=("grade", "salary")).select(
        "side", "name", F.col("window_start").alias("window"),
        ((F.unix_micros("watermark") - F.unix_micros("window_start") - WINDOW_MS * 1000) / 1_000_000).alias("late_by"))
    rows = grades.select(F.lit("grade").alias("side"), "name", window).unionByName(
        salaries.select(F.lit("salary").alias("side"), "name", window)).withColumn("late_by", F.lit(None).cast("double"))

    def late_of(side: str, delay: int):
        return F.count_if((F.col("side") == side) & (F.col("late_by") >= delay))

    every = F.col("late_by").isNull()
    groups = rows.unionByName(late).groupBy("name", "window").agg(
        F.count_if(every & (F.col("side") == "grade")).alias("g"), F.count_if(every & (F.col("side") == "salary")).alias("s"),
        F.array(*[F.struct(F.lit(d).alias("delay_seconds"), late_of("grade", d).alias("g"), late_of("salary", d).alias("s"))
                  for d in delays]).alias("late"))
    named = F.col("name").isNotNull().cast("long")
    per_delay = groups.select((named * F.col("g") * F.col("s")).alias("pairs"), "g", "s", named.alias("named"), F.explode("late").alias("late"))
    kept = F.col("named") * (F.col("g") - F.col("late.g")) * (F.col("s") - F.col("late.s"))
    return per_delay.groupBy("late.delay_seconds").agg(
        F.sum("late.g").alias("late_grades"), F.sum("late.s").alias("late_salaries"), F.sum("pairs").alias("pairs"),
        F.sum(F.col("pairs") - kept).alias("lost_pairs"))


# Reference SQL (DuckDB).
PAY_BY_GRADE_SQL = """
WITH g AS (
  SELECT lower(trim(name)) AS name, grade, ts FROM (SELECT DISTINCT grade_id, name, grade, ts FROM grades)
  WHERE name IS NOT NULL AND grade BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY lower(trim(name)), ts ORDER BY grade_id DESC) = 1),
s AS (
  SELECT lower(trim(name)) AS name, salary, ts FROM (SELECT DISTINCT salary_id, name, salary, ts FROM salaries)
  WHERE name IS NOT NULL AND salary BETWEEN 1 AND 10000)
SELECT grade, count(DISTINCT s.name) AS people, count(*) AS salaries, avg(salary) AS avg_salary, median(salary) AS median_salary
FROM s ASOF LEFT JOIN g ON s.name = g.name AND s.ts >= g.ts GROUP BY grade"""

WATERMARK_DELAY_REPORT_SQL = f"""
WITH late AS (
  SELECT side, id, name, epoch_us(window_start) // 2000000 AS w,
         (epoch_us(watermark) - epoch_us(window_start) - 2000000) / 1000000 AS late_by
  FROM ({LATE_JOIN_ROWS_SQL})),
delays AS (SELECT unnest([0, 1, 5, 10, 30, 60, 120]) AS d),
ls AS (SELECT d, side, name, w, count(*) AS n FROM late JOIN delays ON late_by >= d GROUP BY ALL),
g AS (SELECT name, epoch_us(ts) // 2000000 AS w, count(*) AS n FROM grades GROUP BY ALL),
s AS (SELECT name, epoch_us(ts) // 2000000 AS w, count(*) AS n FROM salaries GROUP BY ALL),
p AS (
  SELECT delays.d, g.n * s.n AS pairs, (g.n - coalesce(lg.n, 0)) * (s.n - coalesce(lt.n, 0)) AS kept
  FROM delays CROSS JOIN g JOIN s ON g.name = s.name AND g.w = s.w
  LEFT JOIN ls lg ON lg.d = delays.d AND lg.side = 'grade' AND lg.name = g.name AND lg.w = g.w
  LEFT JOIN ls lt ON lt.d = delays.d AND lt.side = 'salary' AND lt.name = g.name AND lt.w = g.w)
SELECT CAST(delays.d AS INTEGER) AS delay_seconds,
       CAST((SELECT coalesce(sum(n), 0) FROM ls WHERE ls.d = delays.d AND side = 'grade') AS BIGINT) AS late_grades,
       CAST((SELECT coalesce(sum(n), 0) FROM ls WHERE ls.d = delays.d AND side = 'salary') AS BIGINT) AS late_salaries,
       CAST((SELECT coalesce(sum(pairs), 0) FROM p WHERE p.d = delays.d) AS BIGINT) AS pairs,
       CAST((SELECT coalesce(sum(pairs - kept), 0) FROM p WHERE p.d = delays.d) AS BIGINT) AS lost_pairs
FROM delays"""

PERSON_HISTORY_SQL = """
WITH r AS (
  SELECT lower(trim(name)) AS name, ts, grade, NULL AS salary FROM (SELECT DISTINCT grade_id, name, grade, ts FROM grades)
  WHERE name IS NOT NULL AND grade BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY lower(trim(name)), ts ORDER BY grade_id DESC) = 1
  UNION ALL
  SELECT lower(trim(name)), ts, NULL, salary FROM (SELECT DISTINCT salary_id, name, salary, ts FROM salaries)
  WHERE name IS NOT NULL AND salary BETWEEN 1 AND 10000
  QUALIFY row_number() OVER (PARTITION BY lower(trim(name)), ts ORDER BY salary_id DESC) = 1),
e AS (SELECT name, ts, max(grade) AS grade, max(salary) AS salary FROM r GROUP BY ALL),
h AS (SELECT name, ts, last_value(grade IGNORE NULLS) OVER w AS grade, last_value(salary IGNORE NULLS) OVER w AS salary
      FROM e WINDOW w AS (PARTITION BY name ORDER BY ts)),
p AS (SELECT * FROM h WINDOW w AS (PARTITION BY name ORDER BY ts)
      QUALIFY row_number() OVER w = 1 OR grade IS DISTINCT FROM lag(grade) OVER w OR salary IS DISTINCT FROM lag(salary) OVER w)
SELECT name, ts AS valid_from, lead(ts) OVER (PARTITION BY name ORDER BY ts) AS valid_to, grade, salary FROM p"""

SOURCE_RUNS_SQL = """
WITH r AS (
  SELECT 'grades' AS source, grade_id AS id, ts, arrived_at, coalesce(name IS NOT NULL AND grade BETWEEN 1 AND 5, false) AS usable FROM grades
  UNION ALL
  SELECT 'salaries', salary_id, ts, arrived_at, coalesce(name IS NOT NULL AND salary BETWEEN 1 AND 10000, false) FROM salaries),
g AS (SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY source ORDER BY arrived_at)) >= 30000000 AS begins FROM r),
n AS (SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY arrived_at) AS run FROM g)
SELECT source, min(arrived_at) AS started, max(arrived_at) AS ended, count(DISTINCT id) AS records, count(*) - count(DISTINCT id) AS repeats,
       count(DISTINCT id) FILTER (NOT usable) AS unusable,
       count(DISTINCT id) FILTER (epoch_us(arrived_at) - epoch_us(ts) > 2000000) AS late
FROM n GROUP BY source, run"""
