"""Jobs over the tables that write rolling text files, read back: functions of (spark, tables_dir).

Each run writes into a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.jobs import joins as join_jobs
from runnel.plans import joins as _joins
from runnel.plans import text as _text
from runnel.plans.text import text_lines
from runnel.sinks.text import read_text_output, write_rolling_text
from runnel.sources.tables import load_table, work_dir


def rolling_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): every line of the visible files, written to rolling part files and read back."""
    out = work_dir(spark, "rolling-text")
    write_rolling_text(text_lines(spark, tables_dir), out)
    return read_text_output(spark, out)


def grade_salary_join_job(spark: SparkSession, tables_dir: str, window_ms: int = 2000) -> DataFrame:
    """(line): '(name,grade,salary)' per pair of the 2 s window join, written and read back."""
    out = work_dir(spark, "grade-salary-join")
    join_jobs.grade_salary_join_job(load_table(spark, tables_dir, "grades"), load_table(spark, tables_dir, "salaries"),
                                    out, window_ms)
    return read_text_output(spark, out)


def generated_grade_salary_join_job(spark: SparkSession, tables_dir: str, rate: int = 3) -> DataFrame:
    """(line): triples of generated grade and salary pairs joined in 2 s windows.

    The bounded run of the generated join: as many pairs per side as the grades table has rows,
    stamped as taken in at `rate` rows per second.
    """
    out = work_dir(spark, "generated-join")
    join_jobs.generated_join_bounded(spark, load_table(spark, tables_dir, "grades").count(), out, rate=rate)
    return read_text_output(spark, out)


# Reference SQL (DuckDB).
ROLLING_TEXT_SINK_SQL = f"SELECT line FROM ({_text.TEXT_LINES_SQL})"

GRADE_SALARY_JOIN_JOB_SQL = _joins.RENDER_JOIN_TRIPLES_SQL

GENERATED_GRADE_SALARY_JOIN_JOB_SQL = """
WITH n AS (SELECT count(*) AS n FROM grades),
ids AS (SELECT range AS id FROM n, range(n.n)),
pairs AS (
  SELECT kind, id,
         ['tom', 'jerry', 'alice', 'bob', 'john', 'grace'][
           CAST(('0x' || substr(md5('42:' || kind || ':k:' || id), 1, 8))::BIGINT % 6 + 1 AS INTEGER)] AS name,
         CAST(('0x' || substr(md5('42:' || kind || ':v:' || id), 1, 8))::BIGINT % hi + 1 AS INTEGER) AS value,
         (epoch_us(TIMESTAMP '2024-03-01 00:00:00') + (id * 1000000) // 3) // 2000000 AS w
  FROM ids, (VALUES ('grade', 5), ('salary', 10000)) k(kind, hi))
SELECT '(' || g.name || ',' || g.value || ',' || s.value || ')' AS line
FROM pairs g JOIN pairs s ON g.name = s.name AND g.w = s.w
WHERE g.kind = 'grade' AND s.kind = 'salary'"""
