"""Per-name salary sums over the `salaries` table, each a function of (spark, tables_dir).

Names are compared as stored (case and spaces count) and null names form one group. Rows of a name
are ordered by arrival: `arrived_at`, then `salary_id`; delivered copies are rows of their own.
Running sums and count windows are computed in blocks of one arrival minute, totalled per day, so a
name holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.operators import keyed
from runnel.sources.tables import load_table

ARRIVAL_ORDER = ["arrived_at", "salary_id"]
ARRIVAL_LEVELS = keyed.time_levels("minute", "day")


def salary_total_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, total): sum of salary per name."""
    return keyed.keyed_sum(load_table(spark, tables_dir, "salaries"), ["name"], "salary")


def running_salary_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, salary_id, arrived_at, total): running salary per name, one row per input row."""
    salaries = load_table(spark, tables_dir, "salaries").select("name", "salary_id", "arrived_at", "salary")
    out = keyed.running_sum(salaries, ["name"], ARRIVAL_ORDER, "salary", levels=ARRIVAL_LEVELS)
    return out.select("name", "salary_id", "arrived_at", "total")


def salary_count_window(spark: SparkSession, tables_dir: str, size: int = 250, slide: int = 150) -> DataFrame:
    """(name, firing, total): at every `slide`-th row of a name, the sum of its last `size` salaries."""
    salaries = load_table(spark, tables_dir, "salaries")
    return keyed.count_window_sum(salaries, ["name"], ARRIVAL_ORDER, "salary", size=size, slide=slide,
                                  levels=ARRIVAL_LEVELS)


# Reference SQL (DuckDB).
SALARY_TOTAL_PER_NAME_SQL = """
SELECT name, CAST(coalesce(sum(salary), 0) AS BIGINT) AS total FROM salaries GROUP BY name"""

RUNNING_SALARY_PER_NAME_SQL = """
SELECT name, salary_id, arrived_at,
       CAST(sum(coalesce(salary, 0)) OVER (PARTITION BY name ORDER BY arrived_at, salary_id
            ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM salaries"""

SALARY_COUNT_WINDOW_SQL = """
SELECT name, n // 150 AS firing, total FROM (
  SELECT name, row_number() OVER w AS n,
         CAST(sum(coalesce(salary, 0)) OVER (w ROWS 249 PRECEDING) AS BIGINT) AS total
  FROM salaries WINDOW w AS (PARTITION BY name ORDER BY arrived_at, salary_id))
WHERE n % 150 = 0"""
