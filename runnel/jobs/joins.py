"""Grade and salary join jobs writing '(name,grade,salary)' lines to rolling text files.

* `grade_salary_join_job`: bounded grade and salary tables, joined in tumbling windows of `ts`.
* `grade_salary_join_stream_job`: two streams joined with zero-delay watermarks; rows whose window
  has closed are dropped as late.
* `generated_join_job`: endless generated grade and salary streams at `rate` rows per second each,
  stamped with their intake time, joined and written continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.render import tuple_line
from runnel.operators.window_join import fixed_hot_keys, window_join, window_join_stream
from runnel.sinks.text import DEFAULT_ROLL_INTERVAL, start_rolling_text, write_rolling_text
from runnel.sources import pairs

WINDOW_MS = 2000


def _triples(joined: DataFrame) -> DataFrame:
    return joined.select(tuple_line("name", "grade", "salary").alias("line"))


def grade_salary_join_job(grades: DataFrame, salaries: DataFrame, output: str, window_ms: int = WINDOW_MS) -> None:
    """Join bounded (name, grade, ts) and (name, salary, ts) inputs and write the triples."""
    joined = window_join(grades.select("name", "grade", "ts"), salaries.select("name", "salary", "ts"),
                         ["name"], "ts", "ts", size_ms=window_ms)
    write_rolling_text(_triples(joined), output)


def grade_salary_join_stream_job(grades: DataFrame, salaries: DataFrame, output: str, checkpoint: str,
                                 window_ms: int = WINDOW_MS, delay: str = "0 seconds",
                                 interval: str = DEFAULT_ROLL_INTERVAL, available_now: bool = False,
                                 hot_names: DataFrame | None = None) -> StreamingQuery:
    """Join two streams of (name, grade, ts) and (name, salary, ts) and write triples as they come.

    `hot_names` (name, salts) spreads the pairs and state of dense names over several tasks; those
    given at the first start hold as long as the checkpoint.
    """
    if hot_names is not None:
        hot_names = fixed_hot_keys(hot_names, checkpoint)
    joined = window_join_stream(grades.select("name", "grade", "ts"), salaries.select("name", "salary", "ts"),
                                ["name"], "ts", "ts", size_ms=window_ms, delay=delay, hot_keys=hot_names)
    return start_rolling_text(_triples(joined), output, checkpoint, interval=interval, available_now=available_now)


def late_row_counts(query: StreamingQuery) -> list[tuple[int, str | None, int, int]]:
    """Per micro-batch with rows: its number, the watermark it ran with, its rows, and how many were dropped as late.

    Spark keeps the progress of the last `spark.sql.streaming.numRecentProgressUpdates` batches of a run.
    """
    return [(p.batchId, p.eventTime.get("watermark"), p.numInputRows, sum(o.numRowsDroppedByWatermark for o in p.stateOperators))
            for p in query.recentProgress if p.numInputRows]


def generated_join_job(spark: SparkSession, output: str, checkpoint: str, window_ms: int = WINDOW_MS,
                       rate: int = 3, interval: str = DEFAULT_ROLL_INTERVAL) -> StreamingQuery:
    """Generate grades (1..5) and salaries (1..10000) at `rate` rows/s each, join and write triples.

    The rate source stamps each row with its intake time, which serves as event time.
    """
    grades = pairs.rate_pairs(spark, "grade", pairs.GRADE_MAX, rate)
    salaries = pairs.rate_pairs(spark, "salary", pairs.SALARY_MAX, rate)
    return grade_salary_join_stream_job(grades, salaries, output, checkpoint, window_ms, interval=interval)


def generated_join_bounded(spark: SparkSession, rows: int, output: str, window_ms: int = WINDOW_MS,
                           rate: int = 3, seed: int = 42) -> None:
    """The generated join over the first `rows` pairs of each side, stamped as taken in at `rate`/s."""
    ids = spark.range(rows)
    grades = pairs.generate_pairs(ids, "id", "grade", pairs.GRADE_MAX, seed=seed, rows_per_second=rate)
    salaries = pairs.generate_pairs(ids, "id", "salary", pairs.SALARY_MAX, seed=seed, rows_per_second=rate)
    grade_salary_join_job(grades, salaries, output, window_ms)
