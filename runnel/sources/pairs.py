"""Keyed (name, value) pair sources for the grade and salary inputs of the window join.

Each pair is a pure function of (seed, kind, index): the name is one of `names` and the value is
uniform in 1..max_value, both taken from an MD5 hash of the index. The same index therefore gives
the same pair on any partitioning, retry or executor, and in DuckDB.

`generate_pairs` is the bounded form: one pair per row of an index column. `rate_pairs` is the
endless form, a stream of `rows_per_second` pairs per second from Spark's rate source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six person names and value ranges of the sample grade and salary sources.
DEFAULT_NAMES = ("tom", "jerry", "alice", "bob", "john", "grace")
GRADE_MAX = 5
SALARY_MAX = 10000


def _draw(seed: int, kind: str, part: str, index: Column) -> Column:
    """A number in 0..2^32-1 from the first 8 hex digits of md5('seed:kind:part:index')."""
    text = F.concat(F.lit(f"{seed}:{kind}:{part}:"), index.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def pair_columns(index: Column, kind: str, max_value: int, names: Sequence[str] = DEFAULT_NAMES,
                 seed: int = 42) -> list[Column]:
    """[name, value] for the pair at `index`."""
    name = F.element_at(F.array(*[F.lit(n) for n in names]),
                        (_draw(seed, kind, "k", index) % len(names) + 1).cast("int"))
    value = (_draw(seed, kind, "v", index) % max_value + 1).cast("int")
    return [name.alias("name"), value.alias(kind)]


def generate_pairs(ids: DataFrame, id_col: str, kind: str, max_value: int,
                   names: Sequence[str] = DEFAULT_NAMES, seed: int = 42, rows_per_second: int = 3,
                   start: str = "2024-03-01 00:00:00") -> DataFrame:
    """(id, name, <kind>, ts): one pair per row of `ids`, stamped as a source of the given rate.

    Row i gets ts = start + i / rows_per_second seconds, as if the pairs had been taken in at a
    steady rate, which makes windows of the bounded form look like those of the endless source.
    `start` is a UTC time, whatever the session's time zone.
    """
    if rows_per_second < 1:
        raise ValueError("rows_per_second must be a positive integer")
    start_us = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
    idx = F.col(id_col).cast("long")
    offset_us = F.floor(idx * F.lit(1_000_000) / F.lit(rows_per_second))
    ts = F.timestamp_micros(F.lit(start_us) + offset_us)
    return ids.select(idx.alias("id"), *pair_columns(idx, kind, max_value, names, seed), ts.alias("ts"))


def rate_pairs(spark: SparkSession, kind: str, max_value: int, rows_per_second: int = 3,
               names: Sequence[str] = DEFAULT_NAMES, seed: int = 42) -> DataFrame:
    """Endless stream of (id, name, <kind>, ts) at `rows_per_second` (an integer), ts the intake time."""
    if int(rows_per_second) != rows_per_second or rows_per_second < 1:
        raise ValueError("rows_per_second must be a positive integer")
    rate = spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()
    idx = F.col("value")
    return rate.select(idx.alias("id"), *pair_columns(idx, kind, max_value, names, seed),
                       F.col("timestamp").alias("ts"))
