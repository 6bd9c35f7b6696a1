"""Column expressions for times, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def floor_time(ts: Column | str, seconds: int) -> Column:
    """The start of the epoch-aligned interval of `seconds` that holds the time."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of the time."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def with_ingestion_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Stamps each row with the time it entered the job, as its event time.

    Spark takes one clock reading per micro-batch, so rows of one batch share a stamp; a source's
    own intake time (the rate source's `timestamp`) is finer where there is one.
    """
    return df.withColumn(column, F.current_timestamp())

