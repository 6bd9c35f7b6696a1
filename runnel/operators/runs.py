"""When sources were running, seen from the times their rows arrived at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.times import floor_time


def source_runs(rows: DataFrame, gap_seconds: int = 30, late_seconds: int = 2) -> DataFrame:
    """(source, started, ended, records, repeats, unusable, late) for each run of a source.

    `rows` has (source, id, ts, arrived_at, usable). A run ends when nothing arrives for `gap_seconds`. Rows
    are first cut into spans of that length: no run ends inside one, so only the spans' first and last
    arrivals are put in order, not the rows. Rows of a run with one id are one record, late if its `ts` lies
    more than `late_seconds` before its first arrival.
    """
    gap = gap_seconds * 1_000_000
    rows = rows.withColumn("span", floor_time("arrived_at", gap_seconds))
    spans = rows.groupBy("source", "span").agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    order = Window.partitionBy("source").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    runs = spans.withColumn("begins", (pause >= gap).cast("long")).select(
        "source", "span", F.sum(F.coalesce("begins", F.lit(0))).over(order).alias("run"))
    records = rows.join(runs, ["source", "span"]).groupBy("source", "run", "id").agg(
        F.count("*").alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"),
        F.min("ts").alias("ts"), F.bool_and("usable").alias("usable"))
    late = F.unix_micros("first") - F.unix_micros("ts") > late_seconds * 1_000_000
    return records.groupBy("source", "run").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.count("*").alias("records"),
        (F.sum("n") - F.count("*")).alias("repeats"), F.count_if(~F.col("usable")).alias("unusable"),
        F.count_if(late).alias("late")).drop("run")
