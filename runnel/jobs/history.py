"""Each person's pay history: which grade and salary held from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.times import floor_time
from runnel.jobs.pay import pay_records, pay_rows

KINDS = ("grade", "salary")


def pay_periods(records: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """(name, valid_from, valid_to, grade, salary) for each period in which neither value changes.

    Of records of one kind, name and time the largest id counts; copies change nothing. Each name's records are
    cut into blocks of time, so a very frequent name is spread over its blocks. One row per block says what its
    first and last values are, from which follow what holds at its start and when the next period after it begins.
    """
    dealt = records.select("name", "ts", "side", "id", "value", floor_time("ts", block_seconds).alias("block"))
    # The join below needs both keys. Asked for here, both its sides read the same records from one shuffle.
    dealt = dealt.where("name is not null and block is not null").repartition("name", "block")
    events = dealt.groupBy("name", "block", "ts").agg(*[F.max_by("value", F.when(F.col("side") == k, F.col("id"))).alias(k) for k in KINDS])
    of_name, inside = Window.partitionBy("name").orderBy("block"), Window.partitionBy("name", "block").orderBy("ts")

    firsts = events.select("*", *[F.first(k, ignorenulls=True).over(inside).alias(f"first_{k}") for k in KINDS])
    blocks = firsts.groupBy("name", "block").agg(*[c for k in KINDS for c in (
        F.max(f"first_{k}").alias(f"first_{k}"),
        F.min(F.when(F.col(k).isNotNull(), F.col("ts"))).alias(f"{k}_from"),
        F.min(F.when(F.col(k) != F.col(f"first_{k}"), F.col("ts"))).alias(f"{k}_changes"),
        F.max_by(k, F.when(F.col(k).isNotNull(), F.col("ts"))).alias(f"last_{k}"))])
    earlier = of_name.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("carried", F.struct(*[F.last(f"last_{k}", ignorenulls=True).over(earlier).alias(k) for k in KINDS]))
    begins = F.least(*[F.when(F.col(f"first_{k}").eqNullSafe(F.col("carried")[k]), F.col(f"{k}_changes")).otherwise(F.col(f"{k}_from")) for k in KINDS])
    changing = carried.select("name", "block", "carried", begins.alias("begins")).where("begins is not null")
    around = changing.select("name", "block", "carried", F.lead("begins").over(of_name).alias("later"))

    now = F.struct(*[F.coalesce(F.last(k, ignorenulls=True).over(inside), F.col("carried")[k]).alias(k) for k in KINDS])
    states = events.join(around, ["name", "block"]).select("name", "block", "ts", "carried", "later", now.alias("now"))
    starts = states.withColumn("before", F.coalesce(F.lag("now").over(inside), "carried")).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("name", F.col("ts").alias("valid_from"), F.coalesce(F.lead("ts").over(inside), "later").alias("valid_to"), "now.*")


def person_history_job(grades: DataFrame, salaries: DataFrame, history: str, rejected: str) -> None:
    """Writes the history table, and the records that have no name or no value within its range to `rejected`."""
    pay_records(grades, salaries).where("not usable").drop("usable").write.parquet(rejected)
    pay_periods(pay_rows(grades, salaries).where("usable")).write.parquet(history)
