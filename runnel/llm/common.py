"""Helpers shared by the corpus operators: intermediate tables and text columns."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.sources.tables import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole_text(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def located(df: DataFrame, text: str, keep: list[str], by: list[str]) -> DataFrame:
    """One row per match of `pattern` in the text column, with where it stands in characters.

    `df` has a column `pattern`; `by` names the columns that tell its rows apart. Returns the
    columns `keep`, `hit`, `gap` (the text between this match and the one before), `start` and
    `end` (exclusive).
    """
    # Matches and the gaps between them come from the same scan order, so they alternate.
    found = F.expr(f"arrays_zip(slice(split({text}, pattern, -1), 1, size(regexp_extract_all({text}, pattern, 0))),"
                   f" regexp_extract_all({text}, pattern, 0))")
    hits = df.select(*keep, F.posexplode(found).alias("i", "m")).select(
        *keep, "i", F.col("m")["0"].alias("gap"), F.col("m")["1"].alias("hit"))
    end = F.sum(F.length("gap") + F.length("hit")).over(Window.partitionBy(*by).orderBy("i"))
    return hits.withColumn("end", end).withColumn("start", F.col("end") - F.length("hit")).drop("i")


def look_up(rows: DataFrame, table: DataFrame, key: list[str], size: str) -> DataFrame:
    """Inner join of `rows` with `table` on `key`, even when one key holds a large share of the rows.

    `table` has each key once, with the number of its rows in the column `size`. Keys with over a
    thousandth of all rows, of which there are under a thousand, are broadcast, so their rows stay
    where they are; only the others are shuffled. Both inputs are read twice, so they should be stored.
    """
    many = (table.agg(F.sum(size)).first()[0] or 0) / 1000
    hot = F.broadcast(table.where(F.col(size) > many))
    others = rows.join(hot.select(*key), key, "left_anti").join(table.where(F.col(size) <= many), key)
    return rows.join(hot, key).unionByName(others)


def likely(rows: DataFrame, place: list[Column], wanted: DataFrame, wanted_place: list[Column]) -> DataFrame:
    """The `rows` whose place is among the `wanted` ones, and a few others, without moving any row.

    The wanted places are marked in at most 16 MB of bits, which every task gets. So a join that looks for
    few of many long rows needs to shuffle little more than those few.
    """
    def slot(place: list[Column]) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(*place), F.lit(1 << 27))
        return F.floor(at / (1 << 15)), at % (1 << 15)

    part, bit = slot(wanted_place)
    marks = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    part, bit = slot(place)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)).select(*rows.columns)


@contextmanager
def _shuffle_files_end_with_the_query(spark: SparkSession):
    """Inside, a query's shuffle files go when it ends, since its result is read from the table."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Stages:
    """Intermediate tables of one run, written as Parquet to shared storage and read back.

    A written table cuts the lineage: what follows survives lost executors without computing the
    table again. `drop` removes tables this object wrote once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = work_dir(spark, purpose)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """`df`, written once under `name` and read back."""
        with _shuffle_files_end_with_the_query(self.spark):
            df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Removes tables that `keep` wrote under these names."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
