"""A keyed table kept up to date from a stream.

A streaming aggregation in update mode gives, per micro-batch, the new rows of the keys that changed.
They are added to the table under the batch's number, and readers take the newest row of each key. So a
batch costs as much as it changes. A batch repeated after a failure replaces what it wrote before.

A table belongs to one stream: a new checkpoint needs a new table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import is_committed


def upsert_batches(table: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function adding each batch of changed rows to the table."""
    def add(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")
    return add


def read_table(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key. Batches still being written are not seen."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    batches = [b.getPath().toString() for b in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    rows = spark.read.option("basePath", table).parquet(*[b for b in batches if is_committed(spark, b)])
    columns = [c for c in rows.columns if c != "batch"]
    newest = rows.groupBy(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)]).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("row.*")
