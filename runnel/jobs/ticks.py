"""Tick ingest: read tick files from a folder, set malformed lines aside, write rendered records.

Files are parsed with the declared five-column text schema (no header, quoting off). One pass writes
records and malformed lines to one Parquet table, parted by `outcome`; the records are then written as
'StockPrice(…)' lines to rolling text files. The watched form reads each new file once as it appears and
keeps its table exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.operators import ticks as ops
from runnel.sinks.text import write_rolling_text
from runnel.sources.files import read_numbered_lines, watch_text_files
from runnel.sources.tables import stream_id
from runnel.streaming.upsert import upsert_batches


def tick_files(files: DataFrame) -> DataFrame:
    """(file_name, content) of files read from a tick folder; the name is the path below it."""
    return files.select(F.col("rel_path").alias("file_name"), "content")


def tick_ingest_job(spark: SparkSession, folder: str, output: str, table: str, columns: Sequence[str] = ops.TICK_FIELDS) -> None:
    """Parse every tick file under `folder` into `table` and write its records as lines to `output`.

    `columns` names the five fields in the order in which the files hold them. The table must be new, so
    running the job again can't add copies.
    """
    lines = read_numbered_lines(spark, [folder], "\n").select(F.col("rel_path").alias("file_name"), "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    ops.sorted_out(ops.filled_lines(lines), columns).write.partitionBy("outcome").parquet(table)
    write_rolling_text(ops.render_ticks(outcome(spark, table, "record")), output)


def outcome(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The lines of a parsed table that are a "record" or "malformed", with the columns that say something of them."""
    rows = spark.read.parquet(table).where(F.col("outcome") == kind)
    return rows.select("file_name", "line_no", *(ops.TICK_FIELDS if kind == "record" else ["line", "fields"]))


def write_tick_batch(table: str, columns: Sequence[str] = ops.TICK_FIELDS):
    """A `foreachBatch` function adding one batch's records and malformed lines to the table.

    Each batch has a folder `batch=<stream>-N`, replaced whole, so a replayed batch rewrites the same
    files and nothing is duplicated.
    """
    def write(files: DataFrame, batch_id: int) -> None:
        (ops.sorted_out(ops.tick_lines(files), columns).write.mode("overwrite").partitionBy("outcome")
         .parquet(f"{table.rstrip('/')}/batch={stream_id(files.sparkSession)}-{batch_id}"))

    return write


def watch_tick_folder(spark: SparkSession, folder: str, table: str, checkpoint: str,
                      interval: str = "10 seconds", available_now: bool = False,
                      max_files_per_trigger: int | None = None,
                      columns: Sequence[str] = ops.TICK_FIELDS) -> StreamingQuery:
    """Parse tick files as they appear under `folder` into a table that `outcome` reads."""
    files = tick_files(watch_text_files(spark, [folder], max_files_per_trigger=max_files_per_trigger))
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_tick_batch(table, columns))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def tick_table_job(files: DataFrame, output: str, rejected: str, columns: Sequence[str] = ops.TICK_FIELDS) -> None:
    """Writes tick files (file_name, content) as one typed table without repeated ticks.

    Unusable lines go to `rejected` with file name, line number, text and reason. `columns` is the
    field order of files that don't name their own.
    """
    typed = ops.typed_lines(files, columns)
    ops.distinct_ticks(typed).write.parquet(output)
    typed.where("reason is not null").select("file_name", "line_no", "line", "reason").write.parquet(rejected)


def watch_most_traded(spark: SparkSession, folder: str, table: str, checkpoint: str, interval: str = "10 seconds",
                      available_now: bool = False, columns: Sequence[str] = ops.TICK_FIELDS) -> StreamingQuery:
    """Keeps a table of turnover per hour and symbol as tick files appear; `most_traded` ranks it."""
    turnover = ops.hourly_turnover(ops.typed_lines(tick_files(watch_text_files(spark, [folder])), columns))
    writer = (turnover.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batches(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
