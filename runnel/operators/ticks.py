"""Parsing comma-separated stock tick files into five-field text records.

The declared schema is `TICK_SCHEMA`: symbol, ts, volume, price, mediaStatus, all text. Files have
no header and no quoting: a line is cut at every comma, quotes are data and nothing is trimmed.
Lines end at "\\n" or "\\r\\n" (a final ending adds no line) and `line_no` counts every line from 1.
Blank lines (empty, or spaces and tabs only) are skipped. A line with five fields is a record, a
header-like line included; a line with any other field count is malformed and goes to quarantine.

Parsing runs on built-in string functions, one pass per file, so it stays inside whole-stage
codegen and keeps line numbers, which a CSV reader does not report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from runnel.functions.numbers import decimal_or_null, long_or_null
from runnel.functions.render import record_line
from runnel.functions.text import NEWLINE_BREAK, is_blank
from runnel.functions.times import floor_time
from runnel.operators.text import split_lines

TICK_SCHEMA = StructType([StructField(name, StringType(), False)
                          for name in ("symbol", "ts", "volume", "price", "mediaStatus")])
TICK_FIELDS = [f.name for f in TICK_SCHEMA.fields]
TICK_VALUES = ["symbol", "ts", "volume", "price", "media_status"]
# The blank lines a file begins with, then its first other line.
_BLANK_LINES = r"\A((?:[ \t]*+\r?+\n)*+)"
_FIRST_LINE = _BLANK_LINES + r"([^\n]*?)(?:\r?\n|\z)"
# Epoch milliseconds of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62135596800000, 253402300799999


def tick_lines(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """(file_name, line_no, line, fields) for every non-blank line; fields = commas + 1."""
    return filled_lines(split_lines(files.withColumnRenamed(name, "file_name"), content, keep=("file_name",), breaks=NEWLINE_BREAK))


def filled_lines(lines: DataFrame) -> DataFrame:
    """The lines (file_name, line_no, line) that aren't blank, with their number of `fields`."""
    return lines.where(~is_blank("line")).withColumn("fields", F.size(F.split("line", ",", -1)).cast("int"))


def tick_records(lines: DataFrame, columns: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """(file_name, line_no, symbol, ts, volume, price, mediaStatus) for lines with five fields.

    `columns` names the fields in the order they appear in the files, for feeds that declare
    another order; the output keeps that order.
    """
    parts = F.split("line", ",", -1)
    return lines.where(F.col("fields") == len(columns)).select(
        "file_name", "line_no", *[parts[i].alias(f) for i, f in enumerate(columns)])


def tick_quarantine(lines: DataFrame, columns: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """(file_name, line_no, line, fields) for every malformed line."""
    return lines.where(F.col("fields") != len(columns)).select("file_name", "line_no", "line", "fields")


def sorted_out(lines: DataFrame, columns: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """Every line once: its five fields if it is a record, else its text, and `outcome`, "record" or "malformed"."""
    parts, whole = F.split("line", ",", -1), F.col("fields") == len(columns)
    return lines.select("file_name", "line_no", *[F.when(whole, parts[i]).alias(f) for i, f in enumerate(columns)],
                        F.when(~whole, F.col("line")).alias("line"), "fields", F.when(whole, "record").otherwise("malformed").alias("outcome"))


def strict_tick_records(lines: DataFrame, columns: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """The records, or a failed job naming a malformed line if there is one.

    The check is a filter, which the optimizer keeps however few columns are selected afterwards.
    """
    bad = F.col("fields") != len(columns)
    message = F.format_string("malformed tick line %s:%d (%d fields): %s",
                              "file_name", "line_no", "fields", "line")
    checked = lines.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return tick_records(checked, columns)


def render_ticks(records: DataFrame) -> DataFrame:
    """(file_name, line_no, line) with line 'StockPrice(symbol=…, ts=…, …)'."""
    return records.select("file_name", "line_no", record_line("StockPrice", TICK_FIELDS).alias("line"))


def instant_or_null(text: Column) -> Column:
    """The time in `text`, epoch milliseconds or 'YYYY-MM-DD hh:mm:ss.fff' in UTC, or null."""
    ms = long_or_null(text)
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z")
    return (F.when(ms.between(_FIRST_MS, _LAST_MS), F.timestamp_millis(ms))
            .when(written, F.concat(text, F.lit("Z")).try_cast("timestamp")))


def typed_lines(files: DataFrame, columns: Sequence[str] = TICK_FIELDS) -> DataFrame:
    """(file_name, line_no, line, symbol, ts, volume, price, media_status, reason) per line of ticks.

    A first non-blank line of exactly the five field names, in any order, gives its file's column
    order and is no tick; other files have the order `columns`. Fields lose double quotes, then outer
    spaces; symbol and status are upper-cased. `reason` says why a line is no tick, else it is null.
    """
    head = F.regexp_extract("content", _FIRST_LINE, 2)
    names = F.array(*[F.lit(f) for f in TICK_FIELDS])
    files = files.select("file_name", "content", F.split(head, ",", -1).alias("_head"),
                         F.regexp_count(F.regexp_extract("content", _BLANK_LINES, 1), F.lit("\n")).alias("_blank"))
    has_head = F.sort_array("_head") == F.sort_array(names)
    order = F.when(has_head, F.col("_head")).otherwise(F.array(*[F.lit(c) for c in columns]))
    files = files.select("file_name", "content", F.when(has_head, F.col("_blank") + 1).otherwise(0).alias("_head_no"),
                         F.transform(names, lambda f: F.array_position(order, f).cast("int") - 1).alias("_at"))
    lines = split_lines(files, keep=("file_name", "_head_no", "_at"), breaks=NEWLINE_BREAK)
    cells = (lines.where(~is_blank("line") & (F.col("line_no") != F.col("_head_no")))
             .withColumn("_cells", F.split(F.replace("line", F.lit('"'), F.lit("")), ",", -1)))
    symbol, ts, volume, price, status = [F.trim(F.get("_cells", F.col("_at")[i])) for i in range(len(TICK_FIELDS))]
    typed = cells.select("file_name", "line_no", "line", F.size("_cells").alias("_n"), F.upper(symbol).alias("symbol"),
                         instant_or_null(ts).alias("ts"), long_or_null(volume).alias("volume"),
                         decimal_or_null(price).alias("price"), F.nullif(F.upper(status), F.lit("")).alias("media_status"))
    reason = (F.when(F.col("_n") != len(TICK_FIELDS), "not five fields").when(F.col("symbol") == "", "no symbol")
              .when(F.col("ts").isNull(), "unreadable time"))
    return typed.withColumn("reason", reason).drop("_n")


def distinct_ticks(typed: DataFrame) -> DataFrame:
    """(file_name, line_no, symbol, ts, volume, price, media_status): each tick once, at its first place.

    Ticks equal in all five values, nulls included, are one tick, also across files.
    """
    first = typed.where("reason is null").groupBy(*TICK_VALUES).agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return first.select("_first.*", *TICK_VALUES)


def price_bars(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Open, high, low, close and volume per symbol and epoch-aligned bar that has a priced tick."""
    place = F.struct("ts", "file_name", "line_no")
    return (ticks.where("price is not null").groupBy("symbol", floor_time("ts", minutes * 60).alias("bar_start"))
            .agg(F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", place).alias("close"), F.sum(F.coalesce("volume", F.lit(0))).alias("volume"),
                 F.count("*").alias("ticks")))


def price_moves(ticks: DataFrame, block_seconds: int = 60) -> DataFrame:
    """(media_status, price, next_price) for each priced tick followed by another of its symbol and UTC day.

    Successors are found inside blocks of `block_seconds`; a block's last tick is followed by the
    first one of the symbol's next block, so a symbol that holds most ticks is spread over its blocks.
    """
    order = ["ts", "file_name", "line_no"]
    priced = ticks.where("price > 0").select(
        "symbol", floor_time("ts", 86400).alias("day"), floor_time("ts", block_seconds).alias("block"), *order, "price", "media_status")
    inside = priced.withColumn("next_price", F.lead("price").over(Window.partitionBy("symbol", "day", "block").orderBy(*order)))
    place = F.struct(*order)
    blocks = priced.groupBy("symbol", "day", "block").agg(
        F.min_by("price", place).alias("first"), F.max_by(F.struct("media_status", "price"), place).alias("last"))
    between = blocks.select("last.*", F.lead("first").over(Window.partitionBy("symbol", "day").orderBy("block")).alias("next_price"))
    return inside.select(*between.columns).unionByName(between).where("next_price is not null")


def hourly_turnover(ticks: DataFrame) -> DataFrame:
    """(hour_start, symbol, turnover, ticks): price times volume, summed over distinct traded ticks.

    On a stream the distinct ticks are kept as state for good, since a file may come however late.
    """
    traded = ticks.where("reason is null and price > 0 and volume > 0").select(*TICK_VALUES).dropDuplicates(TICK_VALUES)
    turnover = F.sum(F.col("price") * F.col("volume").cast("decimal(19,0)")).cast("decimal(38,4)")
    return traded.groupBy(floor_time("ts", 3600).alias("hour_start"), "symbol").agg(
        turnover.alias("turnover"), F.count("*").alias("ticks"))


def most_traded(turnover: DataFrame, places: int = 10) -> DataFrame:
    """(hour_start, rank, symbol, turnover, ticks): the most traded symbols of each hour."""
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("turnover"), "symbol"))
    return (turnover.withColumn("rank", rank).where(F.col("rank") <= places)
            .select("hour_start", "rank", "symbol", "turnover", "ticks"))
