"""Reports over typed ticks: the tick table, price bars, moves after media ratings, alerts, stocks alike.

Each query is a function of (spark, tables_dir). Unlike the queries of `runnel.plans.ticks`, which
take fields as read, these merge a symbol's spellings and count a tick sent twice once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.jobs import ticks as jobs
from runnel.operators import price_moves
from runnel.operators import ticks as ops
from runnel.plans.ticks import TICK_LINES_SQL
from runnel.sources.tables import load_table, work_dir


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_ticks(ops.typed_lines(load_table(spark, tables_dir, "tick_files")))


def tick_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table of distinct ticks, written and read back; unusable lines are set aside."""
    out = work_dir(spark, "tick-table")
    jobs.tick_table_job(load_table(spark, tables_dir, "tick_files"), f"{out}/ticks", f"{out}/rejected")
    return spark.read.parquet(f"{out}/ticks")


def tick_bars(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """(symbol, bar_start, open, high, low, close, volume, ticks) for every bar with a priced tick."""
    return ops.price_bars(_ticks(spark, tables_dir), minutes)


def media_status_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(media_status, moves, ups, downs, avg_change): how prices move after each media rating."""
    price, then = F.col("price").cast("double"), F.col("next_price").cast("double")
    return ops.price_moves(_ticks(spark, tables_dir)).groupBy("media_status").agg(
        F.count("*").alias("moves"), F.count_if(F.col("next_price") > F.col("price")).alias("ups"),
        F.count_if(F.col("next_price") < F.col("price")).alias("downs"), F.avg(then / price - 1).alias("avg_change"))


def price_alerts(spark: SparkSession, tables_dir: str, move: str = "0.05") -> DataFrame:
    """(file_name, line_no, symbol, ts, base_price, price) each time a price moved by the share `move` within a day."""
    return price_moves.price_alerts(_ticks(spark, tables_dir), move)


def stocks_moving_together(spark: SparkSession, tables_dir: str, places: int = 10, min_hours: int = 10) -> DataFrame:
    """(symbol, rank, other, hours, correlation): the stocks whose hourly price moves are most alike."""
    return price_moves.moving_together(_ticks(spark, tables_dir), places, min_hours)


# Reference SQL (DuckDB).
TICK_TABLE_SQL = f"""
WITH lines AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k FROM ({TICK_LINES_SQL})),
heads AS (
  SELECT file_name, string_split(line, ',') AS o FROM lines
  WHERE k = 1 AND list_sort(string_split(line, ',')) = ['mediaStatus', 'price', 'symbol', 'ts', 'volume']),
cells AS (
  SELECT l.file_name, line_no, string_split(replace(line, '"', ''), ',') AS f,
         coalesce(o, ['symbol', 'ts', 'volume', 'price', 'mediaStatus']) AS o
  FROM lines l LEFT JOIN heads h ON l.file_name = h.file_name
  WHERE fields = 5 AND NOT (k = 1 AND o IS NOT NULL)),
texts AS (
  SELECT file_name, line_no, upper(trim(f[list_position(o, 'symbol')])) AS symbol, trim(f[list_position(o, 'ts')]) AS t,
         trim(f[list_position(o, 'volume')]) AS v, trim(f[list_position(o, 'price')]) AS p,
         nullif(upper(trim(f[list_position(o, 'mediaStatus')])), '') AS media_status
  FROM cells),
typed AS (
  SELECT file_name, line_no, symbol,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN make_timestamp(CAST(t AS BIGINT) * 1000)
              WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}')
              THEN TRY_CAST(t AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS volume,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p AS DECIMAL(18,4)) END AS price,
         media_status
  FROM texts)
SELECT * FROM typed WHERE symbol <> '' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts, volume, price, media_status ORDER BY file_name, line_no) = 1"""

TICK_BARS_SQL = f"""
SELECT symbol, make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS bar_start,
       first(price ORDER BY ts, file_name, line_no) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, file_name, line_no) AS close,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume, count(*) AS ticks
FROM ({TICK_TABLE_SQL}) WHERE price IS NOT NULL GROUP BY ALL"""

MEDIA_STATUS_PRICE_MOVES_SQL = f"""
SELECT media_status, count(*) AS moves, count(*) FILTER (n > price) AS ups, count(*) FILTER (n < price) AS downs,
       avg(CAST(n AS DOUBLE) / CAST(price AS DOUBLE) - 1) AS avg_change
FROM (SELECT *, lead(price) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, file_name, line_no) AS n
      FROM ({TICK_TABLE_SQL}) WHERE price > 0)
WHERE n IS NOT NULL GROUP BY media_status"""

MOST_TRADED_SQL = f"""
SELECT hour_start, CAST(row_number() OVER w AS INTEGER) AS rank, symbol, turnover, ticks
FROM (SELECT date_trunc('hour', ts) AS hour_start, symbol, CAST(sum(price * volume::DECIMAL(19,0)) AS DECIMAL(38,4)) AS turnover,
             count(*) AS ticks
      FROM ({TICK_TABLE_SQL}) WHERE price > 0 AND volume > 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY hour_start ORDER BY turnover DESC, symbol)
QUALIFY rank <= 10"""

# Ticks are gone through one by one, each with the base price that holds before it.
PRICE_ALERTS_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (
  SELECT *, CAST(ts AS DATE) AS day, row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, file_name, line_no) AS n
  FROM ({TICK_TABLE_SQL}) WHERE price > 0),
walk AS (
  SELECT symbol, day, n, file_name, line_no, ts, price AS base_price, price, false AS alert FROM t WHERE n = 1
  UNION ALL
  SELECT t.symbol, t.day, t.n, t.file_name, t.line_no, t.ts, b.base, t.price, abs(t.price - b.base) * 20 >= b.base
  FROM (SELECT symbol, day, n, CASE WHEN alert THEN price ELSE base_price END AS base FROM walk) b
  JOIN t ON t.symbol = b.symbol AND t.day = b.day AND t.n = b.n + 1)
SELECT file_name, line_no, symbol, ts, base_price, price FROM walk WHERE alert"""

STOCKS_MOVING_TOGETHER_SQL = f"""
WITH m AS MATERIALIZED (
  SELECT symbol, epoch_us(ts) // 3600000000 AS hour,
         CAST(last(price ORDER BY ts, file_name, line_no) AS DOUBLE) / CAST(first(price ORDER BY ts, file_name, line_no) AS DOUBLE) - 1 AS move
  FROM ({TICK_TABLE_SQL}) WHERE price > 0 GROUP BY ALL HAVING count(*) > 1),
c AS (
  SELECT a.symbol, b.symbol AS other, count(*) AS hours, round(corr(a.move, b.move), 6) AS correlation
  FROM m a JOIN m b ON a.hour = b.hour AND a.symbol <> b.symbol GROUP BY ALL
  HAVING count(*) >= 10 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other) AS INTEGER) AS rank, other, hours, correlation
FROM c WHERE correlation > 0 QUALIFY rank <= 10"""
