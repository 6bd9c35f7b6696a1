"""Price alerts, and stocks whose prices move together, from distinct typed ticks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.times import floor_time, utc_date
from runnel.operators.ticks import price_bars


def _walk(move: Fraction) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Goes through ticks in order and gives those that moved by `move` since the day's last alert or start."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, base = None, 0
        for ticks in batches:
            rows, bases = [], []
            for i, (*day, price) in enumerate(zip(ticks["symbol"].tolist(), ticks["day"].tolist(), ticks["price"].tolist())):
                if day != current:
                    current, base = day, price
                elif abs(price - base) * move.denominator >= base * move.numerator:
                    rows.append(i)
                    bases.append(base)
                    base = price
            yield ticks.iloc[rows].assign(base=np.array(bases, np.int64)).drop(columns="day")

    return walk


def price_alerts(ticks: DataFrame, move: str = "0.05", block_seconds: int = 60) -> DataFrame:
    """(file_name, line_no, symbol, ts, base_price, price) whenever a price has moved by the share `move`.

    A move counts from the symbol's last alert of the UTC day, or from the day's first tick. Each alert hangs
    on the one before, so a day's ticks are gone through in order. Most are left out first: in a block of time
    whose prices all lie within `move` of each other, only a new high or low of the block can be an alert.
    The rest is streamed through the tasks in sorted order and never held as a whole.
    """
    order = ["ts", "file_name", "line_no"]
    priced = ticks.where("price > 0").select("symbol", F.unix_date(utc_date("ts")).alias("day"), *order, "price",
                                             floor_time("ts", block_seconds).alias("block"))
    block = Window.partitionBy("symbol", "block")
    before = block.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.min("price").over(block), F.max("price").over(block)
    marked = priced.select("*", (high - low < low * F.lit(Decimal(move))).alias("calm"),
                           F.min("price").over(before).alias("low"), F.max("price").over(before).alias("high"))
    kept = marked.where("not calm or low is null or price < low or price > high")
    # Whole numbers keep prices and times exact in Python.
    plain = kept.select("symbol", "day", F.unix_micros("ts").alias("ts"), "file_name", "line_no", (F.col("price") * 10000).cast("long").alias("price"))
    found = (plain.repartition("symbol", "day").sortWithinPartitions("symbol", "day", *order)
             .mapInPandas(_walk(Fraction(move)), "symbol string, ts long, file_name string, line_no long, price long, base long"))

    def price(units: str):
        return (F.col(units).cast("decimal(19,0)") / 10000).cast("decimal(18,4)")

    return found.select("file_name", "line_no", "symbol", F.timestamp_micros("ts").alias("ts"), price("base").alias("base_price"), price("price").alias("price"))


def _grid(stocks: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moves less their mean, and ones where there is a move: a row per stock, a column per hour."""
    moves, known = np.zeros((2, len(stocks), len(hours)))
    for i, (at, values) in enumerate(zip(stocks["hours"], stocks["moves"])):
        at = np.searchsorted(hours, at)
        moves[i, at], known[i, at] = values - np.mean(values), 1
    return moves, known


def _correlations(x: np.ndarray, x_known: np.ndarray, y: np.ndarray, y_known: np.ndarray, min_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """Common hours and correlation of each row of `x` with each of `y`; 0 where they can't be compared."""
    n = x_known @ y_known.T
    sx, sy, sxx, syy = x @ y_known.T, x_known @ y.T, (x * x) @ y_known.T, x_known @ (y * y).T
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sx * sy) / np.sqrt(vx * vy)
    # Where a spread nearly cancels out, the sums can't tell it from none: look at the moves themselves.
    for i, j in np.argwhere((n >= min_hours) & ((vx <= 1e-6 * n * sxx) | (vy <= 1e-6 * n * syy))):
        both = (x_known[i] * y_known[j]).astype(bool)
        a, b = x[i, both], y[j, both]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else 0
    return n, np.where(n >= min_hours, np.round(found, 6), 0)


def _closest(places: int, min_hours: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def closest(key: tuple, stocks: pd.DataFrame) -> pd.DataFrame:
        hours = np.unique(np.concatenate(stocks["hours"].tolist()))
        sides = [stocks[stocks["part"] == part].sort_values("symbol") for part in key]
        grids = [_grid(side, hours) for side in sides]
        n, found = _correlations(*grids[0], *grids[1], min_hours)
        if key[0] == key[1]:
            np.fill_diagonal(found, 0)
        names = [side["symbol"].to_numpy() for side in sides]
        rows = []
        for (own, others), n, found in [(names, n, found), (names[::-1], n.T, found.T)][:1 if key[0] == key[1] else 2]:
            for i, symbol in enumerate(own):
                # Stable, so equal correlations stay in order of their symbols.
                best = np.argsort(-found[i], kind="stable")[:places]
                rows += [(symbol, others[j], int(n[i, j]), float(found[i, j])) for j in best if found[i, j] > 0]
        return pd.DataFrame(rows, columns=["symbol", "other", "hours", "correlation"])

    return closest


def moving_together(ticks: DataFrame, places: int = 10, min_hours: int = 10, parts: int = 8) -> DataFrame:
    """(symbol, rank, other, hours, correlation): the stocks whose hourly moves are most like a stock's own.

    Two stocks are compared over the hours in which both have a move, at least `min_hours`, and not at all
    if one's moves are equal in all of them. Ticks become one move per stock and hour, so a busy stock costs
    no more than others from there on. Stocks are dealt into `parts`; each task compares two parts by matrix
    products and keeps each stock's best places. A part's moves must fit in a task: 1,000 stocks over a year
    of trading hours take 16 MB a matrix.
    """
    bars = price_bars(ticks.where("price > 0"), minutes=60).where("ticks > 1")
    moves = bars.select("symbol", F.unix_seconds("bar_start").alias("hour"), (F.col("close").cast("double") / F.col("open").cast("double") - 1).alias("move"))
    stocks = moves.groupBy("symbol").agg(F.collect_list(F.struct("hour", "move")).alias("m"), F.min("move").alias("low"), F.max("move").alias("high"))
    stocks = stocks.where((F.size("m") >= min_hours) & (F.col("low") < F.col("high"))).select(
        "symbol", F.col("m.hour").alias("hours"), F.col("m.move").alias("moves"), F.pmod(F.xxhash64("symbol"), F.lit(parts)).alias("part"))
    dealt = stocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumns(
        {"a": F.least("part", "with"), "b": F.greatest("part", "with")})
    near = dealt.groupBy("a", "b").applyInPandas(_closest(places, min_hours), "symbol string, other string, hours long, correlation double")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "other"))
    return near.withColumn("rank", rank).where(F.col("rank") <= places).select("symbol", "rank", "other", "hours", "correlation")
