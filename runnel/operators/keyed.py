"""Keyed sums over ordered records: final sums, running sums and sliding count windows.

Rows are grouped by key columns (a null key value forms its own group) and ordered by `order`
columns that must be unique within a key, or tie only between identical copies. Null values add 0.

Running sums and count windows need every row's rank and prefix sum within its key. A plain window
`partitionBy(key)` puts a whole key into one task, which fails when one key holds a third of the
data. With `levels`, the prefix is computed in blocks instead:

1. Each row gets a block, `levels[0]` of its first order column (say its arrival minute). A block
   function must never decrease as the order rises, so blocks are ordered ranges of the key.
2. Block totals (one row per key and block, pre-aggregated map-side) get their own prefix sums,
   recursively with `levels[1:]` (say days), so the top level has few rows per key.
3. Each row's prefix is the running sum inside its block plus the totals of earlier blocks. The
   shuffle is on (key, block), so no task holds more than one block of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Level = Callable[[Column], Column]

_KEY = "_key"


def _with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A struct of the keys is never null and compares null fields as equal, so null keys group and
    # join like any other value without a sentinel.
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))


def keyed_sum(df: DataFrame, keys: Sequence[str], value: str, out: str = "total") -> DataFrame:
    """One row per key: the sum of `value` over its rows, nulls adding 0 (0 if all are null)."""
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(out))


def _prefix(df: DataFrame, order: Sequence[str], sums: Mapping[str, Column],
            levels: Sequence[Level], depth: int = 0) -> DataFrame:
    """Adds, per name in `sums`, the running sum of its column over rows of `_key` in `order`."""
    frame = Window.unboundedPreceding, Window.currentRow
    if not levels:
        w = Window.partitionBy(_KEY).orderBy(*order).rowsBetween(*frame)
        return df.select("*", *[F.sum(c).over(w).alias(name) for name, c in sums.items()])

    # Key and block travel as one non-null struct: the row-level join and window then share one
    # hash partitioning, and the block totals feeding both the join and the upper level are the
    # same plan, so Spark computes them once.
    block, kb = f"_b{depth}", f"_kb{depth}"
    x = df.withColumn(kb, F.struct(F.col(_KEY).alias("k"), levels[0](F.col(order[0])).alias("b")))
    totals = x.groupBy(kb).agg(*[F.sum(c).alias(f"{name}_in") for name, c in sums.items()])
    upper = _prefix(
        totals.select(F.col(f"{kb}.k").alias(_KEY), F.col(f"{kb}.b").alias(block), *[f"{n}_in" for n in sums]),
        [block], {name: F.col(f"{name}_in") for name in sums}, levels[1:], depth + 1)
    offsets = upper.select(F.struct(F.col(_KEY).alias("k"), F.col(block).alias("b")).alias(kb),
                           *[(F.col(name) - F.col(f"{name}_in")).alias(f"{name}_before") for name in sums])
    w = Window.partitionBy(kb).orderBy(*order).rowsBetween(*frame)
    local = x.join(offsets, kb)
    return local.select(
        *[c for c in x.columns if c != kb],
        *[(F.sum(c).over(w) + F.col(f"{name}_before")).alias(name) for name, c in sums.items()],
    )


def ordered_prefix(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str,
                   levels: Sequence[Level] = ()) -> DataFrame:
    """All input columns plus `_n` (1-based rank in its key) and `_p` (prefix sum of `value`)."""
    v = F.col(value) if isinstance(value, str) else value
    x = _with_key(df, keys).withColumn("_v", F.coalesce(v.cast("long"), F.lit(0).cast("long")))
    out = _prefix(x, order, {"_n": F.lit(1).cast("long"), "_p": F.col("_v")}, levels)
    return out.drop(_KEY, "_v")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str = "total", levels: Sequence[Level] = ()) -> DataFrame:
    """Every input row plus `out`: the sum of `value` over this and all earlier rows of its key."""
    return ordered_prefix(df, keys, order, value, levels).withColumnRenamed("_p", out).drop("_n")


def count_window_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     size: int = 250, slide: int = 150, out: str = "total",
                     levels: Sequence[Level] = ()) -> DataFrame:
    """(keys..., firing, out) of a per-key sliding count window.

    The n-th row of a key fires when n is a multiple of `slide`; it sums the values of the key's
    last min(n, size) rows. Firing k of a key is P(k*slide) - P(k*slide - size), P being the prefix
    sum (0 at or below 0). Only the rows at those two ranks matter, 2 in every `slide` rows, and
    they meet in a small aggregate on (key, firing) instead of a self-join. Keys with fewer than
    `slide` rows give nothing; nothing is flushed at the end.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    p = ordered_prefix(df.select(*keys, *order, value), keys, order, value, levels)
    n = F.col("_n")
    fires = n % slide == 0
    opens = (n + size) % slide == 0
    part = F.array(
        F.when(fires, F.struct(F.expr(f"_n div {slide}").alias("firing"), F.col("_p").alias("amount"),
                               F.lit(1).alias("fired"))),
        F.when(opens, F.struct(F.expr(f"(_n + {size}) div {slide}").alias("firing"),
                               (-F.col("_p")).alias("amount"), F.lit(0).alias("fired"))),
    )
    parts = (p.where(fires | opens)
             .select(F.struct(*keys).alias(_KEY), F.explode(part).alias("c"))
             .where(F.col("c").isNotNull()))
    sums = parts.groupBy(_KEY, F.col("c.firing").alias("firing")).agg(
        F.sum("c.amount").alias(out), F.max("c.fired").alias("fired"))
    return sums.where(F.col("fired") == 1).select(
        *[F.col(_KEY)[k].alias(k) for k in keys], F.col("firing").cast("long"), F.col(out).cast("long"))


def time_levels(*units: str) -> list[Level]:
    """Block functions truncating a timestamp to each unit in turn, e.g. ("minute", "day")."""
    return [(lambda c, u=u: F.date_trunc(u, c)) for u in units]
