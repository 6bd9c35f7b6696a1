"""Running sums, counts, count windows and first rows per key over endless streams, in Spark's own state store.

A call into the state store from Python takes about a millisecond, whatever it carries. So keys are dealt
into groups by hash, and each group's state is read and written once per micro-batch for all its keys.
The number of groups is fixed by the first run of a stream: a few hundred to a few thousand keys a group
keep both the calls and the state that a batch rewrites small.

A key's rows of one micro-batch are handled in one task, which sorts them. Bound micro-batches (for files
by `maxFilesPerTrigger`) so that they fit. Null keys are a key of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

GROUPS = 256
_SETTINGS = {
    # RocksDB keeps state outside the JVM's heap. A batch saves its changes alone, and rows are not counted,
    # which would cost a lookup for each one written.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start(writer: DataStreamWriter, stream: DataFrame) -> StreamingQuery:
    """Starts a query with RocksDB as its state store, which these operators need and joins of large streams too.

    A query keeps the settings it started with, so the session gets its own back at once.
    """
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _keyed(stream: DataFrame, keys: Sequence[str]):
    # As text a key can be of any type and number of columns, and null keys are equal.
    return F.to_json(F.struct(*keys)).alias("key")


def _unkeyed(found: DataFrame, stream: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    parsed = found.withColumn("key", F.from_json("key", StructType([stream.schema[k] for k in keys])))
    return parsed.select(*[F.col("key")[k].alias(k) for k in keys], *columns)


def _transform(rows: DataFrame, groups: int, processor: StatefulProcessor, schema: StructType | str) -> DataFrame:
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
    return dealt.groupBy("group").transformWithStateInPandas(processor, schema, "append", "none")


class _Totals(StatefulProcessor):
    """State: a total per key."""

    def init(self, handle) -> None:
        self.state = handle.getValueState("totals", "keys array<string>, totals array<long>")

    def read(self) -> defaultdict[str, int]:
        return defaultdict(int, zip(*(self.state.get() or ((), ()))))

    def write(self, totals: dict[str, int]) -> None:
        self.state.update((list(totals), list(totals.values())))

    def close(self) -> None:
        pass


class _RunningSums(_Totals):
    def __init__(self, order: list[str]):
        self.order = order

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows).sort_values(self.order)
        totals, sums = self.read(), []
        for name, value in zip(rows["key"].tolist(), rows["value"].tolist()):
            totals[name] += value
            sums.append(totals[name])
        self.write(totals)
        yield rows[["key", *self.order]].assign(total=sums)


class _Additions(_Totals):
    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        totals = self.read()
        added = pd.concat(rows).groupby("key")["value"].sum()
        before = [totals[name] for name in added.index]
        totals.update(zip(added.index, (added + before).tolist()))
        self.write(totals)
        yield pd.DataFrame({"key": added.index, "before": before, "added": added.to_numpy()})


class _CountWindows(StatefulProcessor):
    """State: a key's number of rows and its last values."""

    def __init__(self, order: list[str], size: int, slide: int):
        self.order, self.size, self.slide = order, size, slide

    def init(self, handle) -> None:
        self.state = handle.getValueState("windows", "keys array<string>, counts array<long>, last array<binary>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        rows = pd.concat(rows).sort_values(self.order)
        known = {name: (n, last) for name, n, last in zip(*(self.state.get() or ((), (), ())))}
        found = {"key": [], "firing": [], "total": []}
        for name, new in rows.groupby("key")["value"]:
            n, last = known.get(name, (0, b""))
            values = np.concatenate([np.frombuffer(last, np.int64), new.to_numpy(np.int64)])
            sums = np.concatenate([[0], np.cumsum(values)])
            firings = np.arange(n // self.slide + 1, (n + len(new)) // self.slide + 1)
            # Places in `values` just after the rows that fire.
            ends = firings * self.slide - n + len(last) // 8
            found["key"] += [name] * len(firings)
            found["firing"] += firings.tolist()
            found["total"] += (sums[ends] - sums[np.maximum(ends - self.size, 0)]).tolist()
            known[name] = n + len(new), values[-self.size:].tobytes()
        self.state.update((list(known), *map(list, zip(*known.values()))))
        if found["key"]:
            yield pd.DataFrame(found)

    def close(self) -> None:
        pass


class _FirstRows(StatefulProcessor):
    """State: the keys seen so far."""

    def __init__(self, order: list[str]):
        self.order = order

    def init(self, handle) -> None:
        self.state = handle.getValueState("seen", "keys array<string>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen = (self.state.get() or ([],))[0]
        first = pd.concat(rows).sort_values(self.order).drop_duplicates("key")
        new = first[~first["key"].isin(set(seen))]
        if len(new):
            self.state.update(([*seen, *new["key"]],))
            yield new[["key", *self.order]]

    def close(self) -> None:
        pass


def running_sum(stream: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "total", groups: int = GROUPS) -> DataFrame:
    """(keys…, order…, `out`) per row: the sum of `value` over the key's rows so far; nulls add 0.

    Rows of a micro-batch are taken in the order of the `order` columns, after those of earlier batches.
    """
    order = list(order)
    rows = stream.select(_keyed(stream, keys), *order, F.coalesce(F.col(value).cast("long"), F.lit(0)).alias("value"))
    schema = StructType([rows.schema["key"], *(stream.schema[c] for c in order)]).add("total", "long")
    return _unkeyed(_transform(rows, groups, _RunningSums(order), schema), stream, keys, *order, F.col("total").alias(out))


def count_window_sum(stream: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, size: int = 250, slide: int = 150,
                     out: str = "total", groups: int = GROUPS) -> DataFrame:
    """(keys…, firing, `out`) at every `slide`-th row of a key: the sum of its last `size` values; nulls add 0."""
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    order = list(order)
    rows = stream.select(_keyed(stream, keys), *order, F.coalesce(F.col(value).cast("long"), F.lit(0)).alias("value"))
    fired = _transform(rows, groups, _CountWindows(order, size, slide), "key string, firing long, total long")
    return _unkeyed(fired, stream, keys, "firing", F.col("total").alias(out))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch.column("key").value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["key", "value"])


def count_additions(stream: DataFrame, keys: Sequence[str], groups: int = GROUPS, count: str | None = None) -> DataFrame:
    """(keys…, before, added) per micro-batch and key in it: its rows before the batch and in it.

    Rows are counted before they are shuffled, so a frequent key costs no more than others. If they are counted
    already, `count` names the column that says how many rows each stands for.
    """
    key = _keyed(stream, keys)
    counted = (stream.select(key, F.col(count).alias("value")) if count
               else stream.select(key).mapInArrow(_occurrences, "key string, value long"))
    return _unkeyed(_transform(counted, groups, _Additions(), "key string, before long, added long"), stream, keys, "before", "added")


def _first_of_each(batches: list[pa.RecordBatch], order: Sequence[str]) -> list[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in order])
    places = pa.table({"key": rows["key"], "place": np.arange(len(rows))}).group_by("key").aggregate([("place", "min")])
    return rows.take(places["place_min"]).combine_chunks().to_batches()


def _thinned(order: Sequence[str], most: int = 1 << 16) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leaves each key's first row in a batch, and again in what is left of many batches, `most` rows or so at a time."""
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = []
        for batch in batches:
            left += _first_of_each([batch], order)
            if sum(map(len, left)) >= most:
                yield from _first_of_each(left, order)
                left = []
        if left:
            yield from _first_of_each(left, order)

    return thin


def first_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str], groups: int = GROUPS) -> DataFrame:
    """(keys…, order…) of each key's first row, once ever.

    Of a key's rows in one micro-batch the first by the `order` columns counts; it is picked in each task
    before the shuffle, so a frequent key costs no more than others.
    """
    order = list(order)
    rows = stream.select(_keyed(stream, keys), *order)
    found = _transform(rows.mapInArrow(_thinned(order), rows.schema), groups, _FirstRows(order), rows.schema)
    return _unkeyed(found, stream, keys, *order)
