"""Stream operators: micro-batches replayed with a stop and restart between them."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow as pa
from conftest import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.operators import keyed
from runnel.operators import text as text_ops
from runnel.streaming import keyed_state
from runnel.streaming.upsert import read_table, upsert_batches

SCHEMA = "key string, seq bigint, value bigint"
BATCHES = [
    [("a", 1, 1), ("a", 2, 2)],
    [("a", 3, 3), ("a", 4, 4), ("b", 1, 9), (None, 1, 5)],
    [("a", 5, 5), ("a", 6, 6), ("a", 7, 7), (None, 2, None)],
]


def _replay(spark, build, batches=BATCHES, schema=SCHEMA, mode="append", foreach=None):
    """Runs `build(stream)` once per batch, each run a restart from the same checkpoint; returns the output folder."""
    root = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    for rows in batches:
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(f"{root}/in")
        stream = build(spark.readStream.schema(schema).parquet(f"{root}/in"))
        writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).outputMode(mode)
        writer = writer.foreachBatch(foreach(f"{root}/out")) if foreach else writer.format("parquet").option("path", f"{root}/out")
        keyed_state.start(writer, stream).awaitTermination()
    return f"{root}/out"


def _appended(out):
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")


def test_running_sum(spark):
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    out = _replay(spark, lambda s: keyed_state.running_sum(s, ["key"], ["seq"], "value", groups=2))
    assert_same_rows(spark.read.parquet(out), [
        ("a", 1, 1), ("a", 2, 3), ("a", 3, 6), ("a", 4, 10), ("a", 5, 15), ("a", 6, 21), ("a", 7, 28), ("b", 1, 9), (None, 1, 5), (None, 2, 5)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_word_counts_and_windows_from_additions(spark):
    def count(form):
        out = _replay(spark, lambda s: keyed_state.count_additions(s.select(F.col("key").alias("word")), ["word"], groups=2),
                      foreach=lambda out: lambda rows, i: _appended(out)(form(rows), i))
        return spark.read.parquet(out).drop("batch")

    assert_same_rows(count(text_ops.further_counts), [("a", i) for i in range(1, 8)] + [("b", 1), (None, 1), (None, 2)])
    assert_same_rows(count(lambda rows: text_ops.further_windows(rows, 3, 2)), [("a", 1, 2), ("a", 2, 3), ("a", 3, 3), (None, 1, 2)])


def test_first_rows_come_once_and_null_keys_too(spark):
    batches = [[("a", 2, 0), ("a", 1, 0), ("a", 1, 0), (None, 3, 0)], [("a", 0, 0), ("b", None, 0), ("b", 5, 0), (None, 1, 0)]]
    out = _replay(spark, lambda s: keyed_state.first_rows(s, ["key"], ["seq"], groups=2), batches=batches)
    assert_same_rows(spark.read.parquet(out), [("a", 1), (None, 3), ("b", 5)])


def test_first_rows_are_picked_from_all_batches_of_a_task():
    batches = [pa.RecordBatch.from_pydict({"key": ["a", None, "a"], "seq": [4 - i, i, None]}) for i in range(3)]
    left = pa.Table.from_batches(keyed_state._thinned(["seq"])(iter(batches)))
    assert sorted(left.to_pylist(), key=str) == [{"key": "a", "seq": 2}, {"key": None, "seq": 0}]


def test_count_windows_with_a_hot_key_equal_the_batch_operator(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", f"k{i % 40}", None]), i, rng.choice([None, i, -i])) for i in range(9000)]
    out = _replay(spark, lambda s: keyed_state.count_window_sum(s, ["key"], ["seq"], "value", groups=8), batches=[rows[:200], rows[200:5000], rows[5000:]])
    want = keyed.count_window_sum(spark.createDataFrame(rows, SCHEMA), ["key"], ["seq"], "value")
    assert want.where("key = 'hot'").count() > 15
    assert_same_rows(spark.read.parquet(out), [tuple(r) for r in want.collect()])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(-20, 20) | st.none()), min_size=1, max_size=40),
       st.integers(1, 3), st.integers(1, 5), st.integers(1, 5))
def test_stream_equals_batch(spark, items, cuts, size, slide):
    rows = [(k, i, v) for i, (k, v) in enumerate(items)]
    step = max(1, len(rows) // (cuts + 1))
    out = _replay(spark, lambda s: keyed_state.count_window_sum(s, ["key"], ["seq"], "value", size, slide, groups=2),
                  batches=[rows[i:i + step] for i in range(0, len(rows), step)])
    want = keyed.count_window_sum(spark.createDataFrame(rows, SCHEMA), ["key"], ["seq"], "value", size=size, slide=slide)
    assert_same_rows(spark.read.schema(want.schema).parquet(out), [tuple(r) for r in want.collect()])


def test_upsert_table(spark):
    out = _replay(spark, lambda s: s.groupBy("key").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("total")), mode="update", foreach=upsert_batches)
    assert_same_rows(read_table(spark, out, ["key"]), [("a", 28), ("b", 9), (None, 5)])


def test_repeated_and_unfinished_batches_of_an_upsert_table(spark):
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    add, rows = upsert_batches(table), lambda *r: spark.createDataFrame([*r], "key string, total bigint")
    add(rows(("a", 3), ("b", 1)), 0)
    add(rows(("a", 5)), 1)
    add(rows(("a", 5)), 1)
    assert_same_rows(read_table(spark, table, ["key"]), [("a", 5), ("b", 1)])
    add(rows(("a", 7)), 2)
    os.remove(f"{table}/batch=2/_SUCCESS")
    assert_same_rows(read_table(spark, table, ["key"]), [("a", 5), ("b", 1)])
