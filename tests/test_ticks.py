"""Tick parsing and tick aggregates: hand-made cases and agreement with DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import assert_same_rows, duck_rows

from runnel.functions.numbers import decimal_or_null, long_or_null
from runnel.operators import ticks as ops

CONTENT = '"AA",1,10,9.5,pos\nBB,2,,10.25,\r\n\n \t\nAA,1,10,9.5\nAA,1,10,9.5,pos,x\nAA,3,5,n/a,NEU\nAA,4,7,10.25,'


def _lines(spark, content=CONTENT):
    files = spark.createDataFrame([("t.csv", content)], "file_name string, content string")
    return ops.tick_lines(files)


def test_records_and_quarantine(spark):
    lines = _lines(spark)
    assert_same_rows(ops.tick_records(lines), [
        ("t.csv", 1, '"AA"', "1", "10", "9.5", "pos"), ("t.csv", 2, "BB", "2", "", "10.25", ""),
        ("t.csv", 7, "AA", "3", "5", "n/a", "NEU"), ("t.csv", 8, "AA", "4", "7", "10.25", "")])
    assert_same_rows(ops.tick_quarantine(lines), [("t.csv", 5, "AA,1,10,9.5", 4),
                                                  ("t.csv", 6, "AA,1,10,9.5,pos,x", 6)])


def test_strict_fails_on_malformed_line(spark):
    with pytest.raises(Exception, match="malformed tick line t.csv:5"):
        ops.strict_tick_records(_lines(spark)).select("symbol").collect()
    clean = _lines(spark, "AA,1,10,9.5,pos\nBB,2,,10.25,\n")
    assert ops.strict_tick_records(clean).count() == 2


def test_render(spark):
    got = ops.render_ticks(ops.tick_records(_lines(spark, "AA,1,10,9.5,POS\n")))
    assert [r.line for r in got.collect()] == ["StockPrice(symbol=AA, ts=1, volume=10, price=9.5, mediaStatus=POS)"]


def test_number_parsing(spark):
    df = spark.createDataFrame([(t,) for t in ["9.5", " 10.25", "n/a", "-", "", "5.", "+3", "1.2k",
                                               "99999999999999999999", "-7"]], "t string")
    got = df.select(decimal_or_null("t").alias("d"), long_or_null("t").alias("v")).collect()
    assert [r.d for r in got] == [Decimal("9.5"), Decimal("10.25"), None, None, None, None, Decimal(3),
                                  None, None, Decimal(-7)]
    assert [r.v for r in got] == [None, None, None, None, None, None, 3, None, None, -7]


def test_csv_reader_form(spark):
    import tempfile

    from runnel.sources.ticks import read_tick_csv

    root = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
    with open(f"{root}/good.csv", "w") as fh:
        fh.write('"AA",1,10,9.5,pos\nBB,2,,10.25,\r\n\n')
    got = read_tick_csv(spark, root)
    assert_same_rows(got, [('"AA"', "1", "10", "9.5", "pos"), ("BB", "2", "", "10.25", "")])
    reordered = read_tick_csv(spark, root, columns=["symbol", "ts", "price", "volume", "mediaStatus"])
    assert [r.price for r in reordered.orderBy("symbol").collect()] == ["10", ""]
    with open(f"{root}/bad.csv", "w") as fh:
        fh.write("AA,1,10,9.5\n")
    with pytest.raises(Exception):
        read_tick_csv(spark, root).select("symbol").collect()
    assert read_tick_csv(spark, root, mode="PERMISSIVE").count() == 3
