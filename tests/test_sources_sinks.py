"""Folder sources, rolling text sink, streaming join lateness and the live rate source."""

from __future__ import annotations

import gzip
import os
import re
import tempfile
import time
from datetime import datetime

import pytest
from conftest import assert_same_rows
from runnel.jobs.joins import late_row_counts
from runnel.operators.text import split_lines
from runnel.sources import pairs


def _write(path, data: bytes, mtime: float | None = None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _folder():
    root = tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    _write(f"{root}/in/a.txt", b"a\r\nb\rc\n\nd")
    _write(f"{root}/in/sub/deeper/b c+d.txt", "Über x\n".encode())
    _write(f"{root}/in/z.txt.gz", gzip.compress(b"zz\nyy\n"))
    _write(f"{root}/in/_h/h.txt", b"hidden\n")
    _write(f"{root}/in/.h/h.txt", b"hidden\n")
    _write(f"{root}/in/sub/_x.txt", b"hidden\n")
    _write(f"{root}/in/.part.txt.inprogress", b"hidden\n")
    _write(f"{root}/in2/e.txt", b"e e\ne\n")
    return root


T0 = datetime(2024, 1, 1)


def test_rate_pairs_stream(spark):
    stream = pairs.rate_pairs(spark, "salary", pairs.SALARY_MAX, rows_per_second=5)
    q = stream.writeStream.format("memory").queryName("rate_pairs_test").start()
    try:
        time.sleep(4)
    finally:
        q.stop()
    rows = spark.sql("SELECT * FROM rate_pairs_test").collect()
    assert rows, "the rate source produced nothing in 4 s"
    assert {r.name for r in rows} <= set(pairs.DEFAULT_NAMES)
    assert all(1 <= r.salary <= pairs.SALARY_MAX for r in rows)
    again = pairs.generate_pairs(spark.createDataFrame([(r.id,) for r in rows], "id long"), "id", "salary",
                                 pairs.SALARY_MAX).select("id", "name", "salary")
    assert_same_rows(again, [(r.id, r.name, r.salary) for r in rows])
