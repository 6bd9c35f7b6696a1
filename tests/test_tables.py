"""Table loading: timestamps without a zone become UTC instants."""

from __future__ import annotations

import tempfile
from datetime import datetime

from runnel.sources.tables import load_table


def test_ntz_columns_become_utc_instants(spark):
    root = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    df = spark.createDataFrame([(1, datetime(2024, 3, 1, 12, 30))], "id long, ts timestamp_ntz")
    df.write.parquet(f"{root}/events.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            loaded = load_table(spark, root, "events")
            assert loaded.schema["ts"].dataType.simpleString() == "timestamp"
            assert loaded.selectExpr("unix_micros(ts) AS us").first().us == 1709296200 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
