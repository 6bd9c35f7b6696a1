"""Reports over ticks, words and pay: the same rows as their reference SQL, and hand-made odd input."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from conftest import duck_rows

from runnel.jobs.history import pay_periods
from runnel.operators import ticks as tick_ops
from runnel.plans import pay_reports, tick_reports, word_reports

REPORTS = [
    (tick_reports.tick_table, tick_reports.TICK_TABLE_SQL),
    (tick_reports.tick_bars, tick_reports.TICK_BARS_SQL),
    (tick_reports.media_status_price_moves, tick_reports.MEDIA_STATUS_PRICE_MOVES_SQL),
    (word_reports.file_keywords, word_reports.FILE_KEYWORDS_SQL),
    (word_reports.trending_words, word_reports.TRENDING_WORDS_SQL),
    (pay_reports.pay_by_grade, pay_reports.PAY_BY_GRADE_SQL),
    (pay_reports.watermark_delay_report, pay_reports.WATERMARK_DELAY_REPORT_SQL),
    (pay_reports.person_history, pay_reports.PERSON_HISTORY_SQL),
    (pay_reports.source_runs, pay_reports.SOURCE_RUNS_SQL),
    (tick_reports.price_alerts, tick_reports.PRICE_ALERTS_SQL),
    (tick_reports.stocks_moving_together, tick_reports.STOCKS_MOVING_TOGETHER_SQL),
    (word_reports.common_phrases, word_reports.COMMON_PHRASES_SQL),
]


def _sorted(rows) -> list[tuple]:
    """Rows in one order, floats rounded as sums of doubles depend on their order."""
    plain = [tuple(round(v, 7) if isinstance(v, float) else v.replace(tzinfo=None) if isinstance(v, datetime) else v
                   for v in row) for row in rows]
    return sorted(plain, key=lambda row: [(v is not None, v) if not isinstance(v, str) else (True, v) for v in row])


@pytest.mark.parametrize("report, sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_equals_sql(spark, sf001, report, sql):
    got = _sorted(report(spark, sf001).collect())
    assert got
    assert got == _sorted(duck_rows(sf001, sql, ("text_files", "grades", "salaries", "tick_files")))


def test_pay_periods_of_odd_records_equal_brute_force(spark):
    rng, start = random.Random(5), datetime(2024, 1, 1)
    rows = [(rng.choice(["grade", "salary"]), i, rng.choice(["often", "often", "rare", None]), rng.choice([1, 1, 2]), start + timedelta(minutes=10 * rng.randrange(300)))
            for i in range(400)]
    rows += rows[:50] + [("grade", 900, "once", 3, start), ("grade", 901, "never", 3, None)]
    want = []
    for name in ("often", "rare", "once"):
        held, periods = {"grade": None, "salary": None}, []
        of_name = [r for r in rows if r[2] == name and r[4]]
        for at in sorted({r[4] for r in of_name}):
            before = dict(held)
            held |= {side: value for side, _, _, value, ts in sorted(of_name, key=lambda r: r[1]) if ts == at}
            if held != before:
                periods.append((at, held["grade"], held["salary"]))
        ends = [p[0] for p in periods[1:]] + [None]
        want += [(name, at, end, grade, salary) for (at, grade, salary), end in zip(periods, ends)]
    got = pay_periods(spark.createDataFrame(rows, "side string, id long, name string, value int, ts timestamp"))
    assert _sorted(got.collect()) == _sorted(want)


def test_typed_ticks_of_odd_lines(spark):
    # Made-up tick files: an own column order after blank lines, repeats, and lines that are no ticks.
    files = spark.createDataFrame([
        ("a.csv", ' \r\n\nprice,symbol,ts,mediaStatus,volume\n1.5,"ab ",1000,pos,7\nsymbol,ts,volume,price,mediaStatus\n1,2\n'),
        ("b.csv", 'AB,1970-01-01 00:00:01.000,7,1.50,POS\r\n,1000,1,1,\nx,99999999999999999999,1,1,\nx,1000,1.2k,n/a,'),
        ("c.csv", ""),
    ], "file_name string, content string")
    typed = tick_ops.typed_lines(files)
    at = datetime(1970, 1, 1, 0, 0, 1)
    assert sorted(map(tuple, tick_ops.distinct_ticks(typed).collect())) == [
        ("a.csv", 4, "AB", at, 7, Decimal("1.5000"), "POS"), ("b.csv", 4, "X", at, None, None, None)]
    assert sorted((r.file_name, r.line_no, r.reason) for r in typed.where("reason is not null").collect()) == [
        ("a.csv", 5, "unreadable time"), ("a.csv", 6, "not five fields"),
        ("b.csv", 2, "no symbol"), ("b.csv", 3, "unreadable time")]
