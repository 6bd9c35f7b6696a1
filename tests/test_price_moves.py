"""Price alerts and stocks moving together, against plain loops over made-up ticks."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest

from runnel.operators import price_moves

SCHEMA = "file_name string, line_no long, symbol string, ts timestamp, volume long, price decimal(18,4), media_status string"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _ticks(spark, rows):
    """Ticks of (symbol, seconds from the start, price)."""
    return spark.createDataFrame([("a.csv", i, symbol, START + timedelta(seconds=at), 1, None if price is None else Decimal(price), None)
                                  for i, (symbol, at, price) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("step", [0.002, 0.04])
def test_alerts_equal_a_loop(spark, step):
    # Small steps leave blocks calm, large ones give several alerts a block. One symbol has most ticks.
    rng, rows, price = random.Random(5), [], defaultdict(lambda: 100.0)
    for i in range(3000):
        symbol = rng.choice("AAAAAABC")
        price[symbol] *= 1 + rng.gauss(0, step)
        rows.append((symbol, i * 40 + rng.randrange(3), f"{price[symbol]:.4f}"))
    rows += [("D", 5, None), ("D", 6, "0"), ("D", 7, "100"), ("D", 8, "104.9999"), ("D", 9, "105"), ("D", 9, "99.7500"), ("D", 90000, "50")]
    want, base = [], {}
    for i, (symbol, at, price) in sorted(enumerate(rows), key=lambda row: (row[1][1], row[0])):
        day = symbol, at // 86400
        if price is None or not Decimal(price):
            continue
        price = Decimal(price)
        if day in base and abs(price - base[day]) >= base[day] * Decimal("0.05"):
            want.append((i, symbol, base[day], price))
        elif day in base:
            continue
        base[day] = price
    got = price_moves.price_alerts(_ticks(spark, rows)).select("line_no", "symbol", "base_price", "price").collect()
    assert len(want) > 5
    assert sorted(map(tuple, got)) == sorted(want)


def test_closest_stocks_equal_a_loop(spark):
    # Two ticks an hour give the moves. S0 never moves, S1 moves only in the hours that S2 lacks, S3 and S4 are alike.
    rng, moves = random.Random(7), defaultdict(dict)
    for s in range(14):
        for hour in range(40):
            if s == 0 or s == 1 and hour < 20:
                moves[f"S{s}"][hour] = 0
            elif s == 2 and hour >= 20 or s > 4 and rng.random() < 0.5:
                continue
            else:
                moves[f"S{s}"][hour] = moves["S3"][hour] if s == 4 else rng.randrange(-20, 20)
    ticks = _ticks(spark, [(s, hour * 3600 + late, str(100 + late * move)) for s in moves for hour, move in moves[s].items() for late in (0, 1)])
    want = set()
    for s in moves:
        found = []
        for other in moves:
            common = sorted(moves[s].keys() & moves[other].keys())
            x, y = ([moves[o][hour] for hour in common] for o in (s, other))
            if s != other and len(common) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), other, len(common)))
        want |= {(s, i + 1, other, n, -c) for i, (c, other, n) in enumerate(sorted(f for f in found if f[0] < 0)[:3])}
    assert ("S3", 1, "S4", 40, 1.0) in want
    for parts in (1, 4):
        got = price_moves.moving_together(ticks, places=3, parts=parts).collect()
        assert {(r.symbol, r.rank, r.other, r.hours, round(r.correlation, 6)) for r in got} == want


def test_no_ticks(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert price_moves.price_alerts(empty).collect() == [] == price_moves.moving_together(empty).collect()
