"""Repeated text: against brute force on small corpora, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

from runnel.llm.repeated_text import remove_repeated


def brute(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), spans))
    return out


def check(spark, rows, length):
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, runs int")
    got = sorted((r.doc_id is None, r.doc_id or 0, bytes(r.kept), len(r.removed)) for r in remove_repeated(df, length=length).collect())
    want = brute([(r[1] or "").encode() for r in rows], length)
    assert got == sorted((r[0] is None, r[0] or 0, *w) for r, w in zip(rows, want, strict=True))


def test_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeäß", k=rng.randint(2, 6))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(30)
    texts = [prose(rng.randint(1, 80)) for _ in range(40)]
    texts += [t[:len(t) // 2] + passage + prose(5) for t in texts[:15]]
    texts += [texts[0], texts[0], None, "", "ab" * 100, "x" * 70, passage[1:], prose(8000)]
    check(spark, [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, texts[3], None, None), (5, texts[5], None, None)], 40)


def test_empty_table(spark):
    check(spark, [], 40)


def test_string_one_byte_short_stays(spark):
    a = "".join(chr(97 + (i * i) % 23) for i in range(39))
    check(spark, [(1, "P" + a + "Q", "", 0), (2, "R" + a + "S", "", 0)], 40)
    check(spark, [(1, "P" + a + "Q", "", 0), (2, "P" + a + "S", "", 0)], 40)
