"""Repeated lines: against all pairs by brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from runnel.llm.common import Stages, likely
from runnel.llm.repeated_lines import remove_repeated_lines


def near(a, b):
    a, b = " ".join(a), " ".join(b)
    if [c for c in a if c.isdigit()] != [c for c in b if c.isdigit()]:
        return False
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(rows):
    kept, earlier = {}, []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        own = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            if len(words) >= 5:
                gone = any(near(words, e) for e in earlier if len(e) >= 5)
            else:
                gone = (len(words) >= 3 or len("".join(words)) >= 12) and words in earlier
            if not gone:
                own.append(line)
            earlier.append(words)
        kept[i] = None if text is None else "\n".join(own)
    return kept


def test_equals_brute_force(spark):
    rng = random.Random(8)
    line = lambda: " ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 17, 33])))
    lines = [line() for _ in range(150)]
    for i in range(150):
        at = rng.randrange(len(lines[i]))
        lines.append(lines[i][:at] + rng.choice(["", "q", "7", "xy", " "]) + lines[i][at + rng.randint(0, 1):])
    rng.shuffle(lines)
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 6))), "clash") for i in range(90)]
    rows += [(90, None, "clash"), (91, "", "clash"), (92, "\n\n", "clash"), (93, "x y z " * 20000, "clash"), (94, "A b  c d e\r\nf", "clash"), (95, "a b c d e", "clash")]
    df = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, line string")
    got = remove_repeated_lines(df).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.text for r in got} == brute(rows)
    removed = {r.doc_id: r._lines.removed for r in got}
    assert removed[95] == 1 and removed[90] == 0


def test_short_lines_and_lines_without_spaces(spark):
    # Made-up lines: a notice, a brace, a short end of a paragraph, and Chinese and Thai text.
    chinese, thai = "本网站所有内容均受版权保护未经许可不得转载", "สงวนลิขสิทธิ์ตามกฎหมาย"
    rows = [(1, f"All rights reserved.\n}}\nthe end\n{chinese}\n{thai}\n我喜欢猫\n今天天气好"),
            (2, f"all rights  reserved.\n}}\nthe end\n{chinese.replace('站', '页')}\n{thai}\n我喜欢狗\n明天天气好"),
            (3, "No rights reserved.")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "}\nthe end\n我喜欢狗\n明天天气好", 3: rows[2][1]}


def test_lines_that_say_something_else_stay(spark):
    # Made-up lines that differ in a word or a number.
    lines = ["Invoice total for March is 120 euros", "Invoice total for March is 950 euros", "Invoice total for March is 951 euros",
             "Do not take this medicine with alcohol", "Do always take this medicine with alcohol", "Do not take this medicine with alcohol!"]
    df = spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(lines)], "doc_id long, text string, _key int, _gone int, lines string")
    got = remove_repeated_lines(df)
    assert got.columns == [*df.columns, "_lines"]
    assert {r.doc_id for r in got.where("text <> ''").collect()} == {0, 1, 2, 3, 4}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stores_no_row_per_letter(spark, monkeypatch):
    rows, keep = [], Stages.keep

    def counted(self, df, name):
        table = keep(self, df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(Stages, "keep", counted)
    # Made-up lines of 200 words that differ in their last letter.
    df = spark.createDataFrame([(i, "some words " * 100 + chr(97 + i)) for i in range(20)], "doc_id long, text string")
    assert [r.doc_id for r in remove_repeated_lines(df).where("text <> ''").collect()] == [0]
    assert max(rows) <= 60


def test_likely_rows_hold_all_wanted_and_few_others(spark):
    rows = spark.range(20000).withColumn("text", F.lit("x"))
    found = likely(rows, [F.col("id")], spark.range(0, 20000, 100).select(F.col("id").alias("other")), [F.col("other")])
    ids = {r.id for r in found.collect()}
    assert found.columns == ["id", "text"] and ids >= set(range(0, 20000, 100)) and len(ids) < 210
