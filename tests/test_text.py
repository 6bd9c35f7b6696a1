"""Text queries: hand-made edge cases and agreement with DuckDB over the sf0.01 tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runnel.operators import text as ops
from runnel.plans import text as plans


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, rel_path string, content string")


def test_split_lines_edges(spark):
    files = _files(spark, [
        (1, "a.txt", "a\r\nb\rc\n\nd"),
        (2, "b.txt", ""),
        (3, "c.txt", "\n"),
        (4, "d.txt", "x\r\n\r\n"),
        (5, "e.txt", None),
    ])
    got = ops.split_lines(files)
    assert_same_rows(got, [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (1, 5, "d"),
                           (3, 1, ""), (4, 1, "x"), (4, 2, "")])


def test_words_are_counted_before_they_leave_a_task(spark):
    texts = ["a b  A\tb_1", "-İx Kelvin, K\u212a-", "", None, "Über 你好", "a " * 50_000]
    files = _files(spark, [(i, "a.txt", text) for i, text in enumerate(texts)]).coalesce(1)
    counts = ops.partial_word_counts(files)
    want = {r.word: r.cnt for r in ops.word_count(ops.file_words(files)).collect()}
    assert want["a"] == 50_002
    assert_same_rows(counts, list(want.items()))


def test_visible_files(spark):
    files = _files(spark, [(1, "a/b.txt", "x"), (2, "_staging/b.txt", "x"), (3, "a/.b.txt", "x"),
                           (4, "a_b/c.txt", "x"), (5, "a/b/_c.txt.gz", "x")])
    assert sorted(r.file_id for r in ops.visible_files(files).collect()) == [1, 4]


def test_tokenize_edges(spark):
    lines = spark.createDataFrame([
        (1, 1, "It's A-OK, it's"), (1, 2, "--x__y 42"), (1, 3, "Café über"), (1, 4, "你好 world"),
        (1, 5, ""), (1, 6, None), (1, 7, "İx Kelvin"),
    ], "file_id bigint, line_no bigint, line string")
    got = ops.tokenize(lines)
    assert_same_rows(got, [
        (1, 1, 1, "it"), (1, 1, 2, "s"), (1, 1, 3, "a"), (1, 1, 4, "ok"), (1, 1, 5, "it"), (1, 1, 6, "s"),
        (1, 2, 1, "x__y"), (1, 2, 2, "42"), (1, 3, 1, "caf"), (1, 3, 2, "ber"), (1, 4, 1, "world"),
        (1, 7, 1, "i"), (1, 7, 2, "x"), (1, 7, 3, "kelvin"),
    ])


def test_count_windows_closed_form(spark):
    counts = spark.createDataFrame([("a", 7), ("b", 2), ("c", 6)], "word string, cnt bigint")
    running = ops.running_word_count(counts, chunk=3)
    assert_same_rows(running, [("a", i) for i in range(1, 8)] + [("b", 1), ("b", 2)]
                     + [("c", i) for i in range(1, 7)])
    windows = ops.windowed_word_count(counts, size=3, slide=2, chunk=2)
    assert_same_rows(windows, [("a", 1, 2), ("a", 2, 3), ("a", 3, 3), ("b", 1, 2),
                               ("c", 1, 2), ("c", 2, 3), ("c", 3, 3)])
    assert ops.windowed_word_count(counts, size=250, slide=150).count() == 0


CASES = [
    ("text_lines", plans.text_lines, plans.TEXT_LINES_SQL),
    ("tokenize_lines", plans.tokenize_lines, plans.TOKENIZE_LINES_SQL),
    ("word_count", plans.word_count, plans.WORD_COUNT_SQL),
    ("running_word_count", plans.running_word_count, plans.RUNNING_WORD_COUNT_SQL),
    ("windowed_word_count", plans.windowed_word_count, plans.WINDOWED_WORD_COUNT_SQL),
    ("render_word_pairs", plans.render_word_pairs, plans.RENDER_WORD_PAIRS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck_rows(sf001, sql, ("text_files",)))


def test_word_count_per_folder(spark, sf001):
    assert_same_rows(plans.word_count_per_folder(spark, sf001),
                     duck_rows(sf001, plans.WORD_COUNT_PER_FOLDER_SQL, ("text_files",)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 40), min_size=1),
       st.integers(1, 9), st.integers(1, 9), st.integers(1, 7))
def test_closed_forms_equal_brute_force(spark, counts, size, slide, chunk):
    df = spark.createDataFrame(list(counts.items()), "word string, cnt bigint")
    running, windows = [], []
    for word, c in counts.items():
        values = [1] * c
        for n in range(1, c + 1):
            running.append((word, n))
            if n % slide == 0:
                windows.append((word, n // slide, sum(values[max(0, n - size):n])))
    assert_same_rows(ops.running_word_count(df, chunk=chunk), running)
    assert_same_rows(ops.windowed_word_count(df, size=size, slide=slide, chunk=chunk), windows)
