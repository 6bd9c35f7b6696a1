"""Standing phrases: neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.text import word_pieces


def neighbouring_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """(first, second) for each word of a line that another one follows."""
    words = lines.select(F.filter(word_pieces(line), lambda w: w != "").alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second"))
    return words.select(F.inline(pairs).alias("first", "second"))


def common_phrases(pairs: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """(first, second, cnt, score) of the pairs seen at least `min_count` times and more often than by chance.

    The score is the log-likelihood ratio of the table "begins with first" by "ends with second". 10.83 is
    what one pair in a thousand reaches by chance. All totals come from the counts per pair, so the words
    themselves are shuffled once, counted beforehand in each task.
    """
    # Said once here, as joins would add it to some uses of the counts only, which then could not share a shuffle.
    counts = pairs.where("first is not null and second is not null").groupBy("first", "second").agg(F.count("*").alias("cnt"))
    ends = counts.groupBy("second").agg(F.sum("cnt").cast("double").alias("b"))
    total = counts.agg(F.sum("cnt").cast("double").alias("n"))
    begins = counts.groupBy("first").agg(F.sum("cnt").cast("double").alias("a")).withColumn("n", total.scalar())
    found = counts.where(F.col("cnt") >= min_count).join(begins, "first").join(ends, "second")
    cnt, a, b, n = (F.col(c) for c in ("cnt", "a", "b", "n"))
    cells = ((cnt, a, b), (a - cnt, a, n - b), (b - cnt, n - a, b), (n - a - b + cnt, n - a, n - b))
    score = 2 * sum(F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0) for seen, row, column in cells)
    return (found.where(cnt > a * b / n).withColumn("score", score).where(F.col("score") >= min_score)
            .select("first", "second", "cnt", "score"))
