"""Reports over the words of watched files: keywords per file, words that trend by day, standing phrases.

Each query is a function of (spark, tables_dir) over the visible files of the `text_files` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.text import word_pieces
from runnel.functions.times import utc_date
from runnel.operators import phrases
from runnel.operators.text import split_lines, visible_files
from runnel.plans.text import TOKENIZE_LINES_SQL, VISIBLE_FILES_SQL
from runnel.sources.tables import load_table


def _counts(spark: SparkSession, tables_dir: str, group: str) -> DataFrame:
    """(group, word, cnt): tokens per word and group of files."""
    files = visible_files(load_table(spark, tables_dir, "text_files")).withColumn("day", utc_date("modified_at"))
    words = files.select(group, F.explode(word_pieces("content")).alias("word")).where("word <> ''")
    return words.groupBy(group, "word").agg(F.count("*").alias("cnt"))


def _top(scored: DataFrame, group: str, score: str, places: int) -> DataFrame:
    """The rows with the highest positive scores of each group, ranked from 1; ties by word."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc(score), "word"))
    return scored.where(F.col(score) > 0).withColumn("rank", rank).where(F.col("rank") <= places)


def file_keywords(spark: SparkSession, tables_dir: str, places: int = 10) -> DataFrame:
    """(file_id, rank, word, cnt, weight): the words that set each file apart from the others.

    A word weighs its count times the logarithm of how many files there are for each one with it.
    """
    counts = _counts(spark, tables_dir, "file_id")
    files = counts.agg(F.count_distinct("file_id").alias("n")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("df"))
    weight = F.round(F.col("cnt") * F.log(files / F.col("df")), 6)
    return _top(counts.join(spread, "word").withColumn("weight", weight), "file_id", "weight", places).select(
        "file_id", "rank", "word", "cnt", "weight")


def trending_words(spark: SparkSession, tables_dir: str, places: int = 10, days: int = 7) -> DataFrame:
    """(day, rank, word, cnt, prev_cnt, rise): words whose share rose most against the `days` before.

    A file's words belong to the UTC date of its last change. Days after `days` without any word are
    left out, as there is nothing to compare them with.
    """
    counts = _counts(spark, tables_dir, "day")
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("total"))
    # Each day's total counts towards the days that follow it.
    later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day")
    before = totals.select(later, "total").groupBy("day").agg(F.sum("total").alias("prev_total"))
    lately = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counts = counts.withColumn("prev_cnt", F.coalesce(F.sum("cnt").over(lately), F.lit(0)))
    rise = F.round(F.col("cnt") / F.col("total") - F.col("prev_cnt") / F.col("prev_total"), 9)
    scored = counts.join(totals.join(before, "day"), "day").withColumn("rise", rise)
    return _top(scored, "day", "rise", places).select("day", "rank", "word", "cnt", "prev_cnt", "rise")


def common_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """(first, second, cnt, score): neighbouring words that occur together far more often than by chance."""
    lines = split_lines(visible_files(load_table(spark, tables_dir, "text_files")))
    return phrases.common_phrases(phrases.neighbouring_words(lines), min_count, min_score)


# Reference SQL (DuckDB).
_TOKENS_SQL = f"""
SELECT file_id, CAST(modified_at AS DATE) AS day, word FROM (
  SELECT *, unnest(regexp_split_to_array(lower(replace(content, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM ({VISIBLE_FILES_SQL})) WHERE word <> ''"""

FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT file_id, word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY ALL),
w AS (SELECT *, round(cnt * ln((SELECT count(DISTINCT file_id) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS weight FROM c)
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY weight DESC, word) AS INTEGER) AS rank, word, cnt, weight
FROM w WHERE weight > 0 QUALIFY rank <= 10"""

TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT day, word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY ALL),
t AS (SELECT day, sum(cnt) AS total FROM c GROUP BY day),
b AS (SELECT t.day, t.total, sum(p.total) AS prev_total
      FROM t JOIN t p ON p.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY ALL),
r AS (SELECT c.day, c.word, c.cnt, CAST(coalesce(sum(p.cnt), 0) AS BIGINT) AS prev_cnt
      FROM c LEFT JOIN c p ON p.word = c.word AND p.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY ALL),
s AS (SELECT r.*, round(cnt / total - prev_cnt / prev_total, 9) AS rise FROM r JOIN b USING (day))
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank, word, cnt, prev_cnt, rise
FROM s WHERE rise > 0 QUALIFY rank <= 10"""

COMMON_PHRASES_SQL = f"""
WITH t AS (SELECT word AS first, lead(word) OVER (PARTITION BY file_id, line_no ORDER BY pos) AS second FROM ({TOKENIZE_LINES_SQL})),
c AS (SELECT first, second, count(*) AS cnt FROM t WHERE second IS NOT NULL GROUP BY ALL),
m AS (SELECT *, CAST(sum(cnt) OVER (PARTITION BY first) AS DOUBLE) AS a, CAST(sum(cnt) OVER (PARTITION BY second) AS DOUBLE) AS b,
             CAST(sum(cnt) OVER () AS DOUBLE) AS n FROM c),
s AS (SELECT first, second, cnt, a, b, n, 2 * (
        cnt * ln(cnt * n / (a * b))
        + CASE WHEN a > cnt THEN (a - cnt) * ln((a - cnt) * n / (a * (n - b))) ELSE 0 END
        + CASE WHEN b > cnt THEN (b - cnt) * ln((b - cnt) * n / ((n - a) * b)) ELSE 0 END
        + CASE WHEN n - a - b + cnt > 0 THEN (n - a - b + cnt) * ln((n - a - b + cnt) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
      FROM m WHERE cnt >= 5 AND cnt > a * b / n)
SELECT first, second, cnt, score FROM s WHERE score >= 10.83"""
