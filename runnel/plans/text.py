"""Text queries over the `text_files` table, each a function of (spark, tables_dir).

`text_files` holds one row per file found under a watched folder, with its whole decoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.render import tuple_line
from runnel.functions.text import word_pieces
from runnel.operators import text as ops
from runnel.sources.tables import load_table


def _visible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.visible_files(load_table(spark, tables_dir, "text_files"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, line) for every line of every visible file."""
    return ops.split_lines(_visible(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_id, line_no, pos, word) for every token of every visible file."""
    return ops.tokenize(ops.split_lines(_visible(spark, tables_dir)))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, cnt): tokens per word over all visible files."""
    return ops.word_count(ops.file_words(_visible(spark, tables_dir)))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, cnt) per token: the word's running count, as a streaming word count emits it."""
    return ops.running_word_count(word_count(spark, tables_dir))


def windowed_word_count(spark: SparkSession, tables_dir: str, size: int = 250, slide: int = 150) -> DataFrame:
    """(word, firing, cnt): per-word count windows of `size` tokens firing every `slide` tokens."""
    return ops.windowed_word_count(word_count(spark, tables_dir), size=size, slide=slide)


def render_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): '(word,count)' per word."""
    return word_count(spark, tables_dir).select(tuple_line("word", "cnt").alias("line"))


def word_count_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(watched_dir, word, cnt): tokens per word within each watched folder.

    A multi-folder word count answers for all folders at once; this splits the count by folder. It
    aggregates on (folder, word), partially before the shuffle, like the plain word count.
    """
    files = _visible(spark, tables_dir).select("watched_dir", F.explode(word_pieces("content")).alias("word"))
    return (files.where(F.col("word") != "")
            .groupBy("watched_dir", "word").agg(F.count(F.lit(1)).alias("cnt")))


# Reference SQL (DuckDB) for the text queries. DuckDB lower-cases "İ" to a bare "i", where the JVM
# gives "i" plus a combining dot; the replace makes the two agree.
VISIBLE_FILES_SQL = "SELECT * FROM text_files WHERE NOT regexp_matches(rel_path, '(^|/)[._]')"

TOKENS_SQL = f"""
WITH vis AS ({VISIBLE_FILES_SQL})
SELECT word FROM (
  SELECT unnest(regexp_split_to_array(lower(replace(content, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM vis) WHERE word <> ''"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"SELECT word, row_number() OVER (PARTITION BY word) AS cnt FROM ({TOKENS_SQL})"

WINDOWED_WORD_COUNT_SQL = f"""
SELECT word, n // 150 AS firing, least(n, 250) AS cnt
FROM (SELECT word, row_number() OVER (PARTITION BY word) AS n FROM ({TOKENS_SQL})) WHERE n % 150 = 0"""

RENDER_WORD_PAIRS_SQL = f"SELECT '(' || word || ',' || cnt || ')' AS line FROM ({WORD_COUNT_SQL})"

TEXT_LINES_SQL = f"""
WITH vis AS ({VISIBLE_FILES_SQL}),
parts AS (
  SELECT file_id, string_split_regex(content, '\\r\\n|\\n|\\r') AS p FROM vis WHERE content <> ''),
lines AS (
  SELECT file_id, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS l FROM parts)
SELECT file_id, CAST(generate_subscripts(l, 1) AS BIGINT) AS line_no, unnest(l) AS line FROM lines"""

TOKENIZE_LINES_SQL = f"""
WITH lines AS ({TEXT_LINES_SQL}),
pieces AS (
  SELECT file_id, line_no,
         regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+') AS p FROM lines),
toks AS (
  SELECT file_id, line_no, generate_subscripts(p, 1) AS i, unnest(p) AS word,
         CASE WHEN p[1] = '' THEN 1 ELSE 0 END AS lead FROM pieces)
SELECT file_id, line_no, CAST(i - lead AS INTEGER) AS pos, word FROM toks WHERE word <> ''"""

WORD_COUNT_PER_FOLDER_SQL = f"""
WITH vis AS ({VISIBLE_FILES_SQL}),
tok AS (
  SELECT watched_dir,
         unnest(regexp_split_to_array(lower(replace(content, 'İ', 'i' || chr(775))), '[^a-z0-9_]+')) AS word
  FROM vis)
SELECT watched_dir, word, count(*) AS cnt FROM tok WHERE word <> '' GROUP BY watched_dir, word"""
