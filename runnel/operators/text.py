"""Text operators over a DataFrame of files.

A files DataFrame has one row per file with at least `file_id`, `rel_path` and `content` (the whole
decoded text). It comes from the `text_files` table or from `runnel.sources.files`, which reads
watched folders. Lines end at "\\r\\n", "\\n" or "\\r"; a final ending adds no line.

Tokens are the lower-cased line cut at every character outside ASCII a-z, 0-9 and "_", empty pieces
dropped. Line endings are such characters, so per-word counts can be taken from the whole text
without splitting it into lines first, which saves one array per line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.text import ANY_LINE_BREAK, NON_WORD, is_visible, lines_of, word_pieces
from runnel.operators.expand import DEFAULT_CHUNK, expand_range


def visible_files(files: DataFrame, rel_path: str = "rel_path") -> DataFrame:
    """Files whose relative path has no component starting with "." or "_"."""
    return files.where(is_visible(rel_path))


def split_lines(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id",),
                breaks: str = ANY_LINE_BREAK) -> DataFrame:
    """One row per line: the `keep` columns, `line_no` (1-based within its file) and `line`.

    Empty text gives no rows; an empty line between two endings is a row with line ''. Text is kept
    exactly as it is.
    """
    # The array is built in a projection so the text is split once, not once per use in the CASE.
    arrays = files.select(*keep, lines_of(content, breaks).alias("_lines"))
    exploded = arrays.select(*keep, F.posexplode("_lines").alias("_pos", "line"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """One row per token: the `keep` columns, `pos` (1-based among the line's tokens) and `word`.

    Splitting yields an empty piece only at the very start or end of a line, so a token's place is
    its array index, less one when the line starts with a separator.
    """
    # The text is split inside the generator: of an array made before it, Spark checks the size first, which
    # splits each line a second time. What else is needed is found before, or it would run for every token.
    lowered = lines.select(*keep, F.lower(line).alias("_text"))
    flagged = lowered.select(*keep, "_text", F.col("_text").rlike(f"^{NON_WORD}").cast("int").alias("_lead"))
    pieces = flagged.select(*keep, "_lead", F.posexplode(F.split("_text", NON_WORD, -1)).alias("_pos", "word"))
    return pieces.where(F.col("word") != "").select(
        *keep, (F.col("_pos") + 1 - F.col("_lead")).cast("int").alias("pos"), "word")


def file_words(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per token of the files, as column `word`, without line or place information."""
    return files.select(F.explode(word_pieces(content)).alias("word")).where(F.col("word") != "")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pc.split_pattern_regex(batch.column(0), NON_WORD).flatten()
        counts = words.filter(pc.not_equal(words, "")).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "cnt"])


def partial_word_counts(files: DataFrame, content: str = "content") -> DataFrame:
    """(word, cnt): the words of `file_words`, counted per stretch of text; a word's rows add up to its count.

    Streams, where Spark counts nothing ahead of the state, have far fewer rows to shuffle this way, and no
    row is made for a token.
    """
    return files.select(F.lower(content)).mapInArrow(_occurrences, "word string, cnt long")


def word_count(words: DataFrame) -> DataFrame:
    """(word, cnt): the number of tokens of each word.

    The aggregate is partial on the map side, so a very frequent word costs one row per task in the
    shuffle, not one per token.
    """
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(counts: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """(word, cnt) for every token: cnt = how many tokens of the word came up to and including it.

    Every token adds 1, so a word with total c has running counts exactly 1..c in any arrival
    order; they are generated from the totals instead of sorting the tokens.
    """
    return expand_range(counts, ["word"], "cnt", "cnt", chunk=chunk)


def windowed_word_count(counts: DataFrame, size: int = 250, slide: int = 150,
                        chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """(word, firing, cnt) of a per-word sliding count window over tokens of value 1.

    A word fires at its n-th token when n is a multiple of `slide` and sums its last min(n, size)
    values, so firing k has cnt = min(k * slide, size); a word with c tokens fires c div slide
    times and nothing is flushed at the end.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    firings = expand_range(counts, ["word"], F.floor(F.col("cnt") / slide), "firing", chunk=chunk)
    return firings.select("word", "firing",
                          F.least(F.col("firing") * slide, F.lit(size)).cast("long").alias("cnt"))


def further_counts(additions: DataFrame) -> DataFrame:
    """(word, cnt) for every token of a micro-batch, from each word's tokens `before` and `added` in it."""
    each = expand_range(additions, ["word", "before"], "added", "i")
    return each.select("word", (F.col("before") + F.col("i")).alias("cnt"))


def further_windows(additions: DataFrame, size: int = 250, slide: int = 150) -> DataFrame:
    """(word, firing, cnt) as `windowed_word_count` gives, for the firings that fall in a micro-batch."""
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be positive")
    due = additions.withColumn("done", F.floor(F.col("before") / slide))
    fired = expand_range(due, ["word", "done"], F.floor((F.col("before") + F.col("added")) / slide) - F.col("done"), "i")
    firing = F.col("done") + F.col("i")
    return fired.select("word", firing.alias("firing"), F.least(firing * slide, F.lit(size)).cast("long").alias("cnt"))
