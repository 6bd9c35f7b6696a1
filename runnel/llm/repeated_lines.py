"""Removal of lines that repeat an earlier line, up to one edited letter.

The deletion neighbourhood of a line holds the line and every version of it with one letter taken out.
Two lines are within one edit when their neighbourhoods meet: both without the letter at the same place
(one was replaced), or one whole and the other without a letter (one was added). Variants are hashed and
meet in aggregates that keep the earliest line; the edit distance of each line to that one is then verified.

Only lines that share half of their text with another line get their variants listed: one edit leaves the
first or the last half as it was, so no near line is lost by that.

Short lines are compared as a whole only, since one letter is much of what they say, and lines with other
digits never count as near. In scripts written without spaces each character counts as half a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import Stages, likely, whole_text
from runnel.llm.fingerprints import Fingerprints
from runnel.sources.tables import load_table

# Shorter lines are removed only if they equal an earlier one.
MIN_WORDS = 5
# Lines under both bounds, such as a brace or the last word of a paragraph, repeat by chance and stay.
REPEAT_WORDS, REPEAT_LETTERS = 3, 12
# Chinese, Japanese, Thai, Lao, Burmese and Khmer.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Variants are made at once for lines of about so many letters in all.
_LETTERS = 1 << 18


def normal(line: str) -> str:
    """The line in lower case with single spaces."""
    return " ".join(line.lower().split())


def _words(line: str) -> float:
    """How many words a normal line is long, with two characters of a script without spaces for one."""
    unspaced = 0 if line.isascii() else len(UNSPACED.findall(line))
    return line.count(" ") + 1 - bool(unspaced) + unspaced / 2 if line else 0


def _halves(line: str) -> list[int]:
    """Hashes of the line's first and last half. Of two lines one edit apart, one half of either is the same.

    A line also gives the halves of lines that are shorter by one.
    """
    sizes = {len(line) // 2, (len(line) - 1) // 2}
    return [xxhash.xxh64_intdigest(part, seed) for n in sizes for seed, part in enumerate((line[:n], line[len(line) - n:]), n << 1)]


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)


def _seen(min_words: int):
    """Texts to the lines in them that count, by hash; those long enough to be near another give their halves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, places, hashes, halves = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for place, line in enumerate(map(normal, text.split("\n"))):
                    words = _words(line)
                    if words >= min(min_words, REPEAT_WORDS) or sum(map(str.isalnum, line)) >= REPEAT_LETTERS:
                        owner.append(i)
                        places.append(place)
                        hashes.append(xxhash.xxh64_intdigest(line))
                        halves.append(_signed(_halves(line)) if words >= min_words else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(owner, pa.int64())) for c in ("id", "key")), pa.array(places, pa.int32()),
                 pa.array(_signed(hashes)), pa.array(halves, pa.list_(pa.int64()))], ["id", "key", "no", "line", "halves"])
    return run


def _normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([normal(t) for t in batch.column("text").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("line"), texts, batch.column("rank")], ["line", "text", "rank"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (`text`, `rank`) to their variants; `gone` is the place of the missing letter, or -1.

    Lines with other digits say something else, however alike, so the digits are part of each variant.
    """
    prints = Fingerprints()
    for batch in batches:
        letters = np.cumsum([0, *pc.utf8_length(batch.column("text")).to_pylist()])
        # Each cut falls where another `_LETTERS` are full.
        cuts = [0, *(np.flatnonzero(np.diff(letters // _LETTERS)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            texts = part.column("text").to_pylist()
            if not texts:
                continue
            digits = np.array([xxhash.xxh64_intdigest("".join(filter(str.isdigit, t))) for t in texts], np.uint64)
            size = np.array([len(t) for t in texts])
            end = np.cumsum(size)
            begin = end - size
            prints.load(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
            owner = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(owner))
            lines = np.concatenate([np.arange(len(size)), owner])
            hashes = np.concatenate([prints.of(begin, end), prints.without(begin[owner], end[owner], at)]) ^ digits[lines]
            gone = np.concatenate([np.full(len(size), -1), at - begin[owner]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(gone, pa.int32()), part.column("rank").take(pa.array(lines))], ["variant", "gone", "rank"])


def _near_earlier(lines: DataFrame, stages: Stages) -> DataFrame:
    """Hashes (`line`) of those lines (`line`, `text`, `rank`) that are one edit from one of a smaller rank.

    There are as many variants as letters, so they are shuffled once, by their hash, and carry little else.
    """
    variants = lines.mapInArrow(_variants, "variant long, gone int, rank long").repartition("variant")
    by_place = Window.partitionBy("variant").orderBy("gone")
    same, every = by_place.rangeBetween(Window.currentRow, Window.currentRow), by_place.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole, cut = F.col("gone") < 0, F.col("gone") >= 0
    rivals = variants.select("rank", F.when(cut, F.min("rank").over(same)).alias("replaced"),
                             F.when(cut, F.min(F.when(whole, F.col("rank"))).over(every)).alias("longer"),
                             F.when(whole, F.min(F.when(cut, F.col("rank"))).over(every)).alias("shorter"))
    pairs = rivals.where("least(replaced, longer, shorter) < rank").select("rank", F.explode(F.array("replaced", "longer", "shorter")).alias("other"))
    pairs = stages.keep(pairs.where("other < rank").distinct(), "pairs")
    both = pairs.join(lines, "rank").join(lines.select(F.col("rank").alias("other"), F.col("text").alias("earlier")), "other")
    return both.where(F.levenshtein("text", "earlier", 1) >= 0).select("line").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with each line gone that equals an earlier line or is one edited letter from it.

    Lines are parted by line feeds; words by white space, compared in lower case. Earlier means a
    smaller id, then a smaller line number; copies of a line inside one document count. Lines under
    `min_words` words go only if they equal an earlier line, and stay if they have under `REPEAT_WORDS`
    words and under `REPEAT_LETTERS` letters or digits. All columns stay, and `_lines` is added: `total`
    and `removed`. Null and empty texts stay as they are. Repeated rows (equal id and text) are treated
    alike: what one keeps, the other keeps. Null ids come first.
    """
    stages = Stages(docs.sparkSession, "repeated-lines")
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.mapInArrow(_seen(min_words), f"id {kind}, key long, no int, line long, halves array<long>")
    seen = stages.keep(lines.select("line", F.struct("id", "key", "no").alias("place"), "halves"), "seen")
    first = stages.keep(seen.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")), "first")
    halves = first.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    close = halves.join(shared, "half", "left_semi").select("line").distinct()
    asked = stages.keep(first.join(close, "line", "left_semi").select("line", "first"), "asked")
    # Ids rise along the sorted partitions, so one number says which line is earlier.
    asked = stages.keep(asked.orderBy("first").withColumn("rank", F.monotonically_increasing_id()), "ranked")
    # Each line is read where it first stands, so its text comes once and only for the asked lines.
    split = texts.select("id", "key", F.posexplode(F.split("text", "\n", -1)).alias("no", "text"))
    split = likely(split, [F.col(c) for c in ("id", "key", "no")], asked, [F.col("first")[c] for c in ("id", "key", "no")])
    here = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")) & (F.col("no") == F.col("first.no"))
    # Of repeated rows the same line comes several times.
    found = split.join(asked, here).select("line", "text", "rank").dropDuplicates(["line"])
    found = stages.keep(found.mapInArrow(_normal, found.schema), "found")
    near = stages.keep(_near_earlier(found, stages), "near")

    spare = first.join(near.withColumn("near", F.lit(True)), "line", "left").where("near or n > 1").select("line", "first", "near")
    gone = (seen.select("line", "place").join(spare, "line").where("near or place <> first")
            .groupBy("place.id", "place.key").agg(F.collect_set("place.no").alias("_gone")))
    gone = stages.keep(gone.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "_gone"), "gone")
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("key"))
    joined = packed.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left").select(
        "row", "_gone", F.split(F.col("row")[text_col], "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("row")[text_col]).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    counts = F.struct(F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("total"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("removed"))
    return joined.select(*[(kept if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns], counts.alias("_lines"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document of the corpus without its repeated lines, and how many there were."""
    return remove_repeated_lines(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", F.col("_lines.total").alias("n_lines"), F.col("_lines.removed").alias("n_removed"))
