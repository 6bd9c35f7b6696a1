"""Benchmark leaks in a corpus, re-parameterised questions included.

Words are reduced to a template: numbers, units and names become typed placeholders. Every window of
`WINDOW` template words of a document is hashed and joined with those of the benchmark. The hash
also covers which slots of the window hold equal values, so "3 and 3 make 6" matches "5 and 5 make
10" but not "3 and 4 make 7". Case, punctuation and line breaks play no part. Items shorter than a
window are one window of their own length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, whole_text
from runnel.sources.tables import load_table

WINDOW = 10
# Shorter items are everyday phrases and not searched.
LEAST_WORDS = 5
# Templates with fewer literal words fit any table of numbers, so such windows must match word by word.
LEAST_LITERAL = 5

UNITS = """mm cm km kg mg lb lbs oz ml cl mph kmh hz khz mhz ghz kb mb gb tb kw kwh mw px pt
meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches foot feet yard yards
gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes liter liters litre litres gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros yen rupees percent degrees celsius fahrenheit""".split()

NAMES = """james john robert michael william david richard joseph thomas charles christopher daniel matthew anthony
donald steven paul andrew joshua kenneth kevin brian george edward jason jeffrey ryan jacob gary nicholas eric jonathan
mary patricia jennifer linda elizabeth barbara susan jessica sarah karen nancy lisa betty margaret sandra ashley kimberly
emily donna michelle carol amanda melissa deborah stephanie rebecca laura helen sharon cynthia anna emma olivia sophia
peter henry alice bob tom jim tim sam ben jack lucy kate jane julia maria ahmed ali fatima omar wei li mei ravi priya
hans klaus jürgen pierre jean marie luc carlos juan pedro sofia diego marco giulia ivan olga natasha yuki kenji""".split()


def _template(word: Column) -> Column:
    return (F.when(word.rlike(r"^\p{Nd}"), "<number>").when(word.isin(UNITS), "<unit>")
            .when(word.isin(NAMES), "<name>").otherwise(word))


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+"), lambda w: w != "")


def windows(texts: DataFrame, keep: list[str], text: str, size: int = WINDOW) -> DataFrame:
    """The template windows of `size` words of each text as rows (`keep`, `window`), `window` being a hash."""
    split = texts.select(*keep, _words(text).alias("words")).where(F.size("words") >= size)
    typed = split.withColumn("typed", F.transform("words", _template))
    slots = F.zip_with("words", "typed", lambda w, t: F.when(w != t, w))
    typed = typed.select(*keep, F.transform("typed", lambda w: F.xxhash64(w)).alias("ids"), "words", F.when(F.exists(slots, lambda s: s.isNotNull()), slots).alias("slots"))

    def window(i: Column) -> Column:
        held = F.slice("slots", i, size)
        places = F.transform(held, lambda s: F.array_position(held, s))
        literal = F.size(F.filter(held, lambda s: s.isNull())) >= LEAST_LITERAL
        plain = F.xxhash64(F.slice("ids", i, size))
        exact = F.xxhash64(F.slice("words", i, size), F.lit("word by word"))
        return F.when(F.col("slots").isNull(), plain).when(literal, F.xxhash64(plain, F.array_join(places, " "))).otherwise(exact)

    starts = F.sequence(F.lit(1), F.size("ids") - size + 1)
    return typed.select(*keep, F.explode(F.transform(starts, window)).alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold part of a benchmark item (`item_id`, `text`).

    Returns one row per document and item: `id_col`, `text_key` (hash of the document's text),
    `item_id`, `n_windows` (distinct shared windows) and `share` (of the item's windows). Null texts,
    items under `LEAST_WORDS` words and texts shorter than an item's window share nothing; repeated rows
    count once; null ids stay; empty tables give no rows. Texts are searched whole, however long. Other
    columns are not read.
    """
    length = F.size(_words("text"))
    short = [r.n for r in benchmark.select(length.alias("n")).where(F.col("n").between(LEAST_WORDS, WINDOW - 1)).distinct().collect()]
    asked = reduce(DataFrame.unionByName, [windows(benchmark, ["item_id"], "text"), *(
        windows(benchmark.where(length == n), ["item_id"], "text", n) for n in short)])
    items = Stages(docs.sparkSession, "decontamination").keep(asked.distinct().withColumnRenamed("window", "asked"), "items")
    texts = docs.select(id_col, F.xxhash64(whole_text(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    # Spark broadcasts the items' windows while they are under its threshold and shuffles beyond.
    held = reduce(DataFrame.unionByName, [windows(texts, [id_col, "text_key"], "text", n) for n in (WINDOW, *short)])
    shared = held.join(items, F.col("window") == F.col("asked"))
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_item"))
    return (shared.groupBy(id_col, "text_key", "item_id").agg(F.countDistinct("window").alias("n_windows"))
            .withColumn("item", F.xxhash64("item_id")).join(sizes.select(F.xxhash64("item_id").alias("item"), "n_item"), "item")
            .select(id_col, "text_key", "item_id", "n_windows", (F.col("n_windows") / F.col("n_item")).alias("share")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no part of a benchmark item, with all their columns."""
    leaked = find_leaks(docs, benchmark, id_col, text_col).select("text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(whole_text(text_col)).alias("key"))
    return rows.join(leaked, F.col("key") == F.col("text_key"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the corpus that hold part of a benchmark item, and how much of it."""
    found = find_leaks(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows", "share")
