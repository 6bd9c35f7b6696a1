"""Licence scan: ordered signature rules over canonical text, with overlaps resolved.

A document's text is reduced to lower-case words parted by single spaces. Texts with a licence mark
meet only the rules whose keyword they hold. A detection that lies inside another one of the same or
a stronger level is suppressed, so "released under the mit license" counts once, as a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.common import located, whole_text
from runnel.llm.license_rules import MARKS, Rule, signature_rules
from runnel.sources.tables import load_table

# Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def canonical_words(text: Column) -> Column:
    """Lower-case words of digits, a-z and non-ASCII characters, each between single spaces.

    `lower` also maps letters beyond A-Z. They stay word characters, but for the Kelvin sign, which
    becomes a plain k.
    """
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, n_words: Column, phrase: str) -> Column:
    """How often the phrase stands in canonical text, and its first and last start in words; null without any."""
    parts = F.split(words, f" {phrase}(?= )", -1)
    last = n_words - F.lit(len(phrase.split())) - (_spaces(F.element_at(parts, -1)) - 1)
    return F.when(F.contains(words, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), _spaces(parts[0]).alias("first"), last.alias("last"),
        F.lit(PHRASES.get(phrase, phrase)).alias("label")))


def detections(words: DataFrame, rules: list[Rule]) -> DataFrame:
    """Detections left after suppression: `key`, `label`, `confidence`, `start` and `end` (characters).

    `words` holds `key` and canonical text `words`, one row per key.
    """
    spark = words.sparkSession
    table = spark.createDataFrame(rules, "rule int, level int, label string, keyword string, confidence double, pattern string")
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    held = (words.where(_any_mark(F.col("words")))
            .withColumn("keyword", F.explode(F.filter(keywords, lambda k: F.contains(F.col("words"), k)))))
    # The rules are a fixed list of the library, so sending them to every task is bounded.
    met = held.join(F.broadcast(table), "keyword").where("words rlike pattern")
    spans = located(met, "words", ["key", "rule", "level", "label", "confidence"], ["key", "rule"])
    before = Window.partitionBy("key").orderBy("start", F.desc("end"), "level", "rule").rowsBetween(Window.unboundedPreceding, -1)
    levels = sorted({r.level for r in rules})
    reach = F.coalesce(*[F.when(F.col("level") == k, F.coalesce(F.max(F.when(F.col("level") <= k, F.col("end"))).over(before), F.lit(-1)))
                         for k in levels])
    return spans.withColumn("reach", reach).where("end > reach").select("key", "label", "confidence", "start", "end")


def _any_mark(words: Column) -> Column:
    # One pattern, since a filter pushed to the scan builds the canonical text again for each use.
    return words.rlike("|".join(MARKS))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Licences named in each document.

    Returns one row per input row: `id_col`, `n_words`; `n_base`, `first_word`, `last_word` and
    `base_labels` for the fixed phrases (null words without any); `labels` with those of the rules;
    `score`, the confidence of the surest detection, 0.5 for a phrase alone and 0 for none. Null
    texts are empty; repeated rows give equal rows; null ids stay; other columns are not read.
    """
    words = docs.select(F.col(id_col), canonical_words(whole_text(text_col)).alias("words"))
    n_words = F.when(F.col("words") == "  ", F.lit(0)).otherwise(_spaces(F.col("words")) - 1).cast("long")
    words = words.withColumn("n_words", n_words)
    places = F.filter(F.array(*[phrase_places(F.col("words"), F.col("n_words"), p) for p in PHRASES]), lambda p: p.isNotNull())
    base = words.select(
        id_col, "n_words", F.xxhash64("words").alias("key"), places.alias("places"))
    texts = words.where(_any_mark(F.col("words"))).select(F.xxhash64("words").alias("key"), "words")
    # Copies of a text share their detections; the smallest text of a key is the only one.
    unique = texts.groupBy("key").agg(F.min("words").alias("words"))
    found = (detections(unique, rules or signature_rules()).groupBy("key")
             .agg(F.collect_set("label").alias("found"), F.max("confidence").alias("sure")))
    own = F.array_distinct(F.transform("places", lambda p: p["label"]))
    n_base = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    return base.join(found, "key", "left").select(
        id_col, "n_words", n_base.alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        join(own).alias("base_labels"),
        join(F.array_union(own, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(n_base > 0, 0.5).otherwise(0.0)).alias("score"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document of the corpus."""
    return scan_licenses(load_table(spark, tables_dir, "documents"))
