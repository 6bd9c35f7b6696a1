"""Sampling a corpus so that its tokens meet target shares of sources, languages and topics.

Documents fall into cells of source, language and topic. Iterative proportional fitting scales the
cells' token weights to each target marginal in turn until all three hold. The ratio of a cell's
fitted weight to its tokens, scaled to the wanted sample size, is the chance to keep a document.

Every level has a target of its own, however many sources a corpus has: the cells stay a distributed
table, and the driver sees one sum for each pair of a language and a topic.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, whole_text
from runnel.sources.tables import load_table

REST = "\0rest"
DIMENSIONS = ("source", "lang", "topic")

# Words that place a text in a topic; the first topic with one of them wins.
TOPICS = {
    "legal": "licensed under|license|copyright|warranty|agreement|lizenz|licence|licencia",
    "technical": "token =|password=|api key|function|server|http",
    "contact": "@|phone|telefon|address",
}


def topic_of(text: Column) -> Column:
    """The topic whose words a text holds, or `general`."""
    lower = F.lower(text)
    holds = lambda words: reduce(lambda a, b: a | b, [F.contains(lower, F.lit(w)) for w in words.split("|")])
    found = F.when(F.lit(False), "")
    for topic, words in TOPICS.items():
        found = found.when(holds(words), topic)
    return found.otherwise("general")


def token_count(text: Column) -> Column:
    """Words parted by spaces or line breaks, one at least: what a document weighs."""
    gaps = F.length(text) - F.length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))
    return (gaps + 1).cast("double")


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares (`level`, `target`) that flatten a dimension: token shares to a power under 1."""
    sizes = cells.groupBy(F.col(dimension).alias("level")).agg(F.sum("tokens").alias("n"))
    return sizes.select("level", F.pow("n", F.lit(power)).alias("target"))


def fit_rates(cells: DataFrame, sample: float, stages: Stages, rounds: int = 12) -> DataFrame:
    """Adds `rate`, the chance to keep a document, to cells with `tokens` and `<dimension>_target`.

    Targets are relative weights per level. `sample` is the wanted share of all tokens; a cell that
    would need more than all its documents keeps all of them and the others make up for it.
    """
    spark = cells.sparkSession
    least = cells.agg(*[F.min(f"{d}_target").alias(d) for d in DIMENSIONS]).first()
    cells = stages.keep(cells.withColumns({f"{d}_target": F.coalesce(f"{d}_target", F.lit(least[d]), F.lit(1.0)) for d in DIMENSIONS}), "cells")

    def by_source(factors: list[tuple]) -> DataFrame:
        """Cells with `factor` and `next`, and `scale`, by which `factor` makes their source meet its target."""
        table = spark.createDataFrame(factors, "_l string, _t string, factor double, next double")
        held = cells.join(F.broadcast(table), (F.col("lang") == F.col("_l")) & (F.col("topic") == F.col("_t"))).drop("_l", "_t")
        sums = held.groupBy(F.col("source").alias("_s")).agg(F.sum(F.col("tokens") * F.col("factor")).alias("level"))
        return held.join(sums, F.col("source") == F.col("_s")).withColumn("scale", F.col("source_target") / F.col("level"))

    # A cell's weight is its tokens times a factor of its source and one of its language and topic.
    pairs = cells.groupBy("lang", "topic").agg(F.first("lang_target").alias("of_lang"), F.first("topic_target").alias("of_topic")).collect()
    targets = {(r.lang, r.topic): (r.of_lang, r.of_topic) for r in pairs}
    factors = [(*pair, 1.0, 1.0) for pair in targets]
    for _ in range(rounds):
        factors = [(lang, topic, after, after) for lang, topic, _, after in factors]
        sums = by_source(factors).groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("scale") * F.col("factor")).alias("n")).collect()
        weight = {(r.lang, r.topic): r.n for r in sums}
        change = dict.fromkeys(weight, 1.0)
        for side in (0, 1):
            level = Counter()
            for pair, n in weight.items():
                level[pair[side]] += n * change[pair]
            change = {pair: x * targets[pair][side] / level[pair[side]] for pair, x in change.items()}
        factors = [(lang, topic, factor, factor * change[lang, topic]) for lang, topic, factor, _ in factors]
    fitted = stages.keep(by_source(factors).withColumn("rate", F.col("scale") * F.col("next")).select(*cells.columns, "rate"), "fitted")

    # Cells that need all their documents are set apart until the others make up the rest.
    total, free = fitted.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("rate"))).first()
    whole, scale = 0.0, 1.0
    while free:
        scale = (sample * total - whole) / free
        full = F.col("rate") * scale >= 1
        before = whole
        whole, free = fitted.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0.0)), F.sum(F.when(~full, F.col("tokens") * F.col("rate")))).first()
        if whole == before:
            break
    return fitted.withColumn("rate", F.least(F.col("rate") * scale, F.lit(1.0)))


def sample_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", power: float = 0.7,
                      sample: float = 0.5, targets: dict[str, dict[str, float]] | None = None, seed: int = 7) -> DataFrame:
    """A sample of the documents whose tokens meet the target shares, with a column `_mix` added.

    `targets` gives relative weights per level of `source`, `lang` or `topic`; dimensions it leaves
    out are flattened by `power`. Levels without a target share the smallest one. `_mix` holds the
    document's `source`, `lang` and `topic` level, `tokens` and `rate`. A document's draw follows from
    its id and text alone, so a rerun keeps the same ones and repeated rows go together. Null sources
    and languages form a level of their own; null texts weigh one token; an empty table stays empty.
    """
    spark = docs.sparkSession
    text = whole_text(text_col)
    level = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")) if name in docs.columns else F.lit("")
    placed = docs.select(F.struct("*").alias("row"), F.struct(
        level("source").alias("source"), level("lang").alias("lang"), topic_of(text).alias("topic"), token_count(text).alias("tokens")).alias("_cell"))
    stages = Stages(spark, "mixing")
    counted = stages.keep(placed.groupBy("_cell.source", "_cell.lang", "_cell.topic").agg(F.sum("_cell.tokens").alias("tokens")), "counts")
    cells = counted.select("*", *[F.col(d).alias(f"_{d}") for d in DIMENSIONS])
    for d in DIMENSIONS:
        given = (targets or {}).get(d)
        known = spark.createDataFrame(list(given.items()), "level string, target double") if given else tempered_targets(counted, d, power)
        cells = _with_target(cells, known, d)
    rates = stages.keep(fit_rates(cells, sample, stages).select(*[f"_{d}" for d in DIMENSIONS], F.col("rate").alias("_rate")), "rates")
    # Spark broadcasts the rates while they are under its threshold and shuffles beyond.
    placed = placed.join(rates, reduce(lambda a, b: a & b, [F.col(f"_cell.{d}") == F.col(f"_{d}") for d in DIMENSIONS]))
    own = F.xxhash64(F.lit(seed), F.col("row")[id_col], F.coalesce(F.col("row")[text_col], F.lit("")))
    draw = F.pmod(own, F.lit(1 << 53)) / F.lit(float(1 << 53))
    mix = F.struct("_cell.source", "_cell.lang", "_cell.topic", "_cell.tokens", F.col("_rate").alias("rate")).alias("_mix")
    return placed.where(draw < F.col("_rate")).select("row.*", mix)


def _with_target(cells: DataFrame, targets: DataFrame, dimension: str) -> DataFrame:
    """Cells with the dimension's target; levels without one become the level `REST`, without a target."""
    known = targets.select(F.col("level").alias(dimension), F.col("target").alias(f"{dimension}_target"))
    joined = cells.join(known, dimension, "left")
    return joined.withColumn(dimension, F.when(F.col(f"{dimension}_target").isNull(), REST).otherwise(F.col(dimension)))


def mixed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a sample with flattened shares of sources, languages and topics."""
    return sample_to_targets(load_table(spark, tables_dir, "documents")).select("doc_id", "_mix.*")
