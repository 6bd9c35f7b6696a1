"""Cleans a corpus of documents for training in five stages, each written as Parquet for the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm import decontamination, mixing, near_duplicates, quality, repeated_lines
from runnel.llm.common import Stages
from runnel.sources.tables import load_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents that compress like those labelled bad."""
    return quality.reject_bad(docs, quality.fit_on_labels(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that repeat earlier ones; documents of which nothing is left go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    left = cut.where("_lines.removed = 0 or trim(text) <> ''").drop("_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold part of a benchmark item."""
    return decontamination.without_leaks(docs, load_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Samples documents towards flatter shares of sources, languages and topics."""
    return mixing.sample_to_targets(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` of a folder."""
    docs = load_table(spark, tables_dir, "documents")
    stages = Stages(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = stages.keep(stage(spark, docs, tables_dir), f"stage-{i}")
        if i:
            stages.drop(f"stage-{i - 1}")
    return docs
