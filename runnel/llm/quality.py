"""Text quality from compression: does a text shrink more beside good text or beside bad text?

Two zstandard dictionaries are built from labelled text, one per class. Each text is compressed with
both. The difference of the two sizes, over their sum, says which dictionary knows it better; how far
it shrinks at all tells repetition from prose. A logistic fit on other labelled texts turns both into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runnel.llm.common import Stages, whole_text
from runnel.sources.tables import load_table

# Labelled texts taken per class for the dictionaries, and as many again for the calibration.
PER_CLASS = 1000
EXCERPT_CHARS = 300
DICTIONARY_BYTES = 16 << 10
# Documents under this score are rejected.
THRESHOLD = 0.3


class Model(NamedTuple):
    """What scoring needs: the two dictionaries, the weights, and the score of an empty text."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(excerpts: list[bytes]) -> bytes:
    """Trained from many excerpts; a few serve as they are, being too few to train on."""
    if sum(map(len, excerpts)) > 4 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, excerpts).as_bytes()
    return b"".join(excerpts)[:DICTIONARY_BYTES]


def _sizes(good: bytes, bad: bytes):
    """Batches of texts to batches with their size and both compressed sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_compressor(good), _compressor(bad)]
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                data = text.as_buffer()
                rows.append((data.size, *(len(c.compress(data)) for c in known)))
            sizes = np.array(rows, np.int64).reshape(-1, 3)
            others = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), *map(pa.array, sizes.T)],
                                             [*(batch.schema.names[i] for i in others), "n", "by_good", "by_bad"])

    return run


def _features(n, by_good, by_bad, log) -> list:
    """Of numpy arrays or columns alike."""
    leaning = (by_bad - by_good) / (by_bad + by_good) * 10
    shrunk = log((by_bad + by_good) / (n * 2 + 2))
    length = log(n + 1) / 5
    return [leaning, shrunk, shrunk * shrunk, leaning * shrunk, length, length * shrunk]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return w


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float | None]:
    """Up to `2 * PER_CLASS` distinct texts of each class with their `label`, and the share of label 1 among all.

    Only ids and hashes are joined and sorted; the texts are fetched for the chosen ones alone.
    """
    keys = docs.where("text <> ''").select("doc_id", F.xxhash64("text").alias("key"))
    texts = keys.join(labels.where("label in (0, 1)"), "doc_id").groupBy("key").agg(
        F.min("label").alias("label"), F.max("label").alias("other"), F.min("doc_id").alias("doc_id")).where("label = other")
    stages = Stages(docs.sparkSession, "quality")
    texts = stages.keep(texts.select("doc_id", "key", F.col("label").cast("int").alias("label")), "labelled")
    chosen = [texts.where(F.col("label") == label).orderBy("key").limit(2 * PER_CLASS) for label in (1, 0)]
    # At most `4 * PER_CLASS` rows of three numbers.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]).withColumnRenamed("doc_id", "id"))
    found = docs.join(chosen, (F.col("doc_id") == F.col("id")) & (F.xxhash64("text") == F.col("key"))).select("key", "label", "text")
    return stages.keep(found.dropDuplicates(["key"]), "sample"), texts.agg(F.avg("label")).first()[0]


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from documents (`doc_id`, `text`) and labels (`doc_id`, `label` 0 or 1).

    It takes at most `2 * PER_CLASS` distinct texts of each class, in the order of their hashes. Half
    of them give an excerpt each to the dictionaries; the others calibrate. Texts labelled both ways are
    left out. Without texts of both classes every score is the share of label 1, or 0.5 without any label.
    """
    sample, prior = _sample(docs.select("doc_id", "text"), labels)
    sample = sample.withColumn("teach", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2)) == 0)
    middle = F.substring(F.col("text"), (F.length("text") / 3).cast("int") + 1, F.lit(EXCERPT_CHARS))
    taught = sample.where("teach").select("label", middle.alias("text")).collect()
    dictionaries = [_dictionary(sorted(r.text.encode() for r in taught if r.label == label)) for label in (1, 0)]
    rest = sample.where("not teach").select("label", "text")
    rows = sorted(rest.mapInArrow(_sizes(*dictionaries), "label int, n long, by_good long, by_bad long").collect())
    y = np.array([r.label for r in rows], float)
    if not 0 < y.sum() < len(y):
        return Model(*dictionaries, (), 0.5 if prior is None else prior)
    x = np.column_stack(_features(*(np.array([r[i] for r in rows], float) for i in (1, 2, 3)), np.log))
    return Model(*dictionaries, tuple(_logistic(x, y).tolist()), prior)


def _scored(rows: DataFrame, model: Model) -> DataFrame:
    """The columns of `rows` before `text`, and the text's `score`."""
    sizes = [StructField(c, LongType()) for c in ("n", "by_good", "by_bad")]
    found = rows.mapInArrow(_sizes(model.good, model.bad), StructType([*rows.drop("text").schema, *sizes]))
    return found.select(*rows.drop("text").columns, _probability(model).alias("score"))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col` and `score`, 0 to 1.

    Empty and null texts get the share of label 1; repeated rows get equal scores; null ids stay. Texts
    are compressed whole, however long. An empty table gives no rows. Other columns are not read.
    """
    return _scored(docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")), model).withColumnRenamed("id", id_col)


def _probability(model: Model) -> Column:
    if not model.weights:
        return F.lit(model.prior)
    odds = F.lit(model.weights[0])
    for weight, feature in zip(model.weights[1:], _features(F.col("n"), F.col("by_good"), F.col("by_bad"), F.log), strict=True):
        odds = odds + F.lit(weight) * feature
    return F.when(F.col("n") == 0, F.lit(model.prior)).otherwise(1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds)))))


def held_out(id_col: str) -> Column:
    """Documents kept out of training: those whose id's CRC-32 is divisible by 5."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from documents and a table of labels (`doc_id`, `quality`), without the held-out ones."""
    return fit(docs, labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label")))


def reject_bad(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), whole_text("text").alias("text"))
    return _scored(rows, model).where(F.col("score") >= threshold).select("row.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict for each document of the corpus."""
    docs = load_table(spark, tables_dir, "documents")
    scored = score(docs, fit_on_labels(docs, load_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
