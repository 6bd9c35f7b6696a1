"""Whitening of embeddings, with equal vectors grouped first.

Corpora repeat: templates and copies give the same vector many times. Equal vectors are grouped, and
each group enters the fit with its number of rows or once, as the caller wants. The weighted mean and
covariance come from one matrix product per task over the centred vectors. Each distinct vector is
projected once, and its rows look the result up.

Vectors are whole numbers, so sums and distances from the mean are exact; `on_grid` makes them from
fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, look_up
from runnel.sources.tables import load_table

COMPONENTS = 16
# Components with a smaller share of the largest one's variance are rounding errors.
LEAST_SHARE = 1e-12


class Moments(NamedTuple):
    """Total weight, weighted sum per dimension and covariance of a table of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def finite(vector: str) -> Column:
    """Whether the vector is there and holds only finite numbers."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def on_grid(vector: str, steps: int, offset: int = 0) -> Column:
    """The vector in whole steps of 1 / `steps`, rounded down, plus `offset`."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(offset).cast("long"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0
    for batch in batches:
        if batch.num_rows:
            weight = batch.column("weight").to_numpy()
            n, sums = n + int(weight.sum()), sums + weight @ _matrix(batch)
    if n:
        yield pa.RecordBatch.from_pydict({"place": np.arange(-1, len(sums)), "total": np.concatenate([[n], sums])})


def _products(n: int, sums: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = (n * _matrix(batch) - sums) / n
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})
    return run


def _added(parts: DataFrame) -> np.ndarray:
    """Sums of the tasks' parts, by place."""
    return np.array([r.total for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()])


def moments(vectors: DataFrame) -> Moments:
    """Moments of the rows (`vector`, `weight`); vectors of whole numbers are summed exactly.

    The driver gets one number per dimension and one per pair of dimensions.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    totals = _added(vectors.mapInArrow(_sums, f"place long, total {kind}"))
    if not len(totals):
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, sums = int(totals[0]), totals[1:]
    products = _added(vectors.mapInArrow(_products(n, sums), "place long, total double"))
    return Moments(n, sums, products.reshape(len(sums), -1) / n)


def principal(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns, each with its largest entry positive."""
    if not len(covariance):
        return np.zeros(0), np.zeros((0, 0))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > LEAST_SHARE * max(values[0], 0)
    values, axes = values[real], axes[:, real]
    return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])


def _squares(offsets: np.ndarray) -> list[Decimal]:
    """Exact sums of squares by row."""
    if int(np.abs(offsets).max()) ** 2 * offsets.shape[1] >= 1 << 63:
        offsets = offsets.astype(object)
    return [Decimal(int(s)) for s in (offsets * offsets).sum(axis=1)]


def _projection(n: int, sums: np.ndarray, scaled: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                offsets = n * _matrix(batch) - sums
                white = offsets / n @ scaled
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(_squares(offsets), pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                    ["vector", "weight", "rows", "deviation", "white"])
    return run


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS, by_rows: bool = False) -> DataFrame:
    """Whitened components of each vector of whole numbers (`vector_col`, an array of longs).

    The fit takes each distinct vector once, or with `by_rows` as often as it occurs. Returns for each
    row and component `id_col`, `component` (from 1, by falling variance), `n` (total weight of the
    fit), `deviation` (exact sum of the squares of n times the distance from the mean), `whitened`,
    `explained` (the component's share of the variance) and `identity_error` (how far the covariance
    of the result is from the identity at most).

    Null vectors, and those of another length than most, take no part; of equally frequent lengths the
    longest counts. Repeated rows and null ids stay. Directions without variance give no component, so
    an empty table or one with a single distinct vector gives no rows. Other columns are not read.
    """
    stages = Stages(vectors.sparkSession, "whitening")
    rows = stages.keep(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("vector is not null"), "rows")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (usual.length if usual else 0))
    weight = F.count("*") if by_rows else F.lit(1).cast("long")
    distinct = stages.keep(rows.groupBy("vector").agg(weight.alias("weight"), F.count("*").alias("rows")), "distinct")

    fit = moments(distinct.select("vector", "weight"))
    values, axes = principal(fit.covariance, components)
    white = stages.keep(distinct.mapInArrow(
        _projection(fit.n, fit.sums, axes / np.sqrt(values)),
        "vector array<long>, weight long, rows long, deviation decimal(38,0), white array<double>"), "white")
    if len(values):
        spread = moments(white.select(F.col("white").alias("vector"), "weight")).covariance
        error = float(np.abs(spread - np.eye(len(values))).max())
    else:
        error = None
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(fit.covariance)]).cast("array<double>")
    found = look_up(rows, white.select("vector", "rows", "deviation", "white"), ["vector"], "rows")
    each = found.select("id", "deviation", F.posexplode("white").alias("i", "whitened"))
    return each.select(F.col("id").alias(id_col), (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of 1/64."""
    vectors = load_table(spark, tables_dir, "embeddings").where(finite("embedding"))
    white = whiten(vectors.select("vec_id", on_grid("embedding", 64, 1_000_000).alias("vector")), "vec_id", "vector")
    return white.withColumn("deviation", F.col("deviation").cast("long"))
