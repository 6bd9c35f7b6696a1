"""Exact top-k search by inner product, pruned with MaxScore.

The dimensions of a query are its terms, and a shard's values in one dimension are that term's
postings. What a term can add to a score lies between the smallest and the largest product with any
posting. Terms with the widest span are essential: their postings are added up for every vector. The
best of these partial scores are completed at once, which gives a score to beat. The remaining terms
are probed in turn, and only for vectors that can still reach it with all that is left.

Queries and vectors form a grid of blocks and shards of bounded size, one task group each; the
shards' best are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from runnel.sources.tables import load_table

SHARD = 8192
BLOCK = 2048
# Share of a query's total span that its essential terms cover.
ESSENTIAL = 0.6
_STEP = 8


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """Places and scores of the `k` best vectors of one shard, ties to smaller ids.

    `postings` has a row per dimension; `low` and `high` are its smallest and largest values; `ids`
    ascend; vectors with the id `own` are left out.
    """
    ends = np.stack([query * low, query * high])
    least, span = ends.min(axis=0), np.abs(ends[1] - ends[0])
    order = np.argsort(-span, kind="stable")
    n = int(np.searchsorted(np.cumsum(span[order]), ESSENTIAL * span.sum())) + 1
    alive = np.arange(len(ids))
    scores = query[order[:n]] @ postings[order[:n]]
    others = slice(np.searchsorted(ids, own), np.searchsorted(ids, own, "right"))
    if others.start < others.stop:
        alive, scores = np.delete(alive, others), np.delete(scores, others)
    if len(alive) > k and n < len(order):
        top = np.argpartition(-scores, k - 1)[:k]
        to_beat = (scores[top] + query[order[n:]] @ postings[np.ix_(order[n:], alive[top])]).min()
    else:
        to_beat = None
    while n < len(order):
        if to_beat is not None:
            rest = order[n:]
            able = scores + (least[rest] + span[rest]).sum() >= to_beat
            alive, scores = alive[able], scores[able]
        step = order[n:n + _STEP]
        scores = scores + query[step] @ postings[np.ix_(step, alive)]
        n += _STEP
    best = np.lexsort((ids[alive], -scores))[:k]
    return alive[best], scores[best]


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, own = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            asked, held = _matrix(queries), _matrix(vectors)
            # The narrowest type in which every sum of products is exact.
            bound = float((np.abs(asked).max(axis=0, initial=0).astype(float) * np.abs(held).max(axis=0, initial=0).astype(float)).sum())
            kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
            postings, asked = np.ascontiguousarray(held.T.astype(kind)), asked.astype(kind)
            low, high = postings.min(axis=1), postings.max(axis=1)
            for i, query in enumerate(asked):
                at, scores = best_of_shard(query, own[i], ids, postings, low, high, k)
                found.append((np.full(len(at), i), ids[at], scores.astype(np.int64)))
        row, vec, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        pick = pa.array(row)
        return pa.table({"query_id": queries.column("vec_id").take(pick), "query_key": queries.column("key").take(pick),
                         "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.int64())})

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The `k` best `vectors` for each of the `queries`, both (`vec_id` long, `vector` array<long>).

    Returns `query_id`, `rank` from 1, `vec_id` and `score`. Scores are exact; ties go to the smaller
    id. A vector is no candidate for a query of its own id. Only vectors of equal length meet. Rows
    that repeat id and vector count once; one id with several vectors gives a candidate and a query
    for each. Rows with a null id or vector take no part.
    """
    distinct = lambda df: df.select("vec_id", "vector").where("vec_id is not null and vector is not null").distinct().withColumns(
        {"key": F.xxhash64("vec_id", "vector"), "length": F.size("vector")})
    queries, vectors = distinct(queries), distinct(vectors)
    parts = lambda df, size: max(1, -(-df.count() // size))
    blocks, shards = parts(queries, BLOCK), parts(vectors, SHARD)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("key", F.lit(n)), F.lit(n)).cast("int")
    left = queries.select("*", own(blocks).alias("block"), every(shards).alias("shard"))
    right = vectors.select("*", every(blocks).alias("block"), own(shards).alias("shard"))
    cell = ["length", "block", "shard"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search(k), "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """Each component times `scale`, rounded down; null for vectors with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = load_table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
