"""Near-duplicate documents by ProbMinHash over weighted five-word shingles.

Every shingle of a document sends arrivals of a Poisson process whose rate is its weight, each to a
random register. A register keeps the shingle that arrives first, so two documents agree in a
register with the probability Jaccard similarity of their weighted shingles. Once all registers are
full, a shingle stops when its next arrival is later than the latest one kept. Registers are joined
into bands; documents that share a band are compared by the exact Jaccard similarity of their shingle
sets, and those at `SIMILARITY` or more are linked.

Copies of one text count as one. In a band, each text is compared with the smallest key, and those
that are unlike it with the largest one, which joins most copies at 2 n comparisons for n texts. Where a
band then still holds several classes, all its texts are compared: they are dealt into blocks, every two
blocks meet in a task, and one matrix product counts the shingles that each pair shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, whole_text
from runnel.llm.components import components
from runnel.llm.fingerprints import Fingerprints, mix
from runnel.sources.tables import load_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 6
# A block of a band holds about so many texts and so many shingles at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
_BATCH_BYTES = 1 << 21


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of a block; bytes up to the space part words."""
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    prints = Fingerprints()
    prints.load(data)
    return prints.of(edges[:, 0], edges[:, 1]), edges[:, 0]


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of the texts: the text's place, a 44-bit id and how often it occurs.

    A text with fewer words than a shingle is one shingle.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    # Words must not run on from one text into the next, so a text's first byte counts as an edge too.
    padded = np.insert(data, offsets[1:-1] - offsets[0], 32)
    words, start = _words(padded)
    firsts = offsets[:-1] - offsets[0] + np.arange(len(texts))
    owner = np.searchsorted(firsts, start, "right") - 1
    count = np.bincount(owner, minlength=len(texts))
    ids = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE_WORDS):
        follows = np.arange(len(words)) + i
        held = follows < len(words)
        held[held] = owner[follows[held]] == owner[held]
        ids[held] = mix(ids[held] + words[follows[held]] + np.uint64(i + 1))
    first_word = np.cumsum(count) - count
    place = np.arange(len(words)) - first_word[owner]
    whole = place < np.maximum(count[owner] - SHINGLE_WORDS + 1, 1)
    keys, times = np.unique((owner[whole].astype(np.uint64) << np.uint64(44)) | (ids[whole] >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), times


def registers(owner: np.ndarray, ids: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures: the id that arrives first in each register, by text."""
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    state = mix(ids + np.uint64(0x51ED270B))
    when = np.zeros(len(ids))
    while len(ids):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        when = when - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights
        at = owner * size + (mix(state) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, at, when)
        first = earliest[at] == when
        winner[at[first]] = ids[first]
        latest = earliest.reshape(texts, size).max(axis=1)
        going = when < latest[owner]
        owner, ids, weights, state, when = owner[going], ids[going], weights[going], state[going], when[going]
    return winner.reshape(texts, size)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `_BATCH_BYTES` of text, one text at least."""
    sizes = np.cumsum([0, *(len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text"))])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + _BATCH_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            owner, ids, times = shingles(part.column("text"))
            # Repetition adds weight slowly, so the estimate stays close to that of the sets.
            found = registers(owner, ids, 1 + np.log(times) / 4, part.num_rows, BANDS * ROWS).reshape(part.num_rows, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (part.num_rows, BANDS))
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + found[:, :, i])
            full = np.bincount(owner, minlength=part.num_rows) > 0
            flat = bands[full].reshape(-1).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays([part.column("key").filter(pa.array(full)), lists], ["key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _slices(batch):
            owner, ids, _ = shingles(part.column("text"))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array((ids >> np.uint64(12)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "shingles"])


def _similarity(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def shared_shingles(texts: pa.ListArray) -> np.ndarray:
    """How many shingles each two different texts have in common; the diagonal has no meaning."""
    n = len(texts)
    owner = np.repeat(np.arange(n), texts.value_lengths().to_numpy())
    _, column, times = np.unique(texts.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # What only one text holds is shared by none.
    held = times[column] > 1
    owner, column = owner[held], (np.cumsum(times > 1) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    return shared


def _links(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """A function that joins the classes of texts (`class`, `shingles`) by all pairs that are alike.

    It gives one link (`a`, `b`) at most for each class, to the smallest class it is joined with.
    """
    def link(texts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        shingles = texts.column("shingles").combine_chunks()
        classes, own = np.unique(texts.column("class").to_numpy(), return_inverse=True)
        size = shingles.value_lengths().to_numpy().astype(float)
        shared = shared_shingles(shingles)
        a, b = np.nonzero(shared / (size[:, None] + size - shared) >= similarity)
        a, b = own[a], own[b]
        top = np.arange(len(classes))
        while True:
            new = top.copy()
            np.minimum.at(new, a, top[b])
            new = new[new]
            if (new == top).all():
                break
            top = new
        moved = top != np.arange(len(classes))
        return pa.table({"a": classes[moved], "b": classes[top[moved]]})
    return link


def _between_classes(shared: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float, stages: Stages) -> DataFrame:
    """Links (`a`, `b`) between classes that have texts alike in a band, by all pairs of the bands' texts."""
    texts = sets.select("key", F.size("shingles").alias("size")).join(roots, F.col("key") == F.col("node"), "left")
    held = stages.keep(shared.distinct().join(texts.select("key", "size", F.coalesce("root", "key").alias("class")), "key"), "held")
    # Two texts alone in a band were compared before; bands with the same texts need one look.
    several = (held.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"),
        F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64("key", F.lit(1))).alias("y"))
        .where("low <> high and n > 2").groupBy("n", "size", "x", "y").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    dealt = held.drop("size").join(several.select("band", blocks.alias("blocks")), "band").withColumn(
        "block", F.pmod(F.xxhash64("key", "band"), "blocks").cast("int"))
    # A single block meets itself; of more, each meets every other, and its own texts with them.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    met = dealt.withColumn("other", F.explode(others)).select(
        "key", "class", "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    groups = met.join(sets, "key").select("band", "i", "j", "class", "shingles").groupBy("band", "i", "j")
    return stages.keep(groups.applyInArrow(_links(similarity), "a long, b long"), "between")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The class of each document: `id_col`, `text_key` (hash of its text), `class_id` and `class_key`.

    Returns one row per input row. `class_id` is the smallest id in the class; a document without near
    copies is a class of its own. Words are parted by white space and compared in lower case. Null
    texts are empty; texts without a word are alike only if equal; repeated rows share a class; null
    ids stay and never name a class that has another id. Other columns are not read.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.lower(whole_text(text_col)).alias("text")).withColumn("key", F.xxhash64("text"))
    keys = stages.keep(texts.select("id", "key"), "keys")
    copies = keys.groupBy("key").agg(F.min("id").alias("id"))
    bands = stages.keep(texts.select("key", "text").mapInArrow(_bands, "key long, bands array<long>")
                        .select("key", F.explode("bands").alias("band")), "bands")
    ends = bands.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    shared = stages.keep(bands.join(ends, "band"), "shared")
    stages.drop("bands")
    tries = stages.keep(shared.select("key", "low", "high").distinct(), "tries")

    wanted = tries.select("key").distinct().join(copies, "key")
    one = texts.join(wanted.withColumnRenamed("id", "first"), "key").where("id <=> first").select("key", "text")
    sets = stages.keep(one.mapInArrow(_sets, "key long, shingles array<int>").dropDuplicates(["key"]), "sets")

    def alike(pairs: DataFrame) -> DataFrame:
        left = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a")), "a")
        both = left.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b")), "b")
        return both.where(_similarity(F.col("of_a"), F.col("of_b")) >= similarity).select("a", "b")

    low = stages.keep(alike(tries.select(F.col("key").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()), "low")
    unlike = tries.where("key <> low and key <> high").join(
        low.select(F.col("a").alias("key"), F.col("b").alias("low")), ["key", "low"], "left_anti")
    high = alike(unlike.select(F.col("key").alias("a"), F.col("high").alias("b")).distinct())
    roots = components(low.unionByName(high), stages)

    joined = _between_classes(shared.select("band", "key"), roots, sets, similarity, stages)
    tops = components(joined, Stages(docs.sparkSession, "near-duplicate-classes")).toDF("class", "top")

    named = copies.join(roots, copies.key == roots.node, "left").select("key", "id", F.coalesce("root", "key").alias("class"))
    named = named.join(tops, "class", "left").select("key", "id", F.coalesce("top", "class").alias("root"))
    classes = named.groupBy("root").agg(F.min("id").alias("class_id"))
    named = named.join(classes, "root").select("key", "class_id", "root")
    return keys.join(named, "key").select(F.col("id").alias(id_col), F.col("key").alias("text_key"), "class_id", F.col("root").alias("class_key"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest `doc_id`, with all columns.

    Of repeated rows one stays. Documents without an id stay only where no other of the class has one.
    """
    classes = near_duplicate_classes(docs)
    first = (classes.where("doc_id <=> class_id").groupBy("class_key", F.col("doc_id").alias("_id"))
             .agg(F.min("text_key").alias("_key")).select("_id", "_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.lower(whole_text("text"))).alias("key"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document of the corpus."""
    return near_duplicate_classes(load_table(spark, tables_dir, "documents")).select("doc_id", "class_id")
