"""Removal of long byte strings that occur more than once in a corpus.

Every start of a `length`-byte string in the corpus is a suffix to be ranked. Suffixes first fall
into buckets by a q-gram, and only buckets with several members are refined, by the identifiers of
what stands at later offsets, until strings of the full length are told apart:

1. Neighbouring strings share a q-gram: the one with the smallest hash among all q-grams inside a
   string stands for it, so equal strings choose the same one. One row per chosen q-gram (about one
   per `length / 4` bytes) stands for a run of neighbouring starts. Buckets with one row are final.
2. In the others, a run is refined by the identifier of its whole stretch, from its first string's
   start to its last one's end. A stretch that occurs twice settles all its strings at once.
3. Only runs whose stretch is unique, at the rims of repeated passages, are refined string by
   string, against one run of each distinct stretch in their bucket.

Identifiers are polynomial fingerprints over the bytes; that of a longer string follows from those
of its parts at later offsets, so no rank table is looked up between steps. They have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, whole_text
from runnel.llm.fingerprints import Fingerprints
from runnel.sources.tables import load_table

BLOCK = 1 << 20


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text starts and ends in it."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _blocks(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of starts: first byte, last byte, the text of each start, whether a string fits there."""
    for first in range(int(offsets[0]), int(offsets[-1]), BLOCK):
        last = min(first + BLOCK, int(offsets[-1]))
        starts = np.arange(first, last)
        text = np.searchsorted(offsets, starts, "right") - 1
        yield first, min(last + length - 1, int(offsets[-1])), text, starts + length <= offsets[text + 1]


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours."""
    span = 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def _runs(length: int, gram: int):
    """Texts to rows (gram id, stretch id, text key, first start, last start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Fingerprints()
        places = np.uint64((1 << 21) - 1)
        for batch in batches:
            data, offsets = _flat(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for first, last, text, fits in _blocks(offsets, length):
                if last - first < length or not fits.any():
                    continue
                ids.load(data[first:last])
                n = last - first - gram + 1
                grams = ids.of(slice(0, n), slice(gram, gram + n))
                ranked = (grams & ~places) | np.arange(n, dtype=np.uint64)
                chosen = (_smallest(ranked, length - gram + 1) & places).astype(np.int64)
                text, fits = text[:len(chosen)], fits[:len(chosen)]
                change = (np.diff(chosen) != 0) | (np.diff(text) != 0) | (np.diff(fits) != 0)
                lo = np.concatenate([[0], np.flatnonzero(change) + 1])
                hi = np.append(lo[1:], len(chosen)) - 1
                lo, hi = lo[fits[lo]], hi[fits[lo]]
                at = first - offsets[text[lo]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen[lo]].view(np.int64)), pa.array(ids.of(lo, hi + length).view(np.int64)),
                     pa.array(keys[text[lo]]), pa.array(lo + at), pa.array(hi + at)],
                    ["gram", "stretch", "key", "lo", "hi"])

    return run


def _strings(length: int):
    """Texts with lists of runs to rows (string id, text key, start), one for each start in a run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = Fingerprints()
        for batch in batches:
            data, offsets = _flat(batch.column("text"))
            keys = batch.column("key").to_numpy()
            wanted = _covered(batch.column("runs"), offsets, 1)
            for first, last, text, fits in _blocks(offsets, length):
                at = np.flatnonzero(fits & wanted[first - offsets[0]:][:len(fits)])
                if len(at):
                    ids.load(data[first:last])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids.of(at, at + length).view(np.int64)), pa.array(keys[text[at]]),
                         pa.array(at + first - offsets[text[at]])], ["string", "key", "lo"])

    return run


def _covered(runs: pa.Array, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the texts, whether a `length`-byte string that starts in a run covers it."""
    text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    pairs = runs.flatten()
    edges = np.zeros(int(offsets[-1] - offsets[0]) + 1, np.int64)
    base = offsets[text] - offsets[0]
    np.add.at(edges, base + pairs.field("lo").to_numpy(), 1)
    np.add.at(edges, base + pairs.field("hi").to_numpy() + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(length: int):
    """Texts with lists of runs to their remaining bytes and the removed spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flat(batch.column("text"))
            gone = _covered(batch.column("runs"), offsets, length)
            kept, spans = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                own = gone[a - offsets[0]:b - offsets[0]]
                kept.append(data[a:b][~own].tobytes())
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).view(np.int8)))
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, span)],
                ["id", "n_bytes", "kept", "removed"])

    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Cuts every byte covered by a `length`-byte string that also starts anywhere else.

    Texts count as UTF-8 bytes; strings never cross documents; overlapping occurrences inside one
    document count; strings are judged on the input. All copies of a repeated string go.

    Returns one row per input row: `id_col`, `n_bytes`, `kept` (binary: the remaining bytes, which
    may start inside a character) and `removed` (array of start and end, exclusive). Null texts are
    empty; texts under `length` bytes stay whole; repeated rows are copies of each other, null ids
    stay; an empty table gives no rows. Other columns are neither read nor returned.
    """
    stages = Stages(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    long_texts = texts.where(F.octet_length("text") >= length).select("key", "text")
    runs = stages.keep(long_texts.mapInArrow(
        _runs(length, length // 2), "gram long, stretch long, key long, lo long, hi long"), "runs")
    shared = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    open_runs = stages.keep(runs.join(shared, "gram"), "open")
    stages.drop("runs")

    stretches = stages.keep(open_runs.groupBy("gram", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "lo", "hi")).alias("one")), "stretches")
    whole = stages.keep(open_runs.join(stretches.where("n > 1").select("gram", "stretch"), ["gram", "stretch"], "left_semi")
                        .select("key", "lo", "hi"), "whole")
    stages.drop("open")
    rims = stretches.where("n = 1").select("gram").distinct()
    probes = (stretches.join(rims, "gram", "left_semi").groupBy("one.key")
              .agg(F.collect_list(F.struct("one.lo", "one.hi")).alias("runs")))
    # One text of each set of copies: a copy's strings are repeated by the copies, which step 2 settles.
    strings = stages.keep(long_texts.join(probes, "key").mapInArrow(_strings(length), "string long, key long, lo long"), "strings")
    stages.drop("stretches")
    # Copies of one text give equal rows, so a string is repeated when it has two different places.
    place = F.xxhash64("key", "lo")
    repeated = stages.keep(strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                           .where("a <> b").select("string"), "repeated")
    found = strings.join(repeated, "string", "left_semi").select("key", "lo", F.col("lo").alias("hi"))
    removed = stages.keep(whole.unionByName(found).groupBy("key").agg(
        F.collect_set(F.struct("lo", "hi")).alias("runs")), "removed")
    stages.drop("whole", "strings", "repeated")
    return (texts.join(removed, "key", "left").select("id", "text", "runs")
            .mapInArrow(_cut(length), f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, kept binary, "
                        "removed array<struct<start:long,end:long>>")
            .withColumnRenamed("id", id_col))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and spans removed from each document as repeated text, with a digest of what stays."""
    return remove_repeated(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
