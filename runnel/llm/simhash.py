"""Near-duplicate documents by SimHash, with a self-join over binary tries of the fingerprints.

A fingerprint has 64 bits; each is the majority among the hashes of the document's shingles. Documents
whose fingerprints differ in few bits are linked, and linked documents form a component.

The join walks a trie in pairs of nodes, from a pair of equal nodes down: each pair leads to the pairs
of its children, the bits in which these differ are added up, and pairs over the error budget are
dropped with all that lies below. With a budget of k bits, fingerprints within it agree in one of any
k + 1 stretches. So there are k + 1 tries, each starting with another stretch, and only nodes equal in
that stretch are paired. That makes many small subtrees, which are dealt to tasks. A subtree with too
many fingerprints for one task is first walked a few levels further down, as a table of node pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, look_up, whole_text
from runnel.llm.components import components
from runnel.sources.tables import load_table

SHINGLE_WORDS = 3
SEED = 42
BUDGET = 2
BITS = 64
# A task walks subtrees of about so many fingerprints in all; larger ones are taken apart by so many levels at a time.
SUBTREE = 4096
LEVELS = 6
_PAIR = ["trie", "depth", "differing", "node"]


def fingerprint(text: bytes) -> int:
    """SimHash of the text's shingles, each as often as it occurs; 0 for a text without words.

    Words are parted by ASCII white space and A-Z count as a-z. Fewer words than a shingle are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(SHINGLE_WORDS, len(words)):]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_buffer().to_pybytes()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])


def _within(budget: int, bits: int) -> list[int]:
    return [m for m in range(1 << bits) if m.bit_count() <= budget]


def _top(point: Column, depth: Column) -> Column:
    """The first `depth` bits: the node that holds the point at that depth."""
    return F.call_function("shiftrightunsigned", point, (F.lit(BITS) - depth).cast("int"))


def _paired(points: DataFrame) -> DataFrame:
    """Adds the node pair a point takes part in: `node` is the smaller of the two, `upper` tells whether the point is in the other."""
    own = _top(F.col("point"), F.col("depth"))
    other = own.bitwiseXOR(F.col("differing"))
    return points.withColumn("node", F.least(own, other)).withColumn("upper", own > other)


def walk(points: np.ndarray, starts: np.ndarray, depths: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all points within the budget, from node pairs down to the leaves.

    Nodes are stretches of `points`, which ascend inside each node. `starts` has a column per pair of
    nodes: first and last place of both (ends exclusive) and the number of bits that differ so far;
    `depths` says how many bits that took. Equal nodes stand for the pairs within one node.
    """
    pairs = starts[:, :0]
    for depth in range(int(depths.min(initial=BITS)), BITS):
        pairs = np.concatenate([pairs, starts[:, depths == depth]], axis=1)
        ones = np.concatenate([[0], np.cumsum((points >> np.uint64(BITS - 1 - depth)) & np.uint64(1)).astype(np.int64)])
        a, a_end, b, b_end, differ = pairs
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        two = a != b
        children = np.concatenate([
            np.stack([a, a_one, b, b_one, differ]),
            np.stack([a_one, a_end, b_one, b_end, differ]),
            np.stack([a, a_one, b_one, b_end, differ + 1]),
            np.stack([a_one, a_end, b, b_one, differ + 1])[:, two]], axis=1)
        a, a_end, b, b_end, differ = children
        pairs = children[:, (differ <= budget) & (a < a_end) & (b < b_end) & ((a != b) | (a_end - a > 1))]
    return pairs[0], pairs[2]


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest place each of n places is linked with, directly or not."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _links(budget: int):
    def run(table: pa.Table) -> pa.Table:
        """Links between fingerprints of some node pairs: each to the smallest it is joined with."""
        points = table.column("point").to_numpy().view(np.uint64)
        keys = [table.column(c).to_numpy() for c in _PAIR]
        upper = table.column("upper").to_numpy()
        order = np.lexsort([points, upper, *keys])
        points, upper, keys = points[order], upper[order], [k[order] for k in keys]
        new = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys), np.zeros(len(points) - 1, bool))
        first = np.flatnonzero(np.concatenate([[True], new]))
        end = np.append(first[1:], len(points))
        above = end - np.add.reduceat(upper.astype(np.int64), first)
        depth, differing = keys[1][first], np.bitwise_count(keys[2][first].view(np.uint64)).astype(np.int64)
        itself = differing == 0
        starts = np.stack([first, above, np.where(itself, first, above), end, differing])
        a, b = walk(points, starts, depth, budget)
        prints, place = np.unique(table.column("print").to_numpy()[order], return_inverse=True)
        low = _joined(place[a], place[b], len(prints))
        moved = low != np.arange(len(low))
        return pa.table({"a": prints[moved], "b": prints[low[moved]]})
    return run


def close_fingerprints(prints: DataFrame, budget: int, stages: Stages, subtree: int = SUBTREE) -> DataFrame:
    """Links (`a`, `b`) that join all distinct fingerprints (`print`) which differ in `budget` bits at most."""
    width = BITS // (budget + 1)
    turned = [F.struct(F.lit(t).alias("trie"), F.col("print").alias("point") if t == 0 else
                       F.shiftleft("print", t * width).bitwiseOR(F.call_function("shiftrightunsigned", F.col("print"), F.lit(BITS - t * width))).alias("point"))
              for t in range(budget + 1)]
    level = prints.select("print", F.inline(F.array(*turned))).withColumn("depth", F.lit(width)).withColumn("differing", F.lit(0).cast("long"))
    step, links = 0, []
    while True:
        level = stages.keep(_paired(level), f"level-{step}")
        sizes = level.groupBy(*_PAIR).agg(F.count("*").alias("n"), F.min("upper").alias("low"), F.max("upper").alias("high"))
        # A node without a partner, or alone with itself, leads to no link.
        sizes = stages.keep(sizes.where("n > 1 and (differing = 0 or low <> high)").select(*_PAIR, "n"), f"sizes-{step}")
        held = stages.keep(look_up(level, sizes, _PAIR, "n"), f"held-{step}")
        small = held.where(F.col("n") <= subtree)
        tasks = held.count() // subtree + 1
        dealt = small.withColumn("task", F.pmod(F.xxhash64(*_PAIR), F.lit(tasks)))
        links.append(stages.keep(dealt.groupBy("task").applyInArrow(_links(budget), "a long, b long"), f"links-{step}"))
        large = held.where(F.col("n") > subtree)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, links).distinct()
        bits = F.least(F.lit(LEVELS), F.lit(BITS) - F.col("depth")).cast("int")
        below = F.explode(F.array(*[F.lit(m).cast("long") for m in _within(budget, LEVELS)]))
        deeper = large.select("print", "trie", "point", (F.col("depth") + bits).alias("depth"), F.col("differing").alias("so_far"), bits.alias("bits"), below.alias("more"))
        level = (deeper.where((F.bit_count("so_far") + F.bit_count("more") <= budget) & (F.call_function("shiftright", F.col("more"), F.col("bits")) == 0))
                 .withColumn("differing", F.call_function("shiftleft", F.col("so_far"), F.col("bits")).bitwiseOR(F.col("more")))
                 .select("print", "trie", "point", "depth", "differing"))
        step += 1


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: int = BUDGET) -> DataFrame:
    """One row per document: `id_col`, `fingerprint` (16 hex digits) and `component_id`.

    `component_id` is the smallest id that can be reached over links between fingerprints with at most
    `budget` differing bits. Null and empty texts have the fingerprint 0, which links like any other.
    Repeated rows and null ids stay; a component without any id has a null `component_id`. Texts are
    read whole, however long. An empty table gives no rows. Other columns are not read.
    """
    stages = Stages(docs.sparkSession, "simhash")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    each = stages.keep(texts.mapInArrow(_fingerprints, f"id {kind}, print long"), "prints")
    prints = stages.keep(each.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("rows")), "distinct")
    roots = components(close_fingerprints(prints.select("print"), budget, stages), stages)
    named = stages.keep(prints.join(roots, prints.print == roots.node, "left").select(
        "print", "id", "rows", F.coalesce("root", "print").alias("root")), "named")
    smallest = stages.keep(named.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("n")), "smallest")
    known = stages.keep(look_up(named.select("print", "rows", "root"), smallest, ["root"], "n").select("print", "rows", "component_id"), "known")
    return look_up(each, known, ["print"], "rows").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of each document of the corpus."""
    return simhash_components(load_table(spark, tables_dir, "documents"))
