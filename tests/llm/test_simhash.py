"""SimHash: fingerprints by their definition, links and components against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from runnel.llm.common import Stages
from runnel.llm.components import components
from runnel.llm.simhash import close_fingerprints, fingerprint, simhash_components


def by_definition(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """By all pairs: position to the smallest linked position."""
    low = list(range(len(prints)))
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    while True:
        before = list(low)
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
        if low == before:
            return low


def signed(p):
    return p - (1 << 64) if p >> 63 else p


def check_links(spark, prints, subtree):
    df = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    stages = Stages(spark, "test")
    links = close_fingerprints(df, 2, stages, subtree)
    assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) == 0).isEmpty()
    got = {r.node: r.root for r in components(links, stages).collect()}
    want = smallest_reachable(prints)
    groups = {}
    for i, p in enumerate(prints):
        groups.setdefault(want[i], set()).add(got.get(signed(p), signed(p)))
    assert all(len(g) == 1 for g in groups.values()) and len({*map(tuple, groups.values())}) == len(groups)


def test_links_of_clusters_and_of_subtrees_too_large_for_a_task(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:60]:
        for _ in range(3):
            for _ in range(rng.choice([1, 2, 2, 3])):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    # Many that share their first 50 bits, and the outermost values.
    prints |= {(77 << 50) | rng.getrandbits(14) for _ in range(150)} | {0, 1, 1 << 63, (1 << 64) - 1}
    for subtree in (4096, 16):
        check_links(spark, sorted(prints), subtree)


def test_components_of_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(40)]
    texts += [t.replace(" ", "  ", 3).upper() for t in texts[:5]] + [t + " end" for t in texts[5:30]]
    texts += [None, "", " \t\n", "one", "One two", "é\x1cÉ x y", "<tag> " * 40000]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[3], (None, texts[4], "", 0), (None, "alone with no id", "", 0)], "doc_id long, text string, print string, rows int")
    got = simhash_components(df).collect()
    prints = [by_definition(t) for t in texts]
    assert [fingerprint((t or "").encode()) for t in texts] == prints
    low = smallest_reachable(prints)
    want = [(i, f"{prints[i]:016x}", low[i]) for i in range(len(texts))]
    want += [want[3], (None, *want[4][1:]), (None, f"{by_definition('alone with no id'):016x}", None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
