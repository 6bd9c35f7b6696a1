"""Near duplicates: classes against all pairs by brute force; the estimate of ProbMinHash."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from runnel.llm.near_duplicates import near_duplicate_classes, one_of_each_class, registers, shared_shingles, shingles


def sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    of = {i: i for i, *_ in rows}
    found = {i: sets(t) for i, t, *_ in rows}
    texts = {i: (t or "").lower() for i, t, *_ in rows}
    for a in found:
        for b in found:
            if a < b and (texts[a] == texts[b] or found[a] and len(found[a] & found[b]) >= 0.8 * len(found[a] | found[b])):
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return of


def corpus():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 8, 60, 200, 500]))) for _ in range(120)]
    for i in range(60):
        t = texts[i].split(" ")
        for _ in range(1 + len(t) // 70):
            t[rng.randrange(len(t))] = "new"
        texts.append(" ".join(t))
    texts += [texts[3]] * 20 + [None, "", "  ", "one", "One", "same " * 30000, "same " * 29000]
    return [(i, t, "clash") for i, t in enumerate(texts)]


def test_classes_equal_brute_force(spark):
    rows = corpus()
    df = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, _key string")
    got = near_duplicate_classes(df).collect()
    assert len(got) == len(rows) + 1
    want = classes(rows)
    assert {r.doc_id: r.class_id for r in got} == want
    kept = one_of_each_class(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_copies_are_found_among_texts_with_a_long_common_part(spark):
    rng = random.Random(9)
    common = " ".join(f"c{i}" for i in range(200))
    rows = []
    for i in range(120):
        own = [f"d{i}-{j}" for j in range(rng.choice([40, 60, 80]))]
        rows += [(2 * i, f"{common} {' '.join(own)}"), (2 * i + 1, f"{common} {' '.join(own[:-5])} changed")]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == classes(rows)


def test_copies_that_are_alike_only_through_their_original(spark):
    # Made-up texts: each copy has other words replaced, so two copies are less alike than the bound.
    rng = random.Random(5)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 1201):
        copy = list(original)
        for at in rng.sample(range(5, 295, 5), 5):
            copy[at] = f"new{i}-{at}"
        rows.append((i, " ".join(copy)))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.class_id for r in got} == {0}


def test_shared_shingles_equal_set_intersections():
    rng = random.Random(6)
    sets = [rng.sample(range(-9000, 9000), rng.choice([0, 1, 3000, 6000])) for _ in range(12)]
    got = shared_shingles(pa.array(sets, pa.list_(pa.int32())))
    assert all(got[i, j] == len(set(a) & set(b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_estimate_weighted_similarity():
    ids = np.arange(1, 101, dtype=np.uint64) * np.uint64(7919)
    owner = np.repeat([0, 1], [80, 80])
    weights = np.where(np.concatenate([ids[:80], ids[20:]]) % np.uint64(2) == 0, 3.0, 1.0)
    found = registers(owner, np.concatenate([ids[:80], ids[20:]]), weights, 2, 4000)
    assert abs((found[0] == found[1]).mean() - 0.6) < 0.03


def test_shingles_stay_inside_texts():
    owner, _, times = shingles(pa.array(["a b c d e f", "", "a b", None, "a b c d e a b c d e"]))
    assert np.bincount(owner, minlength=5).tolist() == [2, 0, 1, 0, 5]
    assert times.max() == 2
