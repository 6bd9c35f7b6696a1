"""Benchmark leaks: exact, reformatted and re-parameterised questions are found, others are not.

The questions are made up for the test.
"""

from __future__ import annotations

from runnel.llm.decontamination import find_leaks, without_leaks

ITEMS = [
    (1, "John has 12 apples and gives 5 apples to Mary. How many apples does John keep after 3 days?"),
    (2, "The river crosses seven old valleys before it meets the cold northern sea near a quiet town."),
    (3, "too short to count"),
    (4, "What is 3/4 + 5/6 - 7/8 + 9/10 ?"),
    (5, "Name the three oldest northern harbours"),
    (None, None),
]
DOCS = [
    (1, "Filler. " + ITEMS[0][1] + " More filler."),
    (2, "Ali has 30 apples and gives 7 apples to Julia. How many apples does Ali keep after 9 days?"),
    (3, "the RIVER crosses seven old\nvalleys, before it meets the cold northern sea"),
    (4, "The river crosses seven old valleys."),
    (5, "Ali has 30 apples and gives 30 apples to Ali. How many pears does Ali buy after 9 days?"),
    (6, " ".join(str(i) for i in range(500))),
    (7, None), (8, ""), (9, "too short to count"), (10, "word " * 50000),
    (11, "Filler: what is 3/4+5/6-7/8+9/10?"), (12, "What is 3/4 + 5/6 - 7/8 + 1/10 ?"), (13, "Filler. Name the three oldest northern harbours."),
]


def test_leaks(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*DOCS, DOCS[0], (None, DOCS[0][1])]], "doc_id long, text string, text_key string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 2), (11, 4), (13, 5)]
    assert {r.doc_id: r.share for r in found}[1] == 1.0
    rest = without_leaks(docs, items)
    assert rest.columns == docs.columns
    assert sorted(r.doc_id for r in rest.collect()) == [4, 5, 6, 7, 8, 9, 10, 12]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
    full = spark.createDataFrame(DOCS, docs.schema)
    assert without_leaks(full, items.where("false")).count() == len(DOCS)
