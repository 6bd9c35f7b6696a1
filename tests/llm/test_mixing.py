"""Mixing: fitted weights meet the marginals, and the sample's shares come close to the targets."""

from __future__ import annotations

from collections import Counter

from runnel.llm.common import Stages
from runnel.llm.mixing import fit_rates, sample_to_targets


def test_rates_meet_the_marginals(spark):
    cells = [(s, l, "t", 100.0 * n, a, b, 1.0) for (s, a), (l, b), n in
             [(("x", 1.0), ("en", 3.0), 9), (("x", 1.0), ("de", 1.0), 2), (("y", 1.0), ("en", 3.0), 1), (("y", 1.0), ("de", 1.0), 4)]]
    names = "source string, lang string, topic string, tokens double, source_target double, lang_target double, topic_target double"
    rows = fit_rates(spark.createDataFrame(cells, names), 0.1, Stages(spark, "test"), 20).collect()
    kept = [(r.source, r.lang, r.tokens * r.rate) for r in rows]
    total = sum(n for *_, n in kept)
    assert abs(total - 160) < 1
    assert abs(sum(n for s, _, n in kept if s == "x") / total - 0.5) < 0.01
    assert abs(sum(n for _, l, n in kept if l == "en") / total - 0.75) < 0.01


def test_sample_follows_targets(spark):
    rows = [(i, f"a b c {i}", "hot" if i % 10 else "rare", "en" if i % 3 else "de", "clash") for i in range(4000)]
    rows += [(None, None, None, None, None), (1, "a b c 1", "hot", "en", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, rate string")
    got = sample_to_targets(docs, sample=0.15, targets={"source": {"hot": 1.0, "rare": 1.0}}).collect()
    shares = Counter(r.source for r in got)
    assert 450 < len(got) < 750
    assert 0.8 < shares["hot"] / shares["rare"] < 1.25
    assert all(r._mix.rate <= 1 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, sample_to_targets(docs, sample=0.15, targets={"source": {"hot": 1.0, "rare": 1.0}}).collect()))


def test_many_sources_of_equal_size_have_equal_rates(spark):
    rows = [(i, "a b c", f"s{i % 1000}", "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = sample_to_targets(docs, sample=0.5).collect()
    assert 1850 < len(got) < 2150
    assert all(abs(r._mix.rate - 0.5) < 1e-9 for r in got)


def test_empty_table_and_missing_columns(spark):
    assert sample_to_targets(spark.createDataFrame([], "doc_id long, text string, source string, lang string")).count() == 0
    assert sample_to_targets(spark.createDataFrame([(1, "a")], "doc_id long, text string"), sample=1.0).count() == 1
