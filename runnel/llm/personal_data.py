"""Personal data in text: patterns propose spans, labelers vote, and a trained classifier decides.

Each candidate span gets three votes: does its form hold up (checksum, ranges), does a gazetteer
know it (issuers, country codes, domains, key prefixes), does the text before it name it. How far
each labeler can be trusted is estimated from the votes alone by expectation-maximisation, and the
resulting probabilities train a naive Bayes classifier over the span's votes and shape. Spans whose
form holds up for one of the four base kinds always stay; the classifier adds others.

Everything on the data is SQL expressions. The driver sees counts per vote pattern and per feature
value only, whose number is fixed by the labelers and not by the corpus.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, located, whole_text
from runnel.sources.tables import load_table

# Kinds in the order in which spans at one place are listed, with the pattern of their candidates.
# A run of name characters is tried once, from its start or from the end of the last match, and
# repeated groups never give back, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])|gh[pousr]_[0-9A-Za-z]{36}"
              r"|(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key)\x20?[=:]\x20?[\"']?[0-9A-Za-z_/+-]{12,}+[\"']?",
}
BASE = ("email", "ip", "card", "phone")

# Words that announce a kind when they stand shortly before it.
CUES = {
    "email": "mail|contact|write to|reach",
    "ip": "address|host|server|login|client|ip",
    "card": "card|visa|mastercard|credit|payment|account",
    "phone": "phone|call|tel|mobile|fax|dial",
    "secret": "key|secret|credential|login|export|aws",
}

# What a gazetteer knows of each kind: top-level domains, card issuers, country codes, key prefixes.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|ASIA|gh[pousr]_)",
}


def _holds_up(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    n = F.length(digits)
    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    secret = F.length(F.regexp_replace(hit, r"^.*[=:]", ""))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(F.split(hit, r"\."), lambda part: part.rlike(small)))
            .when(kind == "card", n.between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", n.between(9, 15))
            .otherwise((secret >= 16) & hit.rlike("[0-9]")))


def _per_kind(kind: Column, table: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])[kind]


def candidates(texts: DataFrame) -> DataFrame:
    """Every match of every kind in texts (`key`, `text`) with its votes and shape.

    Votes are 1 (is one), -1 (is none) or 0 (cannot tell).
    """
    patterns = F.explode(F.create_map(*[F.lit(x) for x in chain.from_iterable(PATTERNS.items())])).alias("kind", "pattern")
    spans = located(texts.select("key", "text", patterns), "text", ["key", "kind"], ["key", "kind"])
    kind, hit = F.col("kind"), F.col("hit")
    cue = F.rlike(F.lower(F.right("gap", F.lit(30))), _per_kind(kind, {k: rf"\b(?:{v})\b" for k, v in CUES.items()}))
    known = F.rlike(hit, _per_kind(kind, KNOWN))
    return spans.select(
        "key", "kind", "start", "end",
        F.when(_holds_up(kind, hit), 1).otherwise(-1).alias("form"),
        F.when(known, 1).when(kind == "secret", 0).otherwise(-1).alias("gazetteer"),
        F.when(cue, 1).otherwise(0).alias("context"),
        F.least(F.length("hit") / 4, F.lit(12)).cast("int").alias("size"),
        F.when(F.col("gap").rlike(r"[0-9A-Za-z.]$"), 1).otherwise(0).alias("glued"))


LABELERS = ("form", "gazetteer", "context")
FEATURES = (*LABELERS, "size", "glued")


def vote_posteriors(counts: dict[tuple, int], rounds: int = 25) -> dict[tuple, float]:
    """Probability that a span is real for each vote pattern, by expectation-maximisation.

    `counts` maps patterns of votes to how often they occur. Each labeler has its own probability of
    each vote for real and for false spans; all of them start from the average vote.
    """
    chance = {v: min(0.95, max(0.05, 0.5 + 0.45 * sum(v) / max(1, sum(map(abs, v))))) for v in counts}
    for _ in range(rounds):
        real = sum(n * chance[v] for v, n in counts.items())
        total = sum(counts.values())
        like = {}
        for side, weight, size in ((1, lambda v: chance[v], real), (0, lambda v: 1 - chance[v], total - real)):
            for i in range(len(LABELERS)):
                for vote in (-1, 0, 1):
                    seen = sum(n * weight(v) for v, n in counts.items() if v[i] == vote)
                    like[side, i, vote] = (seen + 1) / (size + 3)
        prior = (real + 1) / (total + 2)
        odds = {v: math.log(prior / (1 - prior)) + sum(math.log(like[1, i, x] / like[0, i, x]) for i, x in enumerate(v)) for v in counts}
        chance = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chance


def train(spans: DataFrame) -> Column:
    """A column giving each candidate's probability of being personal data."""
    counted = spans.groupBy("kind", *LABELERS).count().collect()
    rows, expected = {}, []
    for r in counted:
        rows.setdefault(r.kind, {})[tuple(r[x] for x in LABELERS)] = r["count"]
    for kind, counts in rows.items():
        expected += [(kind, *votes, p) for votes, p in vote_posteriors(counts).items()]
    if not expected:
        return F.lit(0.0)
    schema = "kind string, form int, gazetteer int, context int, p double"
    soft = spans.join(F.broadcast(spans.sparkSession.createDataFrame(expected, schema)), ["kind", *LABELERS])
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    seen = (soft.select("kind", "p", values.alias("f")).groupBy("kind", "f.feature", "f.value")
            .agg(F.sum("p").alias("real"), F.sum(1 - F.col("p")).alias("false")).collect())
    total = {}
    for r in seen:
        if r.feature == "form":
            real, false = total.get(r.kind, (0.0, 0.0))
            total[r.kind] = (real + r.real, false + r["false"])
    weights = {f"{k} prior": math.log((a + 1) / (b + 1)) for k, (a, b) in total.items()}
    for r in seen:
        a, b = total[r.kind]
        weights[f"{r.kind} {r.feature} {r.value}"] = math.log((r.real + 1) / (a + 13)) - math.log((r["false"] + 1) / (b + 13))
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(weights.items())])
    odds = table[F.concat("kind", F.lit(" prior"))]
    for f in FEATURES:
        odds = odds + F.coalesce(table[F.concat_ws(" ", "kind", F.lit(f), F.col(f).cast("string"))], F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in each document.

    Returns one row per input row: `id_col` and `spans`, an array of (start, place of the kind, kind,
    end, base) in reading order; positions are characters, ends exclusive. `base` marks spans of the
    four base kinds whose form holds up. Null texts are empty; documents without a span have an empty
    array; repeated rows give equal rows; null ids stay; other columns are not read.
    """
    stages = Stages(docs.sparkSession, "personal-data")
    texts = docs.select(id_col, whole_text(text_col).alias("text"))
    # All candidates hold a digit or an at sign.
    texts = texts.withColumn("key", F.when(F.col("text").rlike("[0-9@]"), F.xxhash64("text")))
    unique = texts.where("key is not null").groupBy("key").agg(F.min("text").alias("text"))
    spans = stages.keep(candidates(unique), "candidates")
    base = F.col("kind").isin(*BASE) & (F.col("form") == 1)
    order = F.create_map(*[F.lit(x) for x in chain.from_iterable((k, i) for i, k in enumerate(PATTERNS))])
    kept = (spans.withColumn("p", train(spans)).where(base | (F.col("p") >= threshold))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                "start", order[F.col("kind")].alias("place"), "kind", "end", base.alias("base")))).alias("spans")))
    none = F.array().cast(kept.schema["spans"].dataType)
    # Texts without candidates skip the join, so their missing keys meet in no task.
    found = texts.where("key is not null").select(id_col, "key").join(kept, "key", "left").select(id_col, F.coalesce("spans", none).alias("spans"))
    return found.unionByName(texts.where("key is null").select(id_col, none.alias("spans")))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document of the corpus: counts of the base kinds and where every span lies."""
    found = find_personal_data(load_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in BASE], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
