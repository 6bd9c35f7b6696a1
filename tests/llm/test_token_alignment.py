"""Token alignment: groups and corpus counts against the definition, by all pairs of token occurrences."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runnel.llm import token_alignment
from runnel.llm.token_alignment import Aligner, align, byte_level_bpe, common_ends, piece_model

FOLDER = Path(os.environ["TOKENIZER_DIR"])
FIRST = partial(byte_level_bpe, (FOLDER / "byte_bpe_50k.json").read_text("utf-8"))
SECOND = partial(piece_model, (FOLDER / "piece_bpe_32k.model").read_bytes())

definition = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
definition.encode_special_tokens = True
encode, _ = FIRST()


@given(st.sets(st.integers(0, 200)), st.sets(st.integers(0, 200)))
@settings(deadline=None)
def test_common_ends_equal_set_intersection(a, b):
    a, b = (sorted(s | {201}) for s in (a, b))
    in_a, in_b = common_ends(np.array(a), np.array(b))
    assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


@given(st.lists(st.sampled_from([*" \n\t\r'a1.é語🎉\x85\xa0\x00", "'s", "'LL", "the", "<|endoftext|>", "  "])).map("".join))
@settings(deadline=None, max_examples=300)
def test_short_texts_are_cut_as_the_definition_says(text):
    assert encode([text])[0] == definition.encode(" " + text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_500_000 + "a", " \n" * 99_000, "a" * 199_000])
def test_long_runs(text):
    assert encode([text])[0] == definition.encode(" " + text, add_special_tokens=False).ids


def spans(ids, pieces):
    end, found = 0, []
    for i in ids:
        found.append((i, end, end + len(pieces[i])))
        end += len(pieces[i])
    return found


def by_definition(texts):
    sides = FIRST(), SECOND()
    found = []
    for text in texts:
        cut = [encode([text or ""])[0] for encode, _ in sides]
        same = text and all(b"".join(pieces[i] for i in ids) == b" " + text.encode() for ids, (_, pieces) in zip(cut, sides))
        a, b = (spans(ids if same else [], pieces) for ids, (_, pieces) in zip(cut, sides))
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append([[i for i, s, e in side if start <= s and e <= end] for side in (a, b)])
            start = end
        found.append((len(a), len(b), groups, [(i, j) for x, y in groups for i in x for j in y]))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    for n_a, n_b, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (n_a, n_b, len(groups), len(links), sha256(written.encode()).hexdigest() if groups else "",
               sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links))


def test_equals_definition(spark):
    # Made up for the test: plain prose, strings that look like special tokens, and odd characters.
    texts = ["The unbelievable tokenizers, tokenized!", "the cat sat on the mat. The cat sat.", "Größe und Übermut 12345", "日本語のテキスト 🎉🎉",
             "<|endoftext|> and <s> are text </s>", "a▁b", "tabs\tand\nlines\r\n  ", " ", "", None, "-" * 3000, "<0x41> \x00 \x7f", "é ﬁ ½", "x",
             "word " * 1500, "the cat", "a  b   c"] + ["The cat sat on the mat, %d times." % i for i in range(30)]
    rows = [(i, t, "clash", 0) for i, t in enumerate([*texts, texts[0]])]
    rows[5] = (None, *rows[5][1:])
    df = spark.createDataFrame(rows, "doc_id long, text string, block string, pairs int").repartition(3)
    got = align(df, FIRST, SECOND).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r[0], *w) for r, w in zip(rows, by_definition([r[1] for r in rows]), strict=True)), key=str)


def test_empty_table_and_texts_without_tokens(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), FIRST, SECOND).collect() == []
    got = align(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), FIRST, SECOND).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 0, 0, 0, "", 0, 0), (2, 0, 0, 0, 0, "", 0, 0)]


def test_blocks_are_aligned_in_parts_of_bounded_size(monkeypatch):
    # Made-up texts that share most of their links.
    texts = [f"The cat sat on the mat, {i} times. Größe" for i in range(60)] + ["", "word " * 100]
    whole = Aligner(FIRST(), SECOND()).block(texts)
    seen = []

    class Watched(Aligner):
        def digests(self, cut, *args):
            seen.append(len(cut))
            return super().digests(cut, *args)

    monkeypatch.setattr(token_alignment, "PART_CHARS", 200)
    found, pairs, documents = Watched(FIRST(), SECOND()).block(texts)
    assert max(seen) < 10 and sum(seen) == len(texts)
    assert pairs.tolist() == whole[1].tolist() and documents.tolist() == whole[2].tolist()
    for name, values in whole[0].items():
        assert [np.asarray(v).tolist() for v in found[name]] == [np.asarray(v).tolist() for v in values]
