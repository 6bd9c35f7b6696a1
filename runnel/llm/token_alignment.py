"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same byte, the text can be cut
for both, which gives the smallest groups of tokens that cover the same bytes. The common ends are found
by a galloping intersection: the shorter list of ends drives, and each of its ends is searched in the
longer list from where an earlier search stopped, first in steps that double, then by halves. The ranks of
common ends in both lists give each group's tokens.

Tokens of a group are linked. How many documents hold a link tells true counterparts from chance, so the
links are counted over the corpus and looked up again for each document. Documents are handled in blocks
that count and look up each link once, however many of their documents hold it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import Stages, whole_text
from runnel.sources.tables import load_table

# A tokenizer: a function from texts to the token ids of a space and the text, and the bytes of each id.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]
BLOCK_BYTES = 4 << 20
# Aligning takes some 70 times the room of the text, so a block is made of parts. A longer text is a part of its own.
PART_CHARS = 1 << 19
# Lists of ids take many times the room of their text, so they are made for so much text at once.
ENCODED_CHARS = 1 << 18
# How byte-level vocabularies part texts before merging: endings, words, numbers, signs and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster encoder can't take white space of a million characters, so longer texts get the other one.
LONG_TEXT = 200_000
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_bpe(definition: str) -> Tokenizer:
    """From the JSON text of a byte-level BPE tokenizer whose ids follow the order of its merges.

    Special tokens inside texts are plain text.
    """
    import tiktoken
    from tokenizers import Tokenizer as Definition

    slow = Definition.from_str(definition)
    slow.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and the others as the letters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = slow.get_added_tokens_decoder()
    names = [slow.id_to_token(i) for i in range(slow.get_vocab_size())]
    pieces = [name.encode() if i in special else bytes(byte_of[c] for c in name) for i, name in enumerate(names)]
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, special_tokens={}, mergeable_ranks={p: i for i, p in enumerate(pieces) if i not in special})

    def encode(text: str) -> list[int]:
        return fast.encode_ordinary(text) if len(text) < LONG_TEXT else slow.encode(text, add_special_tokens=False).ids

    return lambda texts: [encode(" " + t) for t in texts], pieces


def piece_model(model: bytes) -> Tokenizer:
    """From the bytes of a SentencePiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    pieces = [bytes([int(name[1:-1], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return lambda texts: processor.encode(texts, num_threads=1), pieces


def _places(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of `short` the first place in `long` with no smaller value.

    Every eighth value is searched first, and the ones after it gallop from where it stopped, all at once.
    """
    low = np.repeat(_places(short[::8], long), 8)[:len(short)] if len(short) > 1 else np.zeros(len(short), np.int64)
    high = low.copy()
    behind, step = np.flatnonzero(long[low] < short), 1
    while len(behind):
        low[behind] = high[behind]
        high[behind] = np.minimum(high[behind] + step, len(long) - 1)
        behind = behind[long[high[behind]] < short[behind]]
        step *= 2
    apart = np.flatnonzero(high - low > 1)
    while len(apart):
        middle = (low[apart] + high[apart]) // 2
        before = long[middle] < short[apart]
        low[apart[before]] = middle[before]
        high[apart[~before]] = middle[~before]
        apart = apart[high[apart] - low[apart] > 1]
    return high


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in both ascending lists of the values they share. The last value of both must be the same."""
    places = _places(short, long)
    found = np.flatnonzero(long[places] == short)
    return found, places[found]


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of either side in each group, from the lengths of the tokens in bytes.

    Texts may lie one after another: both sides of a text are equally long, so no group reaches over its end.
    """
    if not len(a):
        return a, b
    ends = np.cumsum(a), np.cumsum(b)
    ranks = common_ends(*ends) if len(a) <= len(b) else common_ends(*ends[::-1])[::-1]
    return np.diff(ranks[0], prepend=-1), np.diff(ranks[1], prepend=-1)


def _inside(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, … for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def links(document: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
    """Distinct links of a block, and for each document which of them it holds and how often.

    `document` and the sizes have an entry per group; `a` and `b` are the groups' token ids in order.
    Returns the links (the id of `a` in the upper half), and a document, link and number per pair of both.
    """
    def distinct(ids: np.ndarray, sizes: np.ndarray):
        keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times

    group, of_a, times_a = distinct(a, size_a)
    group_b, of_b, times_b = distinct(b, size_b)
    held = np.bincount(group_b, minlength=len(size_b))
    partners = held[group]
    with_b = np.repeat((np.cumsum(held) - held)[group], partners) + _inside(partners)
    pairs, link = np.unique(np.repeat(of_a, partners) << 32 | of_b[with_b], return_inverse=True)
    owner = np.repeat(document[group], partners) * max(len(pairs), 1) + link
    order = np.argsort(owner, kind="stable")
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    times = (np.repeat(times_a, partners) * times_b[with_b])[order]
    owner = owner[order][first]
    return pairs, owner // max(len(pairs), 1), owner % max(len(pairs), 1), np.add.reduceat(times, first) if len(first) else times


def _parts(texts: list[str], size: int) -> Iterator[list[str]]:
    """The texts in runs of at most `size` characters; a longer text is alone."""
    start = 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end]) <= size):
            chars += len(texts[end])
            end += 1
        yield texts[start:end]
        start = end


class Aligner:
    """Aligns blocks of texts cut by two tokenizers."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.sides = a, b
        self.lengths = [np.array([len(p) for p in pieces]) for _, pieces in self.sides]
        # Each id as text, with the sign that follows it inside its side and at the end of it.
        self.written = [f"{i}{sign}" for (_, pieces), signs in zip(self.sides, (",|", ",;")) for sign in signs for i in range(len(pieces))]

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of both sides per text; none where a side doesn't give back the text's bytes."""
        for part in _parts(texts, ENCODED_CHARS):
            for text, *ids in zip(part, *(encode(part) for encode, _ in self.sides)):
                data = b" " + text.encode()
                whole = text and all(b"".join(map(pieces.__getitem__, i)) == data for i, (_, pieces) in zip(ids, self.sides))
                yield ids if whole else ([], [])

    def block(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """A column of results per name with an entry per text, the block's links, and how many texts hold each."""
        columns, pairs, documents = zip(*(self.part(part) for part in _parts(texts, PART_CHARS)))
        every, place = np.unique(np.concatenate(pairs), return_inverse=True)
        starts = np.cumsum([0, *map(len, pairs)])
        for found, start in zip(columns, starts):
            found["links"] = [place[start + link] for link in found["links"]]
        merged = {name: [value for found in columns for value in found[name]] for name in columns[0]}
        return merged, every, np.bincount(place, np.concatenate(documents), len(every)).astype(np.int64)

    def part(self, texts: list[str]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """As `block`, all at once."""
        cut = [[np.array(ids, np.int64) for ids in pair] for pair in self.tokens(texts)]
        a, b = (np.concatenate([pair[i] for pair in cut]) for i in (0, 1))
        n_a, n_b = (np.array([len(pair[i]) for pair in cut]) for i in (0, 1))
        size_a, size_b = group_sizes(self.lengths[0][a], self.lengths[1][b])
        document = np.repeat(np.arange(len(texts)), n_a)[np.cumsum(size_a) - 1]
        pairs, owner, link, times = links(document, a, b, size_a, size_b)
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
        found = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(document, minlength=len(texts)),
            "n_links": np.bincount(document, size_a * size_b, len(texts)).astype(np.int64),
            "groups_sha256": self.digests(cut, a, b, size_a, size_b), "links": np.split(link, ends), "times": np.split(times, ends)}
        return found, pairs, np.bincount(link, minlength=len(pairs))

    def digests(self, cut, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> list[str]:
        """Hash of each text's groups, written as `a1,a2|b1;a3|b2,b3` with decimal ids."""
        n_a, n_b = map(len, self.lengths)
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        signs = np.empty(len(a) + len(b), np.int64)
        a, b = a.copy(), b + 2 * n_a
        a[end_a - 1] += n_a
        b[end_b - 1] += n_b
        signs[np.arange(len(a)) + np.repeat(end_b - size_b, size_a)] = a
        signs[np.arange(len(b)) + np.repeat(end_a, size_b)] = b
        done, found = 0, []
        for ids_a, ids_b in cut:
            own = signs[done:done + len(ids_a) + len(ids_b)].tolist()
            done += len(own)
            found.append(sha256("".join(map(self.written.__getitem__, own))[:-1].encode()).hexdigest() if own else "")
        return found


def _blocks(first: Callable[[], Tokenizer], second: Callable[[], Tokenizer]):
    """Documents to a row each, and a row per block with its links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first(), second())
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([0, *(len(t.as_buffer()) for t in batch.column("text"))])
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + BLOCK_BYTES, "right")) - 1)
                part = batch.slice(start, end - start)
                found, pairs, documents = aligner.block(part.column("text").to_pylist())
                n, numbers = part.num_rows, pa.list_(pa.int64())
                columns = {"block": pa.array([block] * (n + 1)), "id": pa.concat_arrays([part.column("id"), pa.nulls(1, part.column("id").type)])}
                columns |= {c: pa.array([*map(int, found[c]), None], pa.int64()) for c in _COUNTS}
                columns["groups_sha256"] = pa.array([*found["groups_sha256"], None], pa.string())
                columns |= {c: pa.array([*found[c], None], numbers) for c in ("links", "times")}
                columns |= {"pairs": pa.array([None] * n + [pairs], numbers), "documents": pa.array([None] * n + [documents], numbers)}
                yield pa.RecordBatch.from_pydict(columns)
                block += 1
                start = end
    return run


def _sums(documents: pa.Table, known: pa.Table) -> pa.Table:
    """Documents of a block with sums over their links, given each link's count and whether it is its token's best."""
    counts = np.zeros((2, known.num_rows), np.int64)
    counts[:, known.column("place").to_numpy()] = known.column("count").to_numpy(), known.column("best").to_numpy()
    links, times = (documents.column(c).combine_chunks() for c in ("links", "times"))
    ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    held = counts[:, links.flatten().to_numpy()] * times.flatten().to_numpy()
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(held, axis=1)], axis=1)[:, ends]
    count_sum, best = np.diff(sums, axis=1)
    return pa.table({c: documents.column(c) for c in ("id", *_COUNTS, "groups_sha256")} | {"n_best": best, "count_sum": count_sum})


def align(docs: DataFrame, first: Callable[[], Tokenizer], second: Callable[[], Tokenizer], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned tokens per document: one row per input row, with `id_col` and these columns.

    `n_a`, `n_b`: tokens of the first and second tokenizer; `n_groups`: groups cut at common ends;
    `n_links`: pairs of a token of each side in one group; `count_sum`: over the links, how many documents
    hold the same pair of ids linked; `n_best`: links of which no other link of their first id is held by
    more documents; `groups_sha256`: hash of the groups, as in `Aligner.digests`.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and an empty hash.
    Repeated rows count as documents of their own; null ids stay. Texts are cut whole, however long. An
    empty table gives no rows. Other columns are not read. `first` and `second` make the tokenizers in
    each task.
    """
    stages = Stages(docs.sparkSession, "token-alignment")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    counts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    cut = stages.keep(texts.mapInArrow(_blocks(first, second), f"block long, id {kind}, {counts}, links array<long>, times array<long>, "
                                                              "pairs array<long>, documents array<long>"), "cut")
    held = cut.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held")).select(
        "block", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    known = stages.keep(held.groupBy("pair").agg(F.sum("documents").alias("count")), "known")
    token = F.call_function("shiftright", F.col("pair"), F.lit(32)).alias("token")
    # One row per id of the first vocabulary at most.
    most = F.broadcast(known.groupBy(token).agg(F.max("count").alias("most")))
    known = known.withColumn("token", token).join(most, "token").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    found = held.select("block", "place", "pair").join(known, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    report = cut.where("pairs is null").groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(
        _sums, f"id {kind}, {counts}, n_best long, count_sum long")
    return report.withColumnRenamed("id", id_col)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Aligns a byte-level vocabulary of 50,000 tokens with one of 32,000 pieces over all documents.

    `tokenizers_dir` holds the files of both; it defaults to the environment variable TOKENIZER_DIR. Only
    the driver reads them.
    """
    folder = Path(tokenizers_dir or os.environ["TOKENIZER_DIR"])
    return align(load_table(spark, tables_dir, "documents"), partial(byte_level_bpe, (folder / "byte_bpe_50k.json").read_text("utf-8")),
                 partial(piece_model, (folder / "piece_bpe_32k.model").read_bytes()))
