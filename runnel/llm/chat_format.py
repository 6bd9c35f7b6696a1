"""Chat formatting: turns made of typed parts become one marked-up text with a loss mask.

A turn is `<|im_start|>role`, a line feed, its content, `<|im_end|>` and a line feed. Content is a list of
parts; a visitor turns each into text: text parts as they are, images, audio and documents into
numbered placeholders, whose source and cost in tokens are recorded. Control strings inside texts are
escaped so that the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

PARTS = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"

TILE_PIXELS = 512
TOKENS_PER_TILE = 170
TOKENS_PER_IMAGE = 85
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 800


def escape(text: str) -> str:
    """No `<|` is left: it gets a backslash inside, and one more where it had some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undoes `escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def role_line(role: str) -> str:
    """The role on a line of its own, whatever it holds."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(line: str) -> str:
    """Undoes `role_line`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class PartVisitor:
    """Flattens one turn's parts to text and lists its attachments in order."""

    def __init__(self):
        self.pieces: list[str] = []
        # Neighbouring text parts are escaped as one, as together they may spell a control string.
        self.text = ""
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Calls the method for the part's type; unknown types count as documents, no type as text."""
        kind = (part.get("type") or "text").lower()
        getattr(self, f"visit_{kind}" if kind in ("text", "image", "audio") else "visit_document")(part)

    def visit_text(self, part: dict) -> None:
        self.text += part.get("text") or ""

    def content(self) -> str:
        """All parts visited so far."""
        self.pieces.append(escape(self.text))
        self.text = ""
        return "".join(self.pieces)

    def visit_image(self, part: dict) -> None:
        tiles = math.ceil((part.get("width") or 1) / TILE_PIXELS) * math.ceil((part.get("height") or 1) / TILE_PIXELS)
        self._attach("image", part, TOKENS_PER_IMAGE + tiles * TOKENS_PER_TILE)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 1) * TOKENS_PER_PAGE)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.pieces += [escape(self.text), f"<|{kind}_{len(self.attachments)}|>"]
        self.text = ""
        self.attachments.append({"type": kind, "uri": part.get("uri"), "tokens": tokens})


_ATTACHMENTS = pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, starts, ends, attached = [], [], [], []
        for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist(), strict=True):
            visitor = PartVisitor()
            for part in parts or []:
                visitor.visit(part or {})
            head = f"{START}{role_line(role or '')}\n"
            content = visitor.content()
            texts.append(f"{head}{content}{END}")
            trained = role == TRAINED_ROLE
            starts.append(len(head) if trained else 0)
            ends.append(len(head) + len(content) if trained else 0)
            attached.append(visitor.attachments)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
             pa.array(attached, _ATTACHMENTS)], ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])


def format_turns(turns: DataFrame) -> DataFrame:
    """Formats turns (`conv_id`, `turn`, `role`, `parts`), one row each; in order they make the conversation.

    `formatted` is the turn's text. The loss counts on its characters from `loss_start` to `loss_end`
    (exclusive), which are an assistant's content and nothing for others. `attachments` lists `type`,
    `uri` and `tokens` per placeholder. Null roles and parts are empty; repeated
    rows are formatted each; texts of any length are kept whole; an empty table gives no rows; other
    columns are not read.
    """
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", F.col("parts").cast(PARTS).alias("parts")).mapInArrow(
        _format, "conv_id long, turn long, formatted string, loss_start long, loss_end long, attachments array<struct<type:string,uri:string,tokens:long>>")


def text_parts(messages: DataFrame) -> DataFrame:
    """Plain messages (`conv_id`, `turn`, `role`, `text`) as turns with one text part each."""
    empty = {"type": F.lit("text"), "text": F.coalesce("text", F.lit("")), "uri": F.lit(None), "width": F.lit(None), "height": F.lit(None),
             "seconds": F.lit(None), "pages": F.lit(None)}
    return messages.select("conv_id", "turn", "role", F.array(F.struct(*[v.alias(k) for k, v in empty.items()])).cast(PARTS).alias("parts"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the conversations of a partition sorted by conversation and turn, held one at a time."""
    current, open_ = None, False
    out: list[tuple] = []

    def close():
        out.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    for batch in batches:
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if not open_ or conv != current:
                if open_:
                    close()
                current, open_, n, chars, loss_chars, turns, loss = conv, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for body in text.split(START)[1:]:
                role, _, content = body.removesuffix(END).partition("\n")
                turns.update(f"{read_role(role)}\n{unescape(content)}\n".encode())
                n += 1
            trained = unescape(text[start:end])
            loss.update(trained.encode())
            loss_chars += len(trained)
            chars += len(text)
        if out:
            yield table(out)
            out.clear()
    if open_:
        close()
        yield table(out)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back and sums up each conversation.

    Returns `conv_id`, `n_turns`, `turns_sha256` (role, line feed, text, line feed per turn),
    `loss_chars` and `loss_sha256` (all text under the loss mask) and `formatted_chars`. Turns with
    equal numbers are taken in the order of their formatted text. Each conversation passes through
    one task as a stream, so its length is not bound by memory.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def message_digests(messages: DataFrame) -> DataFrame:
    """Formats plain messages (`conv_id`, `turn`, `role`, `text`) and sums up what can be read back."""
    return conversation_digests(format_turns(text_parts(messages)))
