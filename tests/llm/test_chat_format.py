"""Chat formatting: parts of every type, exact round trips, and digests against plain Python.

All conversations here are made up for the test.
"""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from runnel.llm.chat_format import PARTS, PartVisitor, escape, format_turns, message_digests, read_role, role_line, unescape


@given(st.text(alphabet="<\\|a>", max_size=30))
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


@given(st.lists(st.text(alphabet="<\\|x>", max_size=4) | st.none(), max_size=8))
def test_parts_read_back_as_written(texts):
    visitor = PartVisitor()
    for text in texts:
        visitor.visit({"type": "image"} if text is None else {"text": text})
    content, images = visitor.content(), texts.count(None)
    assert content.count("<|") == images
    for i in range(images):
        content = content.replace(f"<|image_{i}|>", "\0", 1)
    assert [unescape(piece) for piece in content.split("\0")] == "".join("\0" if t is None else t for t in texts).split("\0")


@given(st.text(alphabet="<\\|n\n", max_size=12))
def test_roles_keep_to_their_line(role):
    assert "\n" not in role_line(role) and "<|" not in role_line(role)
    assert read_role(role_line(role)) == role


def test_parts(spark):
    part = lambda kind, text=None, uri=None, w=None, h=None, s=None, p=None: (kind, text, uri, w, h, s, p)
    parts = [part("text", "See "), part("image", uri="a.png", w=1024, h=600), part(None, " and <|image_0|>"), part("audio", uri="b.wav", s=2.1),
             part("document", uri="c.pdf", p=3), part("odd", uri="d"), None]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)], f"conv_id long, turn long, role string, parts {PARTS}")
    first, second = format_turns(df).orderBy("turn").collect()
    assert first.formatted == "<|im_start|>user\nSee <|image_0|> and <\\|image_0|><|audio_1|><|document_2|><|document_3|><|im_end|>\n"
    assert [(a.type, a.uri, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 85 + 4 * 170), ("audio", "b.wav", 53), ("document", "c.pdf", 2400), ("document", "d", 800)]
    assert second.formatted == "<|im_start|>\n<|im_end|>\n"


def test_digests(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 2, "user", None), (1, 3, "assistant", "é😀" * 5000),
            (2, 0, "assistant", ""), (4, 0, "sys\ntem\\n", "x"), (None, 0, "user", "x"), (3, None, "user", "b"), (3, 1, "assistant", "c"), (3, 1, "assistant", "c")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int").repartition(4)
    got = {r.conv_id: r for r in message_digests(df).collect()}
    assert len(got) == 5
    for conv, r in got.items():
        own = [x for x in rows if x[0] == conv]
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert message_digests(df.where("false")).count() == 0
