"""Chat formatting: marks, typed parts, and reading everything back. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools

from recaudo.llm import chat
from recaudo.llm.digests import ordered_digests

PARTS = f"conv_id long, turn long, role string, parts {chat.PARTS}, formatted string"


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, ref, width, height, seconds, pages


def test_texts_with_marks_come_back_whole(spark):
    pieces = ["<", "\\", "|", chat.START, chat.END, chat.BREAK, "\n", "é"]
    texts = [None, "", *["".join(p) for n in (1, 2, 3, 4) for p in itertools.product(pieces, repeat=n)]]
    rows = [(1, i, text if i % 3 else "assistant", text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    out = chat.format_turns(turns)
    got = {r.turn: (r.role, r.text, r.learned) for r in chat.read_turns(out).collect()}
    assert got == {i: (role or "", text or "", (text or "") if role == "assistant" else "") for _, i, role, text in rows}
    assert out.where(f"size(split(formatted, '{chat.START.replace('|', '[|]')}')) <> 2").isEmpty()


def test_parts_become_placeholders_in_order(spark):
    parts = [part("text", "look <|image|>"), part("image", ref="a.png", width=57, height=28), part(None, "and"),
             part("audio", ref="b.wav", seconds=1.5), part("document", "ignored", "c.pdf", pages=3), part("image")]
    rows = [(1, 0, "assistant", parts, "clash"), (1, None, None, None, None), (None, 1, "user", [], "clash")]
    got = {(r.conv_id, r.turn): r for r in chat.format_turns(spark.createDataFrame(rows, PARTS)).collect()}
    one = got[1, 0]
    content = "look <\\|image|>\n<|image|>\nand\n<|audio|>\n<|document|>\n<|image|>"
    assert one.formatted == f"<|im_start|>assistant\n{content}<|im_end|>\n"
    assert one.formatted[one.loss_start:one.loss_start + one.loss_chars] == content
    assert [tuple(a) for a in one.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 768), ("image", None, 1)]
    assert one.attachment_tokens == 810
    assert got[1, None].formatted == got[None, 1].formatted.replace("user", "") == "<|im_start|>\n<|im_end|>\n"
    assert got[1, None].attachments == [] and got[None, 1].loss_chars == 0


def test_another_visitor_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, 0, "user", [part("audio", seconds=2.0)], "")], PARTS)
    assert chat.format_turns(rows, chat.PartVisitor(per_second=50)).first().attachment_tokens == 100
    assert chat.read_turns(chat.format_turns(rows.limit(0))).count() == 0


def test_digests_follow_the_order(spark):
    rows = [(key, place, None if place == 3 else f"é{key}-{place}") for key in (None, 1, 2) for place in range(50)]
    frame = spark.createDataFrame(rows, "key long, place long, said string").repartition(7)
    got = {r.key: (r.said_sha256, r.said_chars) for r in ordered_digests(frame, "key", ["place"], ["said"]).collect()}
    for key in (None, 1, 2):
        text = "".join(said or "" for own, _, said in rows if own == key)
        assert got[key] == (hashlib.sha256(text.encode()).hexdigest(), len(text))
    assert ordered_digests(frame.limit(0), "key", ["place"], ["said"]).count() == 0
