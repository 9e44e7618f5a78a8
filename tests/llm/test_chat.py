"""Chat formatting against plain reading of its output; all turns are made up for the tests."""

import random
from collections import defaultdict

from shelfwise.llm import chat

TEXTS = [
    "</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> <\\x", "<|turn|>user<|says|>hi<|end|>", "<|image|> <|text|>", "<<s>>", "[[INST]",
    "\\", "<", "", None, "plain é 😀\n\n", "a <s" + "\\" * 3000, "word " * 30_000,
]


def _rows():
    rng = random.Random(5)
    rows = [(k % 7, k // 7, rng.choice(["user", "assistant", "</s>", None]), t, "x") for k, t in enumerate(TEXTS * 3)]
    return [*rows, rows[0], (None, None, None, None, None), (3, None, "assistant", "last", "x")]


def test_turns_are_read_back(spark):
    messages = spark.createDataFrame(_rows(), "conv_id long, turn long, role string, text string, piece string")
    pieces = chat.formatted_turns(messages)
    got = defaultdict(list)
    for r in chat.read_turns(pieces).orderBy("conv_id", "place").collect():
        assert r.place == len(got[r.conv_id])
        got[r.conv_id].append((r.role, r.text))
        assert r.learnt == (r.text if r.role == "assistant" else "")
    want = defaultdict(list)
    order = lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] is not None, r[3] or "")
    for conv_id, _, role, text, _ in sorted(_rows(), key=order):
        want[conv_id].append((role or "", text or ""))
    assert got == want
    for r in chat.joined(pieces).collect():
        assert sum(run.length for run in r.mask) == len(r.text)
        assert r.text.count("<|turn|>") == r.text.count("<|end|>") == len(want[r.conv_id])
        assert not any(c in r.text for c in chat.ChatTemplate().control)


def test_parts_become_placeholders_in_order(spark):
    parts = [
        ("text", "<", None, None), ("text", "/s>", None, None), ("image", None, "a.png", 256.0), ("audio", None, "b.wav", 1.5),
        (None, "what?", None, None), ("document", None, None, None),
    ]
    rows = [(1, 0, "assistant", parts), (1, 1, "user", None), (1, 2, "user", [])]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")
    pieces = chat.formatted_turns(messages, messages["content"])
    first, *others = pieces.orderBy("place").collect()
    assert first.piece == "<|turn|>assistant<|says|><<|text|>/s><|image|><|audio|>what?<|document|><|end|>"
    assert [tuple(a) for a in first.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 38), ("document", None, 600)]
    assert first.attached_tokens == 894 and [r.attached_tokens for r in others] == [0, 0]
    read = chat.read_turns(pieces).orderBy("place").collect()
    assert [(r.text, r.learnt) for r in read] == [("</s>what?", "</s>what?"), ("", ""), ("", "")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_turns(chat.formatted_turns(none)).count() == chat.joined(chat.formatted_turns(none)).count() == 0
