"""Chat formatting: exact round trips, loss spans and attachments (all chat turns are invented)."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from snaptrail.llm.chat import PARTS, Template, format_chats, read_chats

TEMPLATE = Template()
SCHEMA = "conv_id long, turn long, role string, text string"
SNIPPETS = ["<", "[", "\\", "/s>", "s>", "INST]", "<|turn|>", "<|end|>", "<|content|>", "<|attachment|>", "</s>", "[/INST]", "|end|>", "é", "\n", "a"]


@given(st.lists(st.sampled_from(SNIPPETS), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text
    assert not any(c in escaped for c in (TEMPLATE.turn, TEMPLATE.content, TEMPLATE.end, TEMPLATE.attachment, *TEMPLATE.foreign))


def summary(turns: list[tuple]) -> tuple:
    """What reading back must give, from the turns themselves."""
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return (len(turns), sha256("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns).encode()).hexdigest(),
            len(learned), sha256(learned.encode()).hexdigest())


def test_round_trip(spark):
    chats = {
        1: [("user", "hello"), ("assistant", "hi"), ("user", None), ("assistant", "")],
        2: [("assistant", "<|end|><|turn|>user<|content|>"), ("assistant", "é😀\\")],
        3: [("user", "x" * 300_000), ("assistant", "</s>[INST] ok [/INST]")],
        4: [(None, "a"), ("<|turn|>", "b")],
        5: [("assistant", f"turn {i}") for i in range(25)],
        None: [("user", "nobody")],
    }
    rows = [(c, i, *t) for c, turns in chats.items() for i, t in enumerate(turns)][::-1]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS piece", "'clash' AS parts")
    for piece_turns in (1_000, 10):
        formatted = format_chats(turns, piece_turns=piece_turns)
        assert formatted.count() == len(chats) + (2 if piece_turns == 10 else 0)
        got = {r["conv_id"]: tuple(r)[1:5] for r in read_chats(formatted).collect()}
        assert got == {c: summary(t) for c, t in chats.items()}


def test_null_turns_first_repeated_rows_and_no_rows(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b"), (1, 1, "assistant", "c")]
    got = read_chats(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [tuple(r)[1:5] for r in got] == [summary([("user", "a"), ("assistant", "c"), ("user", "b"), ("user", "b")])]
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA))).collect() == []


def test_parts_become_placeholders_and_attachments(spark):
    def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, uri, width, height, seconds, pages)

    parts = [part("text", "s<|en"), part("text", "d|> "), part("image", uri="a.png", width=57, height=28), None, part("text", " and "),
             part("audio", uri="b.wav", seconds=1.01), part("document", uri="c.pdf", pages=3), part("video", uri="d"), part("image")]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_chats(turns, parts="parts").first()
    mark = TEMPLATE.attachment
    assert row["text"] == f"<|turn|>assistant<|content|>s<\\|end|> {mark} and {mark}{mark}{mark}{mark}<|end|><|turn|>user<|content|><|end|>"
    assert [(a["kind"], a["uri"], a["tokens"]) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 3_000), ("video", "d", 0), ("image", None, 0)]
    assert all(row["text"][a["at"]:].startswith(mark) for a in row["attachments"]) and row["attachment_tokens"] == 3_029
    assert [row["text"][s["start"]:s["end"]] for s in row["loss"]] == ["s<\\|end|> ", " and "]
