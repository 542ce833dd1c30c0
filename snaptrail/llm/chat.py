"""Format conversations for training: one marked-up text each, with the spans that count for the loss.

The content of a turn is a list of typed parts.  A visitor flattens them in
order: texts are escaped, and images, audio and documents leave a placeholder in
the text and an attachment with the number of tokens it will take.

Control strings inside texts get a backslash behind their first character, or one
more if they have some, so no text can pass for markup and reading takes exactly
the added backslash away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = ("conv_id long, piece long, text string, n_turns long, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<kind:string,uri:string,at:long,tokens:long>>, attachment_tokens long")
SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# The same schemas as Arrow batches hold them.
SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
ATTACHMENT = pa.struct({"kind": pa.string(), "uri": pa.string(), "at": pa.int64(), "tokens": pa.int64()})
FORMATTED_ARROW = pa.schema({
    "conv_id": pa.int64(), "piece": pa.int64(), "text": pa.string(), "n_turns": pa.int64(), "loss": pa.list_(SPAN),
    "attachments": pa.list_(ATTACHMENT), "attachment_tokens": pa.int64()})
SUMMARY_ARROW = pa.schema({
    "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
    "formatted_chars": pa.int64()})


@dataclass(frozen=True)
class Template:
    """Markers of a turn and what attachments cost.  Control strings hold no second opening character."""

    turn: str = "<|turn|>"
    content: str = "<|content|>"
    end: str = "<|end|>"
    attachment: str = "<|attachment|>"
    # Markers of widespread chat templates, which tokenizers may take for control tokens.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned_role: str = "assistant"
    image_patch: int = 28
    audio_tokens_per_second: float = 25
    document_tokens_per_page: int = 1_000

    @cached_property
    def control(self) -> list[tuple[str, str]]:
        return [(re.escape(c[0]), re.escape(c[1:])) for c in (self.turn, self.content, self.end, self.attachment, *self.foreign)]

    @cached_property
    def unescaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={first})(?=\\*{rest})" for first, rest in self.control))

    @cached_property
    def escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in self.control))

    @cached_property
    def formatted_turn(self) -> re.Pattern:
        turn, content, end = map(re.escape, (self.turn, self.content, self.end))
        return re.compile(f"{turn}(.*?){content}(.*?){end}", re.DOTALL)

    def escape(self, text: str) -> str:
        return self.unescaped.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)


@dataclass
class Piece:
    """The formatted turns of a conversation, or of a stretch of a very long one."""

    template: Template
    key: tuple
    length: int = 0
    texts: list[str] = field(default_factory=list)
    n_turns: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.texts.append(text)
        self.length += len(text)

    def add_turn(self, role: str, parts: list[dict]) -> None:
        self.write(self.template.turn + self.template.escape(role) + self.template.content)
        for part in parts:
            start = self.length
            self.visit(part)
            if role == self.template.learned_role and part["kind"] == "text" and self.length > start:
                self.loss.append({"start": start, "end": self.length})
        self.write(self.template.end)
        self.n_turns += 1

    def visit(self, part: dict) -> None:
        visits = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio, "document": self.visit_document}
        visits.get(part["kind"], self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.write(self.template.escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (ceil((part[side] or 0) / self.template.image_patch) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * self.template.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.template.document_tokens_per_page)

    def visit_other(self, part: dict) -> None:
        self.attach(part, 0)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "at": self.length, "tokens": tokens})
        self.write(self.template.attachment)

    def row(self) -> dict:
        return {"conv_id": self.key[0], "piece": self.key[1], "text": "".join(self.texts), "n_turns": self.n_turns, "loss": self.loss,
                "attachments": self.attachments, "attachment_tokens": sum(a["tokens"] for a in self.attachments)}


def text_part(text: str = "text") -> Column:
    """The parts of a turn that is a plain text; null counts as empty."""
    empty = {name: F.lit(None) for name in ("uri", "width", "height", "seconds", "pages")}
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), *[c.alias(n) for n, c in empty.items()])).cast(PARTS)


def joined_texts(parts: list[dict | None]) -> list[dict]:
    """The parts with neighbouring texts in one, so that no control string hides between two of them."""
    out: list[dict] = []
    for part in filter(None, parts):
        if part["kind"] == "text" and out and out[-1]["kind"] == "text":
            out[-1] = part | {"text": (out[-1]["text"] or "") + (part["text"] or "")}
        else:
            out.append(part)
    return out


def in_order(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Rows of a group next to each other and sorted, in one task."""
    return rows.repartition(*group).sortWithinPartitions(*group, *order)


def format_chats(turns: DataFrame, template: Template = Template(), parts: str | None = None, piece_turns: int = 1_000) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text or the column ``parts``, see PARTS).

    ``text`` is the formatted conversation, ``loss`` the spans of it that the
    model learns to write (code points, end exclusive): the texts of the learned
    role.  ``attachments`` follow the order of their placeholders; ``at`` is where
    a placeholder starts, ``tokens`` what replaces it.  Images take a token for each
    patch, audio for its seconds, documents for their pages, other kinds none.

    Turns are ordered by ``turn``, null first, equal numbers by role and text.  Null
    roles, texts and parts count as empty, and null ids form one conversation.  One
    whose turn numbers pass ``piece_turns`` continues in further rows, numbered by
    ``piece``, so that a conversation of any length fits in memory.
    """
    content = F.coalesce(parts, F.array()).cast(PARTS) if parts else text_part()
    piece = F.greatest(F.coalesce(F.floor(F.col("turn") / piece_turns), F.lit(0)), F.lit(0)).alias("piece")
    rows = turns.select("conv_id", piece, "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = (row["conv_id"], row["piece"])
                if current is None or current.key != key:
                    done += [current.row()] if current else []
                    current = Piece(template, key)
                current.add_turn(row["role"], joined_texts(row["parts"]))
            yield pa.RecordBatch.from_pylist(done, schema=FORMATTED_ARROW)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=FORMATTED_ARROW)

    return in_order(rows, ["conv_id", "piece"], ["turn", "role", "parts"]).mapInArrow(run, FORMATTED)


@dataclass
class Reading:
    """What has been read of one conversation."""

    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0
    turns: object = field(default_factory=sha256)
    learned: object = field(default_factory=sha256)

    def read(self, template: Template, text: str, loss: list[dict]) -> None:
        for role, content in template.formatted_turn.findall(text):
            self.turns.update(f"{template.unescape(role)}\n{template.unescape(content)}\n".encode())
            self.n_turns += 1
        for span in loss:
            learned = template.unescape(text[span["start"]:span["end"]])
            self.learned.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted_chars += len(text)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.learned.hexdigest(), "formatted_chars": self.formatted_chars}


def read_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations say when they are read back, one row for each.

    ``turns_sha256`` digests role and text of every turn, each followed by a line
    break; ``loss_chars`` and ``loss_sha256`` cover the text under the loss spans.
    Both are taken from ``text`` and ``loss`` alone, with the escapes removed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    done += [current.row()] if current else []
                    current = Reading(row["conv_id"])
                current.read(template, row["text"], row["loss"])
            yield pa.RecordBatch.from_pylist(done, schema=SUMMARY_ARROW)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=SUMMARY_ARROW)

    return in_order(formatted.select("conv_id", "piece", "text", "loss"), ["conv_id"], ["piece"]).mapInArrow(run, SUMMARY)
