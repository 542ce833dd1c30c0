"""Repeated passages against a search through all positions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from snaptrail.llm import passages
from tests.llm.rows import ODD_TEXTS, documents, words

LENGTH, CHOICE = 40, 20


def cut(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    raws = [(t or "").encode() for t in texts]
    counts = Counter(raw[i: i + LENGTH] for raw in raws for i in range(len(raw) - LENGTH + 1))
    rows = []
    for raw in raws:
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            if counts[raw[i: i + LENGTH]] > 1:
                gone[i: i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    return rows


@pytest.mark.parametrize("large_group", [passages.LARGE_GROUP, 2])
def test_every_repeated_byte_goes(spark, monkeypatch, large_group):
    monkeypatch.setattr(passages, "LARGE_GROUP", large_group)
    monkeypatch.setattr(passages, "CHUNK", 150)
    rng = random.Random(8)
    known = [words(rng, 30, "abé") for _ in range(8)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(1, 4)):
            text = rng.choice(known)
            start = rng.randint(0, 60)
            parts += [text[start: start + rng.randint(20, 90)], words(rng, rng.randint(0, 12))]
        texts.append("".join(parts))
    texts += [texts[0], texts[0], "ab" * 60, "x" * 39, "y" * 41, *ODD_TEXTS]
    rows = passages.remove_repeated_passages(documents(spark, texts), LENGTH, CHOICE).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows] == cut(texts)


def test_empty_table(spark):
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0
