"""Shared lines against a plain count, and the index against its keys."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from snaptrail.llm.lines import PerfectHash, drop_shared_lines
from tests.llm.rows import ODD_TEXTS, documents, words

BLANKS = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, (5_000, 2))
    assert sorted(PerfectHash.build(keys).number(keys)) == list(range(5_000))
    assert len(PerfectHash.build(keys[:0]).number(keys[:0])) == 0


def test_lines_of_many_documents_go(spark):
    rng = random.Random(6)
    shared = [words(rng, 4) for _ in range(6)] + ["", "É", "é"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + (line.upper() if rng.random() < 0.3 else line)
                       for line in rng.choices([*shared, words(rng, 3)], k=rng.randint(1, 9))) for _ in range(60)] + ODD_TEXTS
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    rows = drop_shared_lines(documents(spark, texts), min_docs=12).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (key(line) and counts[key(line)] >= 12)]
        assert (row["n_lines"], row["n_dropped"], row["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0
