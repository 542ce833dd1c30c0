"""Benchmark items in documents: whole, with replaced words, moved, and absent."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snaptrail.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, words


def test_items_are_found_through_replaced_words(spark):
    rng = random.Random(11)
    items = [words(rng, n) for n in (12, 15, 30, 60)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(90, None), (91, "too short"), (92, "")], "item_id long, text string")
    texts, expected = [], set()
    for i, item in enumerate(items):
        parts = item.split()
        replaced = [w if n % 7 != 5 else "other" for n, w in enumerate(parts)]
        shifted = parts[: len(parts) // 2] + ["extra"] + parts[len(parts) // 2:]
        for version in (parts, replaced, shifted, [w.upper() + "," for w in parts]):
            expected.add((len(texts), i))
            texts.append(words(rng, 50) + " " + " ".join(version) + " " + words(rng, 50))
        texts.append(words(rng, 40) + " " + " ".join(parts[:5]) + " " + words(rng, 40))
        texts.append(words(rng, 150))
    docs = documents(spark, texts + ODD_TEXTS).withColumn("hit", F.lit("clash"))
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == expected and len(rows) == len(expected)
    assert all(r["start"] == 50 for r in rows)
    clean = decontamination.without_contamination(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == set(range(len(texts) + len(ODD_TEXTS))) - {d for d, _ in expected}


def test_short_items_are_found_as_whole_documents(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "who wrote hamlet"), (3, "yes"), (4, "..."), (5, "one two three four five")], "item_id long, text string")
    docs = documents(spark, ["who wrote HAMLET", "tell me who wrote hamlet", "wrote hamlet who", "Yes!", "!", None, "one two three four five"])
    rows = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 0, 1.0), (0, 2, 0, 1.0), (3, 3, 0, 1.0), (6, 5, 0, 1.0)]
    assert {r["doc_id"] for r in decontamination.without_contamination(docs, benchmark).collect()} == {1, 2, 4, 5}


def found_by_comparing_everything(text: str, item: str) -> bool:
    """Lay the item over every place of the text and count its words in runs of five with at most one other word."""
    a, b = text.split(), item.split()
    agreeing = {}
    for start in range(-len(b) + 1, len(a)):
        same = [0 <= start + i < len(a) and a[start + i] == w for i, w in enumerate(b)]
        runs = [i for i in range(len(b) - 4) if sum(same[i: i + 5]) >= 4]
        if runs:
            agreeing[start] = {i + n for i in runs for n in range(5)}
    places, last = [], None
    for start in sorted(agreeing):
        if last is None or start - last > decontamination.SHIFT:
            places.append(set())
        places[-1] |= agreeing[start]
        last = start
    return max(map(len, places), default=0) >= min(0.8 * len(b), 13)


def test_equals_a_comparison_of_everything(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randint(5, 40)) for _ in range(12)]
    texts = []
    for _ in range(150):
        part = rng.choice(items).split()
        low = rng.randrange(len(part))
        part = part[low: low + rng.randint(1, 40)]
        part = [w if rng.random() > 0.12 else "other" for w in part]
        texts.append(" ".join([words(rng, rng.randint(1, 30)), *part, words(rng, rng.randint(1, 30))]))
    texts += texts[:5] + [" ".join([words(rng, 40_000), items[0], words(rng, 40_000)])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts).withColumn("print", F.create_map(F.lit("a"), F.lit(1)))
    expected = sorted((d, i) for d, text in enumerate(texts[:-1]) for i, item in enumerate(items) if found_by_comparing_everything(text, item))
    found = sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, benchmark).collect())
    assert found == [*expected, (len(texts) - 1, 0)] and len(expected) > 30
    left = {r["doc_id"] for r in decontamination.without_contamination(docs, benchmark).select("doc_id").collect()}
    assert left == set(range(len(texts))) - {d for d, _ in found}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(i, words(random.Random(i), 20)) for i in range(6)], "item_id long, text string")
    docs = documents(spark, ["some words of text that nobody asked for"])
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0
    assert decontamination.without_contamination(docs, benchmark.limit(0)).count() == 1
