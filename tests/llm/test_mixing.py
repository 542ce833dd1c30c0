"""Source mixing: targets by hand, words taken near their target, curriculum order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from snaptrail.llm.mixing import curriculum, mix_sources, source_targets, training_time
from tests.llm.rows import ODD_TEXTS, documents, words


def targets_by_rounds(sizes: list[tuple[str | None, int]], most: float = 3.0) -> dict:
    """Share, cut at the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weights = {s: i % 3 + 1 for i, (s, _) in enumerate(order)}
    size, target, left = dict(sizes), dict.fromkeys(weights, 0.0), float(sum(n for _, n in sizes))
    open_ = {s for s in weights if size[s]}
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * size[s]) for s in open_)
        target = {s: min(t, most * size[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * size[s]}
    return target


@pytest.mark.parametrize("sizes", [
    [("a", 100), ("b", 100), ("c", 100)], [("a", 1000), ("b", 1), ("c", 10), (None, 5), ("", 0)], [("é", 7), ("z", 1), ("Z", 400), ("y", 20)],
    [("a", 0)], [("a", 5)]])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(targets_by_rounds(sizes))


def test_training_time_inverts_the_schedule(spark):
    rows = spark.range(101).select((F.col("id") / 100).alias("t"), F.explode(F.array(F.lit(1.0), F.lit(3.0), F.lit(5.0))).alias("last"))
    spent = (F.col("t") + (F.col("last") - 1) * F.col("t") * F.col("t") / 2) / ((1 + F.col("last")) / 2)
    for r in rows.select("t", training_time(spent, F.lit(1.0), F.col("last")).alias("back")).collect():
        assert r["back"] == pytest.approx(r["t"])


def test_words_taken_are_near_the_targets(spark):
    rng = random.Random(9)
    texts = [words(rng, rng.randint(1, 30)) for _ in range(900)] + ODD_TEXTS
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources).withColumn("size", F.lit("clash")).withColumn("order", F.lit(1))
    rows = mix_sources(docs).select("doc.*", F.col("target"), F.size("positions").alias("copies"), "source_size").collect()
    taken, target = {}, {}
    for r in rows:
        n = len((r["text"] or "").split())
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * n
        target[r["source"]] = r["target"]
        assert r["copies"] <= 3 and r["size"] == "clash"
    assert len(rows) == len(texts)
    assert all(abs(taken[s] - target[s]) <= 15 for s in target)  # half of the longest document
    ordered = curriculum(docs)
    assert ordered.columns == docs.columns and ordered.count() == sum(r["copies"] for r in rows)
    assert curriculum(documents(spark, [])).count() == 0
