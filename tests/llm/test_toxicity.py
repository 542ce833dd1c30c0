"""Toxicity model: held-out precision and recall on invented insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snaptrail.llm.common import held_out
from snaptrail.llm.toxicity import fit_toxicity, toxicity_of
from tests.llm.rows import ODD_TEXTS, documents, words


def test_held_out_precision_and_recall(spark):
    rng = random.Random(2)
    toxic = [rng.random() < 0.2 for _ in range(2_000)]
    texts = []
    for bad in toxic:
        parts = words(rng, rng.randint(5, 60)).split()
        if bad:  # made-up insults, inflected
            parts[rng.randint(0, len(parts) - 1)] = rng.choice(["zorgler", "mublet"]) + rng.choice(["", "a", "en", "ish"])
        texts.append(" ".join(parts))
    docs = documents(spark, texts + ODD_TEXTS).withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(5, None), (10**6, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("unseen"), toxicity_of(spark, model)("text").alias("score")).collect()
    tested = [(toxic[r["doc_id"]], r["score"] >= 0.3) for r in rows if r["unseen"] and r["doc_id"] < len(toxic)]
    hits = sum(a and b for a, b in tested)
    assert hits > 0.9 * sum(a for a, _ in tested) and hits > 0.9 * sum(b for _, b in tested)
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert len(model.index) < 2_000


def test_without_labels(spark):
    docs = documents(spark, ["a", None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity_of(spark, model)("text")).collect()] == [0.5, 0.5]


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert docs.select(toxicity_of(spark, fit_toxicity(docs, labels))("text")).collect() == []
