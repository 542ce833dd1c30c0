"""Embedding groups against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from snaptrail.llm import embeddings
from tests.llm.test_simhash import groups_of


def test_links_and_groups_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 60)  # small blocks, so that groups are cut into parts
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    close = np.repeat(base[:1], 150, axis=0) + rng.standard_normal((150, 16)) * 0.05
    few = np.repeat(base[1:6], 3, axis=0) + rng.standard_normal((15, 16)) * 0.05
    x = np.concatenate([base, close, few, base[7:8], base[7:8] * 2])
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1]]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(1_000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embeddings.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}

    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    low = groups_of(np.argwhere(near).tolist(), range(len(x)))
    assert len(found) == len(rows)
    assert [found[i]["n_links"] for i in range(len(x))] == near.sum(axis=1).tolist()
    assert {i: found[i]["component_id"] for i in range(len(x))} == low
    assert all(found[1_000 + i]["n_links"] == 0 and found[1_000 + i]["component_id"] == 1_000 + i for i in range(6))
    assert found[1_006]["n_links"] == found[1_007]["n_links"] == 1


def pairs_at(cosine: float, x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one at the given cosine."""
    away = rng.standard_normal(x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    return cosine * x + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)


def linked(spark, x: np.ndarray) -> list[int]:
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    return [r["n_links"] for r in embeddings.group_vectors(rows).orderBy("vec_id").collect()]


def test_pairs_among_many_vectors_that_stand_nearly_as_close(spark):
    rng = np.random.default_rng(5)
    x = np.sqrt(0.7) * np.eye(64)[0] + np.sqrt(0.3) * rng.standard_normal((6_000, 64)) / 8
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x = np.concatenate([x, pairs_at(0.901, x[:200], rng)])
    assert linked(spark, x) == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()


def test_recall_of_many_passes(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "MOVE", 1)  # small buckets, as a large table has them
    rng = np.random.default_rng(6)
    x = rng.standard_normal((3_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = linked(spark, np.concatenate([x, pairs_at(0.901, x[:1_000], rng)]))
    assert sum(found[:1_000]) >= 995 and sum(found[1_000:3_000]) == 0


def test_passes_reach_the_recall_at_every_size():
    x = np.random.default_rng(7).standard_normal((500, 64))
    sample = embeddings.pack(pd.Series(list(x)))
    plans = [embeddings.cheapest_passes(sample, "f8", n, 0.9, 0.999) for n in (10_000, 1_000_000, 100_000_000)]
    together = 1 - np.arccos(0.9) / np.pi
    assert plans[0] == (0, 1) and plans[1][0] < plans[2][0]
    assert all(1 - (1 - together**signs) ** passes >= 0.999 for signs, passes in plans)


def test_empty_table(spark):
    assert embeddings.group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
