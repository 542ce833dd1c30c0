"""Score texts for toxicity with an online logistic regression.

Texts are sets of hashed words, word pairs and pairs that skip one word; words
also count by their first letters, so that inflected forms share what is learned.  The
FTRL-proximal update gives every feature its own learning rate, and its L1
penalty keeps weights at exactly zero until there is evidence, so a model over
a million features is a few thousand numbers that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.common import fitted, hashes_of, held_out, table, words_of

BITS = 20
#: Bytes of a word's beginning that stand for its stem.
STEMS = (4, 5)
#: Odd multipliers that mix word hashes into single words, neighbours, skips and stems.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def features(text: str | None) -> np.ndarray:
    """Feature numbers of a text, repeats included."""
    words = words_of(text)
    h = hashes_of(words)
    stems = [hashes_of([word[:n] for word in words]) * mix for n, mix in zip(STEMS, MIX[5:], strict=True)]
    mixed = np.concatenate([h * MIX[0], h[:-1] * MIX[1] + h[1:] * MIX[2], h[:-2] * MIX[3] + h[2:] * MIX[4], *stems])
    return (mixed >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in order, and their weights."""

    index: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: Iterable[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 0.3, beta: float = 1.0,
            l1: float = 6.0, l2: float = 1.0) -> ToxicityModel:
        """FTRL-proximal over rows of distinct feature numbers and a label (0 or 1).

        The L1 penalty is high because a text has few toxic words among hundreds: a lower one
        lets the other words of the training texts take over part of the evidence.
        """
        size = (1 << BITS) + 1  # the last one is the bias
        z, n = np.zeros(size), np.zeros(size)
        rows = [(np.append(x, size - 1), y) for x, y in rows]

        def weights(at) -> np.ndarray:
            return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

        for _ in range(epochs):
            for at, label in rows:
                w = weights(at)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                root = np.sqrt(n[at])
                n[at] += error * error
                z[at] += error - (np.sqrt(n[at]) - root) / alpha * w
        w = weights(slice(None))
        kept = np.flatnonzero(w[:-1])
        return cls(kept, w[kept], float(w[-1]))

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.index] = self.weights
        return dense


def score(text: str | None, dense: np.ndarray, bias: float) -> float:
    """Chance (0 to 1) that a text is toxic; each distinct feature counts once."""
    found = features(text)
    found = np.unique(found[dense[found] != 0])
    return float(1 / (1 + np.exp(-np.clip(dense[found].sum() + bias, -35, 35))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> ToxicityModel:
    """Learn from about ``max_rows`` labelled documents, drawn by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; rows with null are ignored, of repeated labels the highest counts).
    Without labels every text scores one half.  A null or empty text has no
    features and scores what the model expects of any text.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(1, marked.count())
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)

    @F.pandas_udf("binary")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(features(t)).tobytes())

    def fit(rows: pd.DataFrame) -> ToxicityModel:
        rows = rows.sort_values("order")
        return ToxicityModel.fit((np.frombuffer(x, np.int32), y) for x, y in zip(rows["x"], rows["toxic"], strict=True))

    # The sample is bounded, so it is the side to send to all tasks.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        F.xxhash64(F.lit(1), "doc_id").alias("order"), distinct("text").alias("x"), "toxic")
    return fitted(sample, fit) or ToxicityModel.fit([])


def toxicity_of(spark: SparkSession, model: ToxicityModel):
    """A column function: the toxicity score of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        dense = shared.value.table()
        return pd.Series([score(t, dense, shared.value.bias) for t in texts], dtype=float)

    return scores


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out quarter."""
    docs, unseen = table(spark, tables_dir, "documents"), held_out(F.col("doc_id"))
    scores = toxicity_of(spark, fit_toxicity(docs, table(spark, tables_dir, "labels").where(~unseen)))
    return docs.select("doc_id", unseen.alias("held_out"), scores("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
