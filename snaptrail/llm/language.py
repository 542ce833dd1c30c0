"""Tell the language of texts: first the family, then the language within it.

Telling Spanish from German is easy, telling it from Portuguese is not.  A
first set of linear support vector machines decides between families; within
the family, one machine for each pair of its languages votes.  All of them read
the frequencies of hashed byte trigrams of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm.common import fitted, held_out, table

#: Families of closely related languages; a language that is not listed is its own family.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "uk"),
}
UNDETERMINED = "und"
BUCKETS = 1 << 13
#: Every byte that is an ASCII digit, sign or blank counts as a blank.
BLANKED = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def frequencies(text: str) -> np.ndarray:
    """Share of each hashed byte trigram in the lower-cased text."""
    raw = np.frombuffer(b"  " + text.lower().encode("utf-8", "replace").translate(BLANKED) + b" ", np.uint8).astype(np.uint32)
    trigrams = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    hashed = (trigrams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return np.bincount(hashed, minlength=BUCKETS) / len(hashed)


def fit_machine(x: np.ndarray, sign: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine through the midpoint of two classes.

    Subgradient steps on the hinge loss, in which both classes weigh the same;
    returned are the mean weights of all steps and the bias.
    """
    first, second = sign > 0, sign < 0
    middle = (x[first].mean(axis=0) + x[second].mean(axis=0)) / 2
    x = x - middle
    share = np.where(first, 0.5 / first.sum(), 0.5 / second.sum())
    weights, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, rounds + 1):
        wrong = np.where(sign * (x @ weights) < 1, sign * share, 0.0)
        weights += (wrong @ x - decay * weights) / (decay * (step + 100))
        mean += (weights - mean) / step
    return mean, float(-mean @ middle)


@dataclass(frozen=True)
class Pairwise:
    """One machine for each pair of classes; the class with most votes wins."""

    classes: tuple[str, ...]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Pairwise:
        classes = tuple(sorted(set(labels)))
        fitted = []
        for first, second in combinations(classes, 2):
            rows = (labels == first) | (labels == second)
            fitted.append(fit_machine(x[rows], np.where(labels[rows] == first, 1.0, -1.0)))
        return cls(classes, np.array([w for w, _ in fitted]).reshape(-1, x.shape[1]), np.array([b for _, b in fitted]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winning class and the least certain of its duels (0 to 1)."""
        won = dict.fromkeys(self.classes, 0.0)
        sure = dict.fromkeys(self.classes, 1.0)
        chances = 1 / (1 + np.exp(-2 * np.clip(self.weights @ x + self.biases, -20, 20)))
        for (first, second), chance in zip(combinations(self.classes, 2), chances, strict=True):
            for name, p in ((first, chance), (second, 1 - chance)):
                won[name] += (p > 0.5) + p * 1e-6
                sure[name] = min(sure[name], p)
        best = max(self.classes, key=won.get)
        return best, float(sure[best])


@dataclass(frozen=True)
class LanguageModel:
    scale: np.ndarray
    families: Pairwise
    languages: dict[str, Pairwise]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        scale = 1 / (x.std(axis=0) + 1e-4) / np.sqrt(BUCKETS)
        x, families = x * scale, np.array([family_of(name) for name in labels])
        inside = {f: Pairwise.fit(x[families == f], labels[families == f]) for f in sorted(set(families))}
        return cls(scale, Pairwise.fit(x, families), inside)

    @classmethod
    def untaught(cls) -> LanguageModel:
        """A model that knows no language."""
        return cls(np.ones(BUCKETS), Pairwise((), np.zeros((0, BUCKETS)), np.zeros(0)), {})

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and certainty; ``und`` for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        x = frequencies(text) * self.scale
        family, sure = self.families.predict(x)
        language, surer = self.languages[family].predict(x)
        return language, sure * surer


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from about ``per_language`` labelled rows (``doc_id``, ``text``, ``lang``) of each language.

    Rows are drawn by a hash of their id, so the model is the same in every run
    and its training set does not grow with the corpus.  Rows without a label or
    without a letter teach nothing.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, per_language / n)]) if counts else None
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < shares[F.col("lang")] if counts else F.lit(False)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: frequencies(t).astype(np.float32).tobytes() if has_letter(t) else None)

    def fit(rows: pd.DataFrame) -> LanguageModel:
        rows = rows.sort_values(["lang", "doc_id"])
        return LanguageModel.fit(np.stack([np.frombuffer(x, np.float32) for x in rows["x"]]), rows["lang"].to_numpy())

    sample = labelled.where(drawn).select("doc_id", "lang", packed("text").alias("x")).where("x is not null")
    return fitted(sample, fit) or LanguageModel.untaught()


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function: struct of ``lang`` and ``score`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned without the held-out quarter."""
    docs = table(spark, tables_dir, "documents")
    predict = language_of(spark, fit_languages(docs.where(~held_out(F.col("doc_id")))))
    told = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")
