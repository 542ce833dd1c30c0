"""Small invented corpora for the operator tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], langs: list | None = None, sources: list | None = None) -> DataFrame:
    n = len(texts)
    rows = [(i, t, (langs or ["en"] * n)[i], (sources or ["web"] * n)[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


#: Texts that operators must survive: missing, empty, blank, without letters, with wide characters.
ODD_TEXTS = [None, "", " \n\t ", "1234 ... !!", "é€😀 ß\n\né€😀", "a"]
