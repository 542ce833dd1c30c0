"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Runs of ASCII letters and digits and of all other scripts, in lower-cased UTF-8.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").lower().encode("utf-8", "replace"))


def hashes_of(words: list[bytes]) -> np.ndarray:
    """A hash above 0 for each word."""
    return np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words, without regard to case and punctuation."""
    return hashes_of(words_of(text))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fitted(sample: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object | None:
    """The model that ``fit`` makes of a sample, or None if the sample is empty.

    The sample must be bounded: one task holds it, and only the model goes to the
    driver.
    """
    rows = sample.groupBy(F.lit("sample")).applyInPandas(lambda part: pd.DataFrame({"model": [pickle.dumps(fit(part))]}), "model binary")
    found = rows.first()
    return pickle.loads(found["model"]) if found else None


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no classifier may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def running_start(rows: DataFrame, group: str, order: str, value: str, out: str, cells: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group`` that come before the row.

    Rows are ordered by the 64-bit hash in column ``order``.  A group may hold
    any share of all rows: its rows are dealt into ``cells`` by the first bits
    of the hash, summed within each cell, and moved by the totals of the cells
    before, so no task sees a whole group.
    """
    cell = F.expr(f"shiftrightunsigned({order}, {64 - (cells.bit_length() - 1)})")
    rows = rows.withColumn("_cell", cell)
    within = Window.partitionBy(group, "_cell").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(F.col("_g")).orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        rows.groupBy(F.col(group).alias("_g"), F.col("_cell").alias("_c")).agg(F.sum(value).alias("_t"))
        .withColumn("_base", F.sum("_t").over(before) - F.col("_t")).drop("_t")
    )
    local = rows.withColumn("_local", F.sum(value).over(within) - F.col(value))
    joined = local.join(totals, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_cell") == F.col("_c")))
    return joined.withColumn(out, F.col("_local") + F.col("_base")).drop("_cell", "_local", "_base", "_g", "_c")
