"""Find training documents that contain items of a benchmark.

Spaced seeds look the documents through: a seed hashes four words at fixed
distances and may ignore one between them, so every run of five words with at
most one replaced has a seed that hits.  A small bit field, sent to every task, drops the seeds that no item
has; the others are joined with the seeds of the benchmark.  Around each hit,
document and item are laid side by side and the agreeing stretch is measured;
only that decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.common import fitted, hashes_of, table, word_hashes, words_of
from snaptrail.session import stored

#: Word positions that count (1) and that are ignored (0).
MASKS = ("1111", "11101", "11011", "10111")
#: Words of a run in which one may differ.
RUN_WORDS = 5
#: Share of words that must agree in a stretch, and words that a stretch needs at most.
SIMILARITY = 0.8
ENOUGH_WORDS = 13
#: Insertions and deletions may shift document and item by so many words.
SHIFT = 5
#: The bit field has 2 ** FILTER_BITS bits whatever the benchmark's size, and a seed sets one for each of the shifts.
FILTER_BITS = 24
FILTER_SHIFTS = (40, 20, 0)
#: Words of documents that one batch lays beside items.
BATCH_WORDS = 1_000_000


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the mask's words at each position where it fits."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            total = (total + words[at: at + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def text_seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every seed of a text; one seed of all its words if there are fewer than five."""
    found = words_of(text)
    if len(found) < RUN_WORDS:
        whole = [int.from_bytes(blake2b(b" ".join(found), digest_size=8).digest())] if found else []
        return np.array(whole, np.uint64), np.zeros(len(whole), np.int64)
    parts = [seeds(hashes_of(found), mask) for mask in MASKS]
    return np.concatenate(parts), np.concatenate([np.arange(len(p)) for p in parts])


def filter_bits(hashes: np.ndarray, shift: int) -> np.ndarray:
    return (hashes >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item`` (a number of its own for each row), ``item_id``, ``n_words``, ``words`` as bytes, ``seeds`` and their ``places``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"]]
            found = [text_seeds(t) for t in batch["text"]]
            yield pd.DataFrame({"item": batch["item"], "item_id": batch["item_id"], "n_words": [len(w) for w in words],
                                "words": [w.tobytes() for w in words], "seeds": [s.view(np.int64) for s, _ in found],
                                "places": [p for _, p in found]})

    rows = benchmark.where("text is not null").select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long"), "text")
    schema = "item long, item_id long, n_words int, words binary, seeds array<long>, places array<long>"
    return stored(rows.mapInPandas(parse, schema), "benchmark-items")


def seed_filter(items: DataFrame) -> np.ndarray:
    """The bit field of the benchmark's seeds, packed into bytes.

    Spark gathers it in words of 64 bits, so what one task puts together has a fixed bound.
    """
    mask = (1 << FILTER_BITS) - 1
    bits = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(F.lit(mask)) for s in FILTER_SHIFTS])).alias("bit")
    words = items.select(F.explode("seeds").alias("seed")).select(bits).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word"))

    def join(rows: pd.DataFrame) -> np.ndarray:
        field = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        field[rows["at"]] = rows["word"]
        return field.view(np.uint8)

    field = fitted(words, join)
    return np.zeros(1 << (FILTER_BITS - 3), np.uint8) if field is None else field


def suspects(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The different texts that pass the filter: ``print`` (their MD5 hash), ``text``, passing ``seeds`` and their ``places``."""
    shared = docs.sparkSession.sparkContext.broadcast(seed_filter(items))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        field = np.unpackbits(shared.value, bitorder="little").view(bool)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, places = text_seeds(text)
                for shift in FILTER_SHIFTS:
                    passing = field[filter_bits(found, shift)]
                    found, places = found[passing], places[passing]
                if len(found):
                    rows.append((text, found.view(np.int64), places))
            yield pd.DataFrame(rows, columns=["text", "seeds", "places"])

    found = docs.select("text").mapInPandas(search, "text string, seeds array<long>, places array<long>")
    return stored(found.withColumn("print", F.md5("text")).dropDuplicates(["print"]), "suspects")


def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of a text around the hits of an item, for each place where they would lay it."""
    columns = ["print", "item", "offset", "starts", "window"]
    rows, size = [], 0
    for batch in batches:
        for mark, text, hits in zip(batch["print"], batch["text"], batch["hits"], strict=True):
            words = word_hashes(text)
            for hit in hits:
                starts = np.sort(np.asarray(hit["starts"]))
                for place in np.split(starts, np.flatnonzero(np.diff(starts) > SHIFT) + 1):
                    low = max(0, int(place[0]))
                    window = words[low: int(place[-1]) + hit["n_words"]]
                    rows.append((mark, hit["item"], low, place - low, window.tobytes()))
                    size += len(window)
                    if size > BATCH_WORDS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def agreement(words: np.ndarray, item: np.ndarray, starts: np.ndarray) -> int:
    """How many words of ``item`` lie in agreeing stretches if it is laid over ``words`` at ``starts``.

    A word counts if it lies in a run of five of which at most one differs.  An
    item of fewer words was found by all of them.
    """
    if len(item) < RUN_WORDS:
        return len(item)
    covered = np.zeros(len(item), bool)
    width = max(1, BATCH_WORDS // len(item))
    for part in (starts[i: i + width] for i in range(0, len(starts), width)):
        at = part[:, None] + np.arange(len(item))
        inside = (at >= 0) & (at < len(words))
        same = inside & (words[np.clip(at, 0, len(words) - 1)] == item)
        runs = np.lib.stride_tricks.sliding_window_view(same, RUN_WORDS, axis=1).sum(axis=2) >= RUN_WORDS - 1
        for n in range(RUN_WORDS):
            covered[n: n + runs.shape[1]] |= runs.any(axis=0)
    return int(covered.sum())


@F.pandas_udf(T.IntegerType())
def agreeing_words(window: pd.Series, item: pd.Series, starts: pd.Series) -> pd.Series:
    return pd.Series([agreement(np.frombuffer(w, np.uint64), np.frombuffer(i, np.uint64), np.asarray(s))
                      for w, i, s in zip(window, item, starts, strict=True)], dtype="int32")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``print``, ``item_id``, ``start``, ``share`` for each different text and benchmark item found in it."""
    items = benchmark_items(benchmark)
    texts = suspects(docs, items)
    seeds_of_items = items.select("item", "n_words", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item", "n_words", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    seeds_of_texts = texts.select("print", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "print", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    hits = seeds_of_texts.join(seeds_of_items, "seed").groupBy("print", "item", "n_words").agg(
        F.collect_set(F.col("place") - F.col("at")).alias("starts"))
    by_text = hits.groupBy("print").agg(F.collect_list(F.struct("item", "n_words", "starts")).alias("hits"))
    around = texts.select("print", "text").join(by_text, "print").mapInPandas(
        windows, "print string, item long, offset long, starts array<long>, window binary")
    laid = around.join(items.select("item", "item_id", "n_words", "words"), "item").withColumn(
        "covered", agreeing_words("window", "words", "starts"))
    best = laid.where(F.col("covered") >= F.least(F.lit(SIMILARITY) * F.col("n_words"), F.lit(ENOUGH_WORDS))).groupBy(
        "print", "item", "item_id", "n_words").agg(F.max(F.struct("covered", (-F.col("offset")).alias("before"))).alias("best"))
    return stored(best.select("print", "item_id", (-F.col("best.before")).alias("start"),
                              (F.col("best.covered") / F.col("n_words")).alias("share")), "contaminated-texts")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item found in it: ``doc_id``, ``item_id``, ``start``, ``share``.

    ``start`` is the word of the document where the item would begin, ``share`` the
    part of the item's words that agree.  An item is found if at least 80 % of it,
    or a stretch of 13 words, agrees in runs of five words with at most one
    replaced.  Items of fewer than five words would be found in unrelated texts, so
    only a document of exactly their words contains them.  Null and empty texts
    contain nothing.
    """
    found = contaminated_texts(docs, benchmark)
    return docs.select("doc_id", F.md5("text").alias("print")).join(found, "print").select("doc_id", "item_id", "start", "share")


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    found = contaminated_texts(docs, benchmark).select("print").distinct()
    return docs.join(found, F.md5(docs["text"]) == found["print"], "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark, with the items."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
