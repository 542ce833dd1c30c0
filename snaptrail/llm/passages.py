"""Remove passages that stand more than once in a corpus.

A passage is any string of ``length`` bytes.  Sorting the suffixes of a large
corpus to find the repeated ones would move many times its size.  Instead, sampled
positions are grouped by hashes, and each stands for the passages around it:

* The sample of a passage is the smallest hash among its first positions.  Equal
  passages have the same sample, and neighbouring passages share one.
* First hash: the bytes that all passages of a sample have in common.  Samples
  that are alone in their group have no repeated passage and are done.
* Second hash: everything its passages cover.  Groups in which it is the same
  everywhere are repeated as a whole.
* Last comparison: only samples in mixed groups, where copies begin or end, compare
  their passages one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from snaptrail.llm.common import table
from snaptrail.session import stored

LENGTH = 400
#: Number of first positions of a passage that its sample is chosen from.
CHOICE = 200
GRAM = 8
CHUNK = 1 << 20
BUCKET = 5_000
LARGE_GROUP = 100_000
ODD = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte value.
BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def samples(raw: bytes, length: int = LENGTH, choice: int = CHOICE) -> Iterator[tuple[int, int, int]]:
    """The samples of a text: position, first and last start of the passages it stands for."""
    for begin in range(0, len(raw) - length + 1, CHUNK):
        part = raw[begin: begin + CHUNK + length - 1]
        grams = np.empty(len(part) - GRAM + 1, np.uint64)
        for shift in range(GRAM):
            grams[shift::GRAM] = np.frombuffer(part, "<u8", (len(part) - shift) // GRAM, shift)
        # Hash in the upper half, position in the lower: the first of equal hashes wins.
        low = ((grams * ODD) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < choice:
            step = min(width, choice - width)
            low, width = np.minimum(low[:-step], low[step:]), width + step
        chosen = (low[: len(part) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
        last = np.append(first[1:] - 1, len(chosen) - 1)
        yield from zip((chosen[first] + begin).tolist(), (first + begin).tolist(), (last + begin).tolist(), strict=True)


def signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def sampled_suffixes(docs: DataFrame, length: int, choice: int) -> DataFrame:
    """The samples of all documents (``ref``, ``text``) with their two hashes."""
    common = length - choice + 1

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            refs, places, one, two = [], [], [], []
            for ref, text in zip(batch["ref"], batch["text"], strict=True):
                raw = (text or "").encode("utf-8", "replace")
                found = list(samples(raw, length, choice))
                refs += [ref] * len(found)
                places += found
                one += [xxh3_64_intdigest(raw[at: at + common]) for at, _, _ in found]
                two += [xxh3_64_intdigest(raw[first: last + length], at - first) for at, first, last in found]
            place = np.array(places, np.int32).reshape(-1, 3)
            yield pd.DataFrame({"one": signed(one), "two": signed(two), "ref": refs, "at": place[:, 0], "first": place[:, 1], "last": place[:, 2]})

    return docs.mapInPandas(sample, "one long, two long, ref long, at int, first int, last int")


def with_surroundings(docs: DataFrame, classes: DataFrame, length: int, choice: int) -> DataFrame:
    """Add to each class the bytes before (``left``) and after (``right``) those that its passages share."""
    common = length - choice + 1
    places = classes.groupBy(F.col("ref").alias("_ref")).agg(F.collect_list(F.struct("one", "two", "n", "at", "first", "last")).alias("places"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ref, text, places in zip(batch["ref"], batch["text"], batch["places"], strict=True):
                raw = text.encode("utf-8", "replace")
                rows += [(ref, *(p[c] for c in ("one", "two", "n", "at", "first", "last")), raw[p["first"]: p["at"]],
                          raw[p["at"] + common: p["last"] + length]) for p in places]
            yield pd.DataFrame(rows, columns=["ref", "one", "two", "n", "at", "first", "last", "left", "right"])

    joined = docs.join(stored(places, "places"), F.col("ref") == F.col("_ref")).select("ref", "text", "places")
    return joined.mapInPandas(cut, "ref long, one long, two long, n long, at int, first int, last int, left binary, right binary")


def rolling_hashes(parts: pd.Series, width: int) -> np.ndarray:
    """For each byte string (a row) the hashes of its first 0, 1, ... ``width`` bytes."""
    padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)
    return np.column_stack([np.zeros(len(parts), np.uint64), np.cumsum(BYTES[padded] * np.cumprod(np.full(width, ODD)), axis=1)])


def repeated_starts(rows: pd.DataFrame, choice: int) -> pd.DataFrame:
    """The first and last repeated start of each class that has one, for all classes of some groups."""
    rows = rows.drop_duplicates(["one", "two"])
    left, right = rolling_hashes(rows["left"].map(lambda b: b[::-1]), choice - 1), rolling_hashes(rows["right"], choice - 1)
    group = rows["one"].to_numpy().view(np.uint64)
    at, first, last = (rows[c].to_numpy() for c in ("at", "first", "last"))
    low, high = np.full(len(rows), np.iinfo(np.int32).max), np.full(len(rows), -1)
    for before in range(choice):
        member = np.flatnonzero((at - before >= first) & (at - before <= last))
        passage = (group[member] + left[member, before] * ODD) * ODD + right[member, choice - 1 - before]
        _, inverse, counts = np.unique(passage * ODD, return_inverse=True, return_counts=True)
        again = member[counts[inverse] > 1]
        low[again] = np.minimum(low[again], at[again] - before)
        high[again] = np.maximum(high[again], at[again] - before)
    found = high >= 0
    return pd.DataFrame({"ref": rows["ref"][found], "first": low[found], "last": high[found]})


def compare_passages(classes: DataFrame, choice: int) -> DataFrame:
    """``ref``, ``first`` and ``last`` repeated start for the classes of mixed groups, passage by passage.

    Groups are dealt into buckets that one task can hold.  The passages of groups
    too large for that are counted by Spark, row by row.
    """
    sizes = classes.groupBy(F.col("one").alias("_one")).count().where(F.col("count") > LARGE_GROUP)
    large = [r["_one"] for r in sizes.collect()]  # one number for each LARGE_GROUP classes at most
    bucket = F.pmod("one", F.lit(max(512, classes.count() // BUCKET)))
    small = classes.where(~F.col("one").isin(large)).groupBy(bucket).applyInPandas(
        lambda rows: repeated_starts(rows, choice), "ref long, first int, last int")
    if not large:
        return small
    before = F.col("at") - F.col("start")
    passages = classes.where(F.col("one").isin(large)).dropDuplicates(["one", "two"]).select(
        "one", "ref", "at", "left", "right", F.explode(F.sequence("first", "last")).alias("start")).select(
        "ref", "at", "start", F.struct("one", before.alias("before"), F.sha2(F.concat(
            F.substring("left", F.length("left") - before + 1, before), F.substring("right", F.lit(1), F.lit(choice - 1) - before)), 256).alias("digest")).alias("passage"))
    again = passages.groupBy(F.col("passage").alias("_passage")).count().where(F.col("count") > 1)
    found = passages.join(stored(again, "repeated-passages"), F.col("passage") == F.col("_passage"))
    return small.union(found.groupBy("ref", "at").agg(F.min("start"), F.max("start")).drop("at"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, choice: int = CHOICE) -> DataFrame:
    """``ref``, ``begin`` and ``end`` of repeated text; spans may overlap."""
    suffixes = sampled_suffixes(docs, length, choice)
    groups = suffixes.groupBy(F.col("one").alias("_one")).agg(
        F.count("*").alias("n"), (F.min("two") != F.max("two")).alias("mixed")).where("n > 1").drop("n")
    kept = stored(suffixes.join(stored(groups, "repeated-groups"), F.col("one") == F.col("_one")).drop("_one"), "repeated-suffixes")
    classes = stored(kept.where("mixed").groupBy("one", "two").agg(
        F.count("*").alias("n"), F.min(F.struct("ref", "at", "first", "last")).alias("place")).select("one", "two", "n", "place.*"), "classes")
    whole = classes.where("n > 1").select(F.col("one").alias("_one"), F.col("two").alias("_two"))
    single = compare_passages(stored(with_surroundings(docs, classes, length, choice), "surroundings"), choice)
    spans = (
        kept.where("not mixed").select("ref", "first", "last")
        .union(kept.where("mixed").join(whole, (F.col("one") == F.col("_one")) & (F.col("two") == F.col("_two"))).select("ref", "first", "last"))
        .union(single)
    )
    return spans.select("ref", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))


def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text without its spans, which come in order."""
    rows = []
    for text, cuts in zip(texts, spans, strict=True):
        raw = (text or "").encode("utf-8", "replace")
        kept, done, runs = [], 0, 0
        for cut in cuts if cuts is not None else ():
            if cut["begin"] > done or not runs:
                kept.append(raw[done: cut["begin"]])
                runs += 1
            done = max(done, cut["end"])
        kept = b"".join([*kept, raw[done:]])
        rows.append((len(raw), len(raw) - len(kept), runs, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, choice: int = CHOICE) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each row (``doc_id``, ``text``).

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same or another row.  A null text has no bytes; texts below
    ``length`` bytes stay whole.  Rows that are equal count as copies.  ``choice``
    is at most ``length`` - 8.
    """
    def texts(ref: Column = F.xxhash64("doc_id", "text")) -> DataFrame:
        return docs.select("doc_id", "text", ref.alias("ref"))

    spans = repeated_spans(texts().drop("doc_id"), length, choice)
    lists = stored(spans.groupBy(F.col("ref").alias("_ref")).agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans")), "spans")
    cut_text = F.pandas_udf(cut_out, "n_bytes long, n_removed long, n_spans long, kept binary")
    cut = texts().join(lists, F.col("ref") == F.col("_ref"), "left").select("doc_id", cut_text("text", "spans").alias("cut"))
    return cut.select("doc_id", "cut.*")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes each document loses, and a digest of what stays."""
    cut = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
