"""Drop lines that many documents share: menus, notices, licences.

An index over the distinct lines of a corpus says in how many documents each of
them stands.  It is a minimal perfect hash, cut into shards: the hash gives each
line a place of its own in plain arrays, so the index holds no lines and no
pointers, only a short fingerprint and a count for each.  Blocks of documents ask
the shards for their lines and get back those to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from snaptrail.llm.common import table
from snaptrail.session import stored

MIN_DOCS = 10
MIN_LENGTH = 1
SHARD_LINES = 500_000
BLOCK_DOCS = 2_000
INDEX = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, width int"


def split_lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split(b"\n")


def line_keys(lines: list[bytes]) -> np.ndarray:
    """128-bit hashes, as two columns, of lines without outer blanks and with A-Z lower-cased."""
    digests = b"".join(xxh3_128_digest(line.strip().lower()) for line in lines)
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def long_enough(lines: list[bytes], min_length: int) -> np.ndarray:
    return np.array([len(line.strip().decode("utf-8")) >= min_length for line in lines])


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The place of each key in the bit array of a level."""
    a, b = keys.view(np.uint64).T
    mixed = (a + np.uint64(2 * level + 1) * b) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1.

    Keys that are alone in their place of the first bit array are done and set
    its bit; the others go on to the next, smaller array.  A key's number is the
    count of bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 16
            at = slots(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate([*levels, np.zeros(0, bool)]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; -1, or the number of another key, for a key that was not built in."""
        found = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + slots(keys[left], level, size)
            here = self.bits[at]
            found[left[here]] = self.before[at[here]]
            left, start = left[~here], start + size
        return found


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of the index for the lines (``a``, ``b``, ``docs``) of a shard."""
    keys = rows[["a", "b"]].to_numpy(np.int64)
    perfect = PerfectHash.build(keys)
    numbers = perfect.number(keys)
    counts = np.zeros(len(keys), np.min_scalar_type(int(rows["docs"].max())))
    counts[numbers] = rows["docs"]
    fingerprints = np.zeros(len(keys), np.uint32)
    fingerprints[numbers] = keys[:, 1].view(np.uint64) >> np.uint64(32)
    return pd.DataFrame([{"shard": rows["shard"].iloc[0], "sizes": perfect.sizes, "bits": np.packbits(perfect.bits).tobytes(),
                          "fingerprints": fingerprints.tobytes(), "counts": counts.tobytes(), "width": counts.itemsize}])


def document_counts(index: pd.Series, keys: np.ndarray) -> np.ndarray:
    """In how many documents each line stands, by one row of the index; 0 for lines it doesn't know."""
    sizes = [int(n) for n in index["sizes"]]
    bits = np.unpackbits(np.frombuffer(index["bits"], np.uint8), count=sum(sizes)).astype(bool)
    numbers = PerfectHash(sizes, bits).number(keys)
    counts = np.frombuffer(index["counts"], f"u{index['width']}")
    known = (numbers >= 0) & (np.frombuffer(index["fingerprints"], np.uint32)[numbers] == keys[:, 1].view(np.uint64) >> np.uint64(32))
    return np.where(known, counts[numbers], 0)


def block_lines(docs: DataFrame, block: Column, min_length: int) -> DataFrame:
    """The distinct lines of each block of documents, with the number of its documents that have them."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number, text in zip(batch["block"], batch["text"], strict=True):
                lines = split_lines(text)
                keys = np.unique(line_keys(lines)[long_enough(lines, min_length)], axis=0)
                found.append(np.column_stack([np.full(len(keys), number), keys]))
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["block", "a", "b"])

    lines = docs.select(block.alias("block"), "text").mapInPandas(hashed, "block long, a long, b long")
    return lines.groupBy("block", "a", "b").agg(F.count("*").alias("docs"))


def build_index(lines: DataFrame) -> DataFrame:
    """The sharded index over all distinct lines, one row for each shard."""
    return lines.groupBy("shard", "a", "b").agg(F.sum("docs").alias("docs")).groupBy("shard").applyInPandas(index_shard, INDEX)


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the kept ``text`` of each row of ``docs`` (``doc_id``, ``text``).

    Lines are alike if they are equal without blanks at their ends and without
    regard to the case of A-Z.  Lines of at least ``min_length`` characters that stand
    in at least ``min_docs`` documents are dropped in all of them.  A null or empty
    text is one empty line.  Rows count as documents of their own, also if they
    repeat an id.
    """
    blocks = max(512, docs.count() // BLOCK_DOCS)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    lines = stored(block_lines(docs, block, min_length), "block-lines")
    shard = F.pmod("a", F.lit(max(512, lines.count() // SHARD_LINES)))
    lines = lines.withColumn("shard", shard)
    index = stored(build_index(lines), "line-index")

    def ask(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        shared = document_counts(index.iloc[0], asked[["a", "b"]].to_numpy(np.int64)) >= min_docs
        return asked.loc[shared, ["block", "a", "b"]]

    shared = lines.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(ask, "block long, a long, b long")

    def clean(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        drop, rows = set(zip(shared["a"], shared["b"])), []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            lines = split_lines(text)
            kept = [line for line, key in zip(lines, map(tuple, line_keys(lines).tolist()), strict=True) if key not in drop]
            rows.append((doc_id, len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8")))
        return pd.DataFrame(rows, columns=["doc_id", "n_lines", "n_dropped", "text"])

    rows = docs.select("doc_id", "text", block.alias("block"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        clean, f"doc_id {id_type}, n_lines long, n_dropped long, text string")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of what stays."""
    cleaned = drop_shared_lines(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
