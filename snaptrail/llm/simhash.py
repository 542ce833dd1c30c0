"""Group near-copies by 64-bit SimHash fingerprints.

Fingerprints are compared by a self-join of the binary trie they form: pairs of
trie nodes go down together, collect the bits in which they differ, and are
dropped as soon as these exceed the budget.  The join is exact.

Two tries share the work, one over the fingerprints and one over the
fingerprints with their halves swapped.  Of two fingerprints within the budget,
one half differs in at most half of the bits allowed, so each trie only follows
node pairs within that smaller budget through its first 32 levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snaptrail.llm.common import table
from snaptrail.llm.components import smallest_linked, spanning_links
from snaptrail.session import stored

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
HALF = 32
#: The bits of each byte value, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number.

    Words are separated by ASCII blanks, A-Z is lower-cased, repeats count.  A bit
    is set if it is set in over half of the shingles' hashes.  Fewer words than a
    shingle make one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(run, SEED) for run in runs), ">u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(column, minlength=256) @ BITS for column in hashes.T])
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def swapped(prints: np.ndarray) -> np.ndarray:
    return (prints << np.uint64(HALF)) | (prints >> np.uint64(HALF))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of an overfull node that each fingerprint belongs to."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts


def trie_pairs(a: np.ndarray, b: np.ndarray, depth: int, budget: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the elements of ``a`` and ``b`` (sorted, unsigned) that differ in at most ``budget`` bits.

    Each array is a trie node at ``depth``: its elements share that many first
    bits.  Node pairs are ranges of the arrays.  With ``same``, both are one node.
    """
    apart = int(a[0] ^ b[0]) >> (64 - depth) if depth else 0
    stack = [(depth, *(np.array([v]) for v in (0, len(a), 0, len(b), apart.bit_count())))]
    while stack:
        depth, a0, a1, b0, b1, differ = stack.pop()
        if len(a0) > 50_000:  # bounds the memory of a level
            half = len(a0) // 2
            stack += [(depth, *(v[part] for v in (a0, a1, b0, b1, differ))) for part in (slice(half, None), slice(half))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            near = np.bitwise_count(a[x] ^ b[y]) <= budget
            if same:
                near &= x < y
            yield x[near], y[near]
            a0, a1, b0, b1, differ = (v[~single] for v in (a0, a1, b0, b1, differ))
        if not len(a0) or depth == 64:
            continue
        # Where the next bit turns to 1 within each range.
        bit = np.uint64(1) << np.uint64(63 - depth)
        above = ~((bit << np.uint64(1)) - np.uint64(1))
        a_mid = np.searchsorted(a, (a[a0] & above) | bit)
        b_mid = np.searchsorted(b, (b[b0] & above) | bit)
        children = [(a0, a_mid, b0, b_mid, differ), (a_mid, a1, b_mid, b1, differ), (a0, a_mid, b_mid, b1, differ + 1),
                    (a_mid, a1, b0, b_mid, differ + 1)]
        a0, a1, b0, b1, differ = (np.concatenate(v) for v in zip(*children))
        left = (a1 > a0) & (b1 > b0) & (differ <= (budget // 2 if depth < HALF else budget))
        if same:
            left &= a0 <= b0
        stack.append((depth + 1, *(v[left] for v in (a0, a1, b0, b1, differ))))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, node_size: int = 100_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, column ``print``) within ``max_distance`` bits.

    The tries' nodes at one depth are dealt out: a fingerprint goes to its own
    node and to those that differ within the budget.  The depth follows from the
    number of fingerprints, so that a node has about ``node_size``; nodes that hold
    more are cut into parts, and each pair of parts is joined by a task of its own.
    """
    spark = prints.sparkSession
    depth = min(28, max(8, ceil(log2(max(1, prints.count()) / node_size + 1))))
    node = F.expr(f"shiftrightunsigned(key, {64 - depth})")
    keys = prints.select(F.explode(F.array(
        F.struct(F.lit(0).alias("trie"), F.col("print").alias("key")),
        F.struct(F.lit(1).alias("trie"), F.expr("shiftleft(print, 32) | shiftrightunsigned(print, 32)").alias("key")))).alias("x")).select("x.*")
    # At most one node for every node_size fingerprints.
    full = keys.groupBy("trie", node.alias("node")).count().where(F.col("count") > node_size).collect()
    parts = spark.sparkContext.broadcast({(r["trie"], r["node"]): ceil(r["count"] / node_size) for r in full})
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(depth), n)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            own = (key >> np.uint64(64 - depth)).astype(np.int64)
            part = np.zeros(len(key), np.int64)
            for (trie, node), n in parts.value.items():
                inside = (batch["trie"].to_numpy() == trie) & (own == node)
                part[inside] = part_of(key[inside], n)
            for flip in flips:
                other = own ^ flip
                low, high = np.minimum(own, other), np.maximum(own, other)
                frame = pd.DataFrame({"trie": batch["trie"], "low": low, "high": high, "key": key.view(np.int64), "part": part})
                there = np.array([parts.value.get(x, 1) for x in zip(batch["trie"], other)]) if parts.value else np.ones(len(key), np.int64)
                for n in range(there.max(initial=0)):
                    rows = frame[there > n]
                    swap = (own[there > n] > other[there > n]) | ((flip == 0) & (rows["part"] > n))
                    yield rows.assign(i=np.where(swap, n, rows["part"]), j=np.where(swap, rows["part"], n)).drop(columns="part")

    def join(cell: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        trie, low, high, i, j = cell
        key = np.sort(rows["key"].to_numpy().view(np.uint64))
        own = (key >> np.uint64(64 - depth)).astype(np.int64)
        if low == high and i == j:
            a = b = key
        elif low == high:
            part = part_of(key, parts.value[trie, low])
            a, b = key[part == i], key[part == j]
        else:
            a, b = key[own == low], key[own == high]
        found = list(trie_pairs(a, b, depth, max_distance, a is b)) if len(a) and len(b) else []
        first, second = (a[np.concatenate([x for x, _ in found])], b[np.concatenate([y for _, y in found])]) if found else (a[:0], b[:0])
        if trie:
            first, second = swapped(first), swapped(second)
        nodes, roots = spanning_links(first.view(np.int64), second.view(np.int64))
        return pd.DataFrame({"a": nodes, "b": roots})

    dealt = keys.mapInPandas(deal, "trie int, low long, high long, key long, i long, j long")
    return dealt.groupBy("trie", "low", "high", "i", "j").applyInPandas(join, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Documents with equal fingerprints are joined as one, whatever their
    number; null and empty texts all have fingerprint 0.
    """
    of_text = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "long")
    prints = stored(docs.select("doc_id", of_text("text").alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = smallest_linked(distinct, "print", near_links(distinct.select("print"), max_distance))
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def simhash_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the group of every document."""
    groups = simhash_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
