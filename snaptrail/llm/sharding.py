"""Deal documents into shards of equal size on a consistent-hash ring.

Every shard owns many points of the ring, every document goes to the next point
clockwise.  Shards have a common size limit: what a full shard cannot take
moves on clockwise, so the balance is guaranteed while most documents stay
where their key alone would put them, also when shards are added.

Documents are placed by Spark.  Only sums per arc of the ring (their number is
fixed) and the few documents that are large against a shard (their number is
bounded by the shard count, see ``large_limit``) are laid out on the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.llm.common import table
from snaptrail.session import stored

SHARDS = 40


@dataclass(frozen=True)
class Ring:
    """``replicas`` points per shard; arc i ends at ``points[i]`` and belongs to ``owners[i]``."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shards: int, replicas: int) -> Ring:
        at = [int.from_bytes(blake2b(f"{s}/{r}".encode(), digest_size=8).digest(), "big", signed=True)
              for s in range(shards) for r in range(replicas)]
        points = np.array(at, np.int64)
        order = np.argsort(points)
        return cls(points[order], np.repeat(np.arange(shards), replicas)[order])

    def arc(self, position: np.ndarray) -> np.ndarray:
        """The arc of each position; past the last point the ring starts again."""
        return np.searchsorted(self.points, position) % len(self.points)


class Filling:
    """Room left in each shard while the ring is being filled."""

    def __init__(self, ring: Ring, limit: float):
        self.owners = ring.owners.tolist()
        self.room = [limit] * (max(self.owners) + 1)

    def clockwise(self, arc: int, needed: float) -> int:
        """The first shard from ``arc`` on with that much room, else the emptiest."""
        tried = set()
        for i in range(len(self.owners)):
            shard = self.owners[(arc + i) % len(self.owners)]
            if self.room[shard] >= needed:
                return shard
            tried.add(shard)
            if len(tried) == len(self.room):
                break
        return max(range(len(self.room)), key=lambda s: (self.room[s], -s))

    def place(self, arc: int, size: float) -> int:
        shard = self.clockwise(arc, size)
        self.room[shard] -= size
        return shard

    def pour(self, totals: dict[int, int]) -> dict[int, tuple[list[int], list[int]]]:
        """Cut each arc's ``totals`` into runs: the offsets where runs start, and their shards.

        Shards first take from their own arcs, then the rest moves on clockwise.
        """
        runs: dict[int, tuple[list[int], list[int]]] = {}
        left = []
        for arc, total in sorted(totals.items()):
            own = self.owners[arc]
            taken = int(min(total, max(0, self.room[own])))
            self.room[own] -= taken
            runs[arc] = ([0], [own]) if taken else ([], [])
            if taken < total:
                left.append((arc, taken, total))
        for arc, start, total in left:
            while start < total:
                shard = self.clockwise(arc, 1)
                taken = int(min(total - start, self.room[shard])) if self.room[shard] >= 1 else total - start
                self.room[shard] -= taken
                runs[arc][0].append(start)
                runs[arc][1].append(shard)
                start += taken
        return runs


def assign_shards(docs: DataFrame, size: str, shards: int = SHARDS, replicas: int = 64, slack: float = 0.0005,
                  large_limit: int = 1000) -> DataFrame:
    """The columns of ``docs`` in ``doc``, with ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``docs`` has a ``doc_id`` and the integer column named by ``size``, which is
    above 0.  Shards hold at most the mean size times 1 + ``slack``, and part of
    one small document more for each place where an arc is cut.  ``slot`` counts
    from 0 within a shard without gaps.  Documents larger than a shard's share
    divided by ``large_limit`` are placed one by one, the largest first: there are
    fewer than ``shards * large_limit`` of them at any size of the corpus.
    Rows that are equal in all columns are placed as separate documents.
    """
    spark = docs.sparkSession
    ring = Ring.of(shards, replicas)
    total = docs.agg(F.sum(size)).first()[0] or 0
    limit = total / shards * (1 + slack)
    arc_of = F.pandas_udf(lambda at: pd.Series(ring.arc(at.to_numpy()).astype(np.int32)), "int")
    rows = docs.select(F.struct("*").alias("doc"), F.col(size).cast("long").alias("size"), F.xxhash64("doc_id").alias("at"))
    rows = rows.withColumn("large", F.col("size") * large_limit * shards > total).withColumn("arc", arc_of("at"))
    order = Window.partitionBy("arc").orderBy("at", "size", F.xxhash64("doc")).rowsBetween(Window.unboundedPreceding, 0)
    small = F.when(F.col("large"), 0).otherwise(F.col("size"))
    # A small document is known by the small sizes before it in its arc, a large one by its number there.
    placed = stored(rows.withColumn("mark", F.when(F.col("large"), F.sum(F.col("large").cast("long")).over(order))
                                    .otherwise(F.sum(small).over(order) - F.col("size"))), "ring")

    filling = Filling(ring, limit)
    large = placed.where("large").select("arc", "mark", "size").collect()
    single = {(r["arc"], r["mark"]): filling.place(r["arc"], r["size"])
              for r in sorted(large, key=lambda r: (-r["size"], r["arc"], r["mark"]))}
    sums = placed.where("not large").groupBy("arc").agg(F.sum("size").alias("total")).collect()
    runs = filling.pour({r["arc"]: r["total"] for r in sums})
    layout = spark.sparkContext.broadcast((single, runs))

    def shard_of(large: pd.Series, arc: pd.Series, mark: pd.Series) -> pd.Series:
        single, runs = layout.value
        found = (single[a, m] if is_large else runs[a][1][bisect_right(runs[a][0], m) - 1]
                 for is_large, a, m in zip(large, arc, mark, strict=True))
        return pd.Series(np.fromiter(found, np.int32, len(arc)))

    dealt = placed.select("doc", "arc", "at", "size", F.pandas_udf(shard_of, "int")("large", "arc", "mark").alias("shard"))
    dealt = stored(dealt.withColumn("nth", F.row_number().over(
        Window.partitionBy("arc", "shard").orderBy("at", "size", F.xxhash64("doc")))), "dealt")
    # One row for each arc and shard that meet.
    counts = dealt.groupBy(F.col("arc").alias("_arc"), F.col("shard").alias("_shard")).agg(F.count("*").alias("n"))
    starts = counts.withColumn("first", F.sum("n").over(
        Window.partitionBy("_shard").orderBy("_arc").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    return dealt.join(F.broadcast(starts), (F.col("arc") == F.col("_arc")) & (F.col("shard") == F.col("_shard"))).select(
        "doc", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))


def byte_size(text: str = "text"):
    """UTF-8 bytes of a text (null: none) and 16 for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def stored_place() -> Column:
    """Where a row of a stored table lies: its file, in the order in which Spark numbered them, and its row there."""
    number = lambda pattern: F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
    file = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("piece"), F.xxhash64("_metadata.file_path").alias("path"))
    return F.struct(file.alias("file"), F.col("_metadata.row_index").alias("row"))


def read_from_files(docs: DataFrame) -> bool:
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def shard_in_order(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, where the slots of a shard follow the order in which ``docs`` is stored.

    Shards are near equal in bytes.  Only ids and sizes are placed; the texts join
    their places once.  Columns named ``shard`` and ``slot`` are replaced.
    """
    if not read_from_files(docs):
        docs = stored(docs, "in-order")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = assign_shards(docs.select("doc_id", byte_size().alias("size"), stored_place().alias("place")), "size", shards)
    placed = placed.select("doc.place", "shard", F.col("doc.place.file").alias("file"))
    # Rows are numbered within each file, then moved by the shard's rows in the files before.
    counts = placed.groupBy("file", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    starts = counts.select("file", "shard", (F.sum("n").over(before) - F.col("n")).alias("first"))
    nth = F.row_number().over(Window.partitionBy("file", "shard").orderBy("place"))
    slots = placed.withColumn("nth", nth).join(starts, ["file", "shard"]).select("place", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
    return docs.select(F.struct(*kept).alias("doc"), stored_place().alias("place")).join(slots, "place").select("doc.*", "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards are near equal in bytes."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", byte_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, "size").select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
