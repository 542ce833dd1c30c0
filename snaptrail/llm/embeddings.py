"""Group near-copies of embedding vectors by random-projection passes.

A pass deals the vectors into buckets by the signs of a few random projections
and compares all vectors of a bucket.  Close vectors agree in most signs, and
passes with other projections find what one pass misses.  The number of signs and
passes follows from the number of vectors and from how close they stand, so that
a pair at the threshold is found with probability ``RECALL`` whatever the size;
where it costs least, a single bucket compares all pairs.  Found pairs are united
to groups, and within the groups all links are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.llm.common import fitted, table
from snaptrail.llm.components import smallest_linked, spanning_links
from snaptrail.session import stored

THRESHOLD = 0.9
#: Probability that the passes compare two vectors whose cosine is just the threshold; closer ones are missed less often.
RECALL = 0.999
#: Vectors of a bucket or group that one task compares with as many others.
BLOCK = 2_000
#: Moving a vector to a bucket costs about as much as comparing it with so many others.
MOVE = 4_000
#: Vectors that show how close the others stand, and most signs of a pass.
SAMPLE = 1_000
MOST_SIGNS = 30


def comparable(vector: Column) -> Column:
    """True for vectors that have a direction: only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack(vectors: pd.Series) -> pd.Series:
    """Vectors as bytes, in single precision if they have no more than that."""
    return vectors.map(lambda v: np.asarray(v).tobytes())


def directions(packed: pd.Series, kind: str) -> np.ndarray:
    """Unit vectors in double precision, one a row, of packed vectors that have the same length."""
    x = np.stack([np.frombuffer(v, kind) for v in packed]).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def component_type(vectors: DataFrame) -> str:
    return "f4" if vectors.schema["vector"].dataType.elementType == T.FloatType() else "f8"


def passes_needed(signs: int, threshold: float, recall: float) -> int:
    """How many passes put two vectors at the threshold into one bucket at least once, with probability ``recall``."""
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** signs
    return int(np.ceil(np.log1p(-recall) / np.log1p(-min(together, recall))))


def cheapest_passes(sample: pd.Series, kind: str, vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs and passes that reach ``recall`` among so many vectors with the least work.

    The angles within the packed ``sample`` tell how many vectors share a bucket.
    They bear on the work only: each choice reaches the recall.
    """
    angles = []
    for _, rows in sample.groupby(sample.map(len)):
        x = directions(rows, kind)
        angles.append(np.arccos(np.clip(x @ x.T, -1, 1))[~np.eye(len(x), dtype=bool)])
    agree = 1 - np.concatenate(angles) / np.pi
    pairs = max(1, len(sample) * (len(sample) - 1))
    choices = [(signs, passes_needed(signs, threshold, recall)) for signs in range(MOST_SIGNS + 1)]
    return min(choices, key=lambda c: c[1] * (MOVE + vectors * (agree ** c[0]).sum() / pairs))


def with_buckets(vectors: DataFrame, signs: int, passes: int) -> DataFrame:
    """``id``, ``width``, ``vector`` as bytes, and ``buckets``: the signs of each pass as a number."""
    kind = component_type(vectors)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = pack(batch["vector"])
            for width, rows in packed.groupby(packed.map(len)):
                x = directions(rows, kind)
                planes = np.random.default_rng(width).standard_normal((x.shape[1], passes * signs))
                above = (x @ planes > 0).reshape(len(x), passes, signs)
                yield pd.DataFrame({"id": batch.loc[rows.index, "id"], "width": width, "vector": rows,
                                    "buckets": list(above @ (1 << np.arange(signs)))})

    return vectors.select("id", "vector").mapInPandas(hashed, "id long, width int, vector binary, buckets array<long>")


def part_pairs(group: Column, part: Column, parts: Column) -> Column:
    """The cells in which a part of a group meets the group's parts: structs of ``group`` and the parts ``i`` <= ``j``."""
    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(
        group.alias("group"), F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))


def close_links(vectors: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the vectors which share a bucket in a pass and are close enough."""
    kind = component_type(vectors)
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    n = vectors.count()
    signs, passes = fitted(sample, lambda rows: cheapest_passes(pack(rows["vector"]), kind, n, threshold, recall)) or (0, 1)
    hashed = stored(with_buckets(vectors, signs, passes), "vector-buckets")
    bucket = ["width", "pass", "bucket"]
    large = stored(hashed.select("width", F.posexplode("buckets").alias("pass", "bucket")).groupBy(bucket)
                   .agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "large-buckets")
    parts = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK)
    part = F.pmod(F.xxhash64("id"), parts)
    dealt = hashed.select("id", "width", "vector", F.posexplode("buckets").alias("pass", "bucket")).join(large, bucket, "left").select(
        "id", "width", "pass", "vector", part.alias("part"), F.explode(part_pairs(F.col("bucket"), part, parts)).alias("cell"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, j = key[-2:]
        x, ids = directions(rows["vector"], kind), rows["id"].to_numpy()
        a = rows["part"].to_numpy() == i
        b = a if i == j else ~a
        first, second = np.nonzero(x[a] @ x[b].T >= threshold)
        nodes, roots = spanning_links(ids[a][first], ids[b][second])
        return pd.DataFrame({"a": nodes, "b": roots})

    return dealt.groupBy("width", "pass", "cell.group", "cell.i", "cell.j").applyInPandas(compare, "a long, b long")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``links``: how many other vectors of its group each vector links with.

    ``members`` has ``id``, ``component_id``, ``vector`` and ``copies``.  A large group
    is cut into parts and every pair of parts is compared by a task of its own;
    small groups share a task.  Only counts leave the tasks, never pairs.
    """
    kind = component_type(members)
    sizes = stored(members.groupBy(F.col("component_id").alias("_group")).agg(F.count("*").alias("n")).where("n > 1"), "group-sizes")
    tasks = max(1, (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK)
    parts = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("id"), parts)
    none = F.lit(-1).cast("long")
    shared = F.struct(F.pmod(F.xxhash64("component_id"), F.lit(tasks)).alias("group"), none.alias("i"), none.alias("j"))
    cells = F.when(parts == 1, F.array(shared)).otherwise(part_pairs(F.col("component_id"), part, parts))
    dealt = members.join(sizes, F.col("component_id") == F.col("_group")).select(
        "id", "component_id", "vector", "copies", part.alias("part"), F.explode(cells).alias("cell"))

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, j = key[1:]
        found = []
        for _, run in rows.groupby("component_id"):
            x, copies, ids = directions(pack(run["vector"]), kind), run["copies"].to_numpy(), run["id"].to_numpy()
            if i == j:
                near = x @ x.T >= threshold
                np.fill_diagonal(near, False)
                found.append(pd.DataFrame({"id": ids, "links": near @ copies}))
            else:
                a = run["part"].to_numpy() == i
                near = x[a] @ x[~a].T >= threshold
                found.append(pd.DataFrame({"id": np.concatenate([ids[a], ids[~a]]),
                                           "links": np.concatenate([near @ copies[~a], copies[a] @ near])}))
        return pd.concat(found)

    counted = dealt.groupBy("cell.group", "cell.i", "cell.j").applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def group_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors link if their cosine is at least ``threshold``; ``component_id`` is the
    smallest id that links lead to.  Two vectors at the threshold are compared with
    probability ``recall``, closer ones with a higher one.  Equal vectors are compared once, whatever
    their number.  Vectors that are null, zero or hold a null or non-finite
    component, and vectors of different lengths, do not link.
    """
    rows = vectors.select("vec_id", "embedding")
    distinct = rows.where(comparable(F.col("embedding"))).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumnRenamed("embedding", "vector"), "vectors")
    groups = stored(smallest_linked(distinct.select(F.col("id").alias("node"), "id"), "node",
                                    close_links(distinct, threshold, recall)), "vector-groups")
    members = distinct.join(groups, F.col("id") == F.col("node")).drop("node")
    links = count_links(members, threshold).withColumnRenamed("id", "_id")
    known = members.join(links, F.col("id") == F.col("_id"), "left").select(
        "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(stored(known, "vector-links"), F.col("embedding") == F.col("vector"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding: the smallest id of a group is kept."""
    return group_vectors(table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
