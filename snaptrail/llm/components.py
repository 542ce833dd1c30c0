"""Connected components of a large graph of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.session import stored



def spanning_links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same nodes as the given ones, one for each node but the smallest.

    Keeps what a task emits in proportion to its nodes, however many pairs it found.
    """
    nodes, ends = np.unique(np.concatenate([first, second]), return_inverse=True)
    a, b = ends[: len(first)], ends[len(first):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for each linked node but the roots themselves.

    ``links`` has the columns ``a`` and ``b``.  Large-star and small-star steps take
    turns: each links the neighbours of a node to the smallest of them, until
    nothing changes.  That takes few rounds also for long chains, and rounds are
    written to the shared folder, so lineage stays short.
    """
    def linked(frame: DataFrame) -> DataFrame:
        # Each link once, from the larger to the smaller node.
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def summary(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(neighbours: DataFrame, larger_only: bool) -> DataFrame:
        low = neighbours.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_low"))
        joined = neighbours.join(low, F.col("a") == F.col("_a"))
        if larger_only:
            return joined.where("b > a").select(F.col("b").alias("a"), F.least("_low", "a").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("_low").alias("b")).union(low.select("_a", "_low"))

    links = stored(linked(links), "links")
    state = summary(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        large = linked(star(both, larger_only=True))
        links = stored(linked(star(large, larger_only=False)), "links")
        before, state = state, summary(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def smallest_linked(members: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """The column ``node`` of ``members`` and ``component_id``: the smallest ``id`` that ``links`` lead to.

    ``members`` has one row for each node, with the ``id`` it stands for.
    """
    roots = connected_components(links).withColumnRenamed("node", "_node")
    joined = members.join(roots, F.col(node) == F.col("_node"), "left").select(node, "id", F.coalesce("root", node).alias("root"))
    smallest = stored(joined.groupBy(F.col("root").alias("_root")).agg(F.min("id").alias("component_id")), "smallest-ids")
    return joined.join(smallest, F.col("root") == F.col("_root")).select(node, "component_id")
