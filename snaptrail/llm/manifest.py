"""Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each row alone.

Rows are leaves of one tree for each source, whose tops form a last tree.  A
parent hashes up to 16 children one after the other and keeps a copy of its
hash state before each of them.  To see what a changed row does to the root,
folding resumes the state before that child with the new hash and the siblings
to its right; what lies to the left is never hashed again.

Trees are cut into blocks of neighbouring nodes that one task can fold; the tops
of the blocks are the nodes of the next, much smaller table.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.operators.joins import checked_broadcast
from snaptrail.session import stored

CHILDREN = 16
#: Levels that are folded at once, and the nodes below such a part of a tree.
LEVELS = 3
BLOCK = CHILDREN**LEVELS

#: ``at`` is a node's place in its tree of ``size`` nodes.
NODES = "tree string, at long, size long, node string"
#: The siblings of a node and of all nodes above it, bottom first, left and right of them.
SIBLINGS = "tree string, at long, lefts array<string>, rights array<string>"


def leaf_hash(fields: list[str] | dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, ``-`` for null."""
    values = [F.col(f) for f in fields] if isinstance(fields, list) else list(fields.values())
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Part:
    """The part of a tree over one block: hash states before each child, level by level."""

    def __init__(self, nodes: list[str], size: int, lefts: list[str] = (), rights: list[str] = ()):
        self.levels = []
        while size > 1 and len(self.levels) < LEVELS:
            states, parents = [], []
            for start in range(0, len(nodes), CHILDREN):
                state = sha256()
                for child in nodes[start:start + CHILDREN]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append((nodes, states))
            nodes, size = parents, -(-size // CHILDREN)
        self.top = nodes[0]
        self.lefts, self.rights = list(lefts), list(rights)
        self.above = [(sha256(left.encode()), right) for left, right in zip(lefts, rights, strict=True)]

    def siblings(self, i: int) -> tuple[list[str], list[str]]:
        """The siblings left and right of leaf ``i`` and of each node above it."""
        lefts, rights = [], []
        for nodes, _ in self.levels:
            start = i - i % CHILDREN
            lefts.append("".join(nodes[start:i]))
            rights.append("".join(nodes[i + 1:start + CHILDREN]))
            i //= CHILDREN
        return lefts + self.lefts, rights + self.rights

    def folded(self, i: int, leaf: str) -> str:
        """The root of all trees if leaf ``i`` were ``leaf``."""
        steps = []
        for nodes, states in self.levels:
            steps.append((states[i], "".join(nodes[i + 1:i - i % CHILDREN + CHILDREN])))
            i //= CHILDREN
        for before, right in steps + self.above:
            state = before.copy()
            state.update((leaf + right).encode())
            leaf = state.hexdigest()
        return leaf


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` and ``size``: each row's place in its ``tree`` and the tree's number of rows.

    Rows are sorted in ranges, so a tree may hold any share of them.  One row for
    each range and tree that meet tells where the tree goes on.
    """
    keys = ["tree", *order]
    # The id holds the number of the range and the row's place within it.
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("id", 33)
    tree = Window.partitionBy("_tree")
    starts = ranged.groupBy(F.col("tree").alias("_tree"), part.alias("_part")).agg(F.min("id").alias("_first"), F.count("*").alias("_n"))
    starts = starts.select("_tree", "_part", F.sum("_n").over(tree).alias("size"), (
        F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n") - F.col("_first")).alias("_shift"))
    found = ranged.join(checked_broadcast(starts), (F.col("tree") == F.col("_tree")) & (part == F.col("_part")))
    return found.withColumn("at", F.col("id") + F.col("_shift")).drop("_tree", "_part", "_shift", "id")


def block_top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    size = int(nodes["size"].iloc[0])
    return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)], "node": [Part(nodes["node"].tolist(), size).top]})


def part_of(nodes: pd.DataFrame, above: pd.DataFrame) -> Part:
    higher = (above["lefts"].iloc[0], above["rights"].iloc[0]) if len(above) else ()
    return Part(nodes["node"].tolist(), int(nodes["size"].iloc[0]), *higher)


def block_siblings(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    part = part_of(nodes, above)
    lefts, rights = zip(*map(part.siblings, range(len(nodes))), strict=True)
    return pd.DataFrame({"tree": key[0], "at": nodes["at"], "lefts": lefts, "rights": rights})


def with_siblings(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """SIBLINGS of ``nodes``, given those of the nodes one table above."""
    block = F.floor(F.col("at") / BLOCK)
    return nodes.groupBy("tree", block.alias("block")).cogroup(above.groupBy("tree", "at")).applyInPandas(block_siblings, SIBLINGS)


def tables_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of its blocks, theirs, and so on up to one node for each tree."""
    tables = [nodes]
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        nodes = stored(nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).applyInPandas(block_top, NODES), "nodes")
        tables.append(nodes)
    return tables


def siblings_below(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """SIBLINGS of the second of ``tables``, given those of the last; of the last itself if it is the first."""
    for nodes in reversed(tables[1:-1]):
        above = with_siblings(nodes, above)
    return above


def manifest(docs: DataFrame, fields: list[str], found: dict[str, Column] | None = None, key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row for each row of ``docs``: key, source, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaf`` hashes the columns ``fields``.  Within a source, leaves ascend by
    ``key``; equal keys by their hash.  ``subroot`` is the top of the source's
    tree, ``root`` that of the tree of all sources in bytewise order, null first.
    ``proof_sha256`` digests the siblings up to the root.

    ``found`` gives the values of some fields as they are now, where they may
    differ.  ``folded_root`` is the root with the row in that state and all others
    as they were, and ``verified`` tells whether it is still the root.
    """
    now = leaf_hash({f: (found or {}).get(f, F.col(f)) for f in fields})
    # A text that sorts like the source, null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_hash(fields).alias("node"), now.alias("now"))
    leaves = placed(leaves, ["key", "node"])
    tables = tables_above(leaves.select("tree", "at", "size", "node"))
    subroots = tables[-1].select("tree", F.col("node").alias("subroot"))

    roots = stored(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node")), ["name"]), "subroots")
    upper = tables_above(roots.select("tree", "at", "size", "node"))
    top = upper[-1].first()
    root = top["node"] if top else ""
    no_siblings = F.array().cast("array<string>")
    above = upper[-1].select("tree", "at", no_siblings.alias("lefts"), no_siblings.alias("rights"))
    if len(upper) > 1:
        above = with_siblings(upper[0], siblings_below(upper, above))
    above = above.join(roots.select("at", "name", F.col("node").alias("subroot")), "at").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "lefts", "rights", "subroot")
    above = stored(above, "siblings")

    key_type = docs.schema[key].dataType.simpleString()

    def proofs(_: tuple, nodes: pd.DataFrame, higher: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        part = part_of(nodes, higher)
        digests, folded = [], []
        for i, leaf in enumerate(nodes["now"]):
            digests.append(sha256("".join(l + r for l, r in zip(*part.siblings(i), strict=True)).encode()).hexdigest())
            folded.append(part.folded(i, leaf))
        return pd.DataFrame({"tree": nodes["tree"], "key": nodes["key"], "leaf": nodes["node"], "proof_sha256": digests, "folded_root": folded})

    blocks = siblings_below(tables, above.drop("subroot"))
    proven = leaves.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).cogroup(blocks.groupBy("tree", "at")).applyInPandas(
        proofs, f"tree string, key {key_type}, leaf string, proof_sha256 string, folded_root string")
    name = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return proven.join(checked_broadcast(above.select("tree", "subroot")), "tree").select(
        F.col("key").alias(key), name.alias(source), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
