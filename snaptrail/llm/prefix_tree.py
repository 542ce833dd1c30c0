"""Prefix tree of conversations: the openings they share, and what sharing them saves.

Conversations become paths of turn digests.  In sorted order, neighbours share
the deepest openings, so the tree follows from the neighbours alone: each pair
is an edge as deep as the opening both share, and when sets of conversations are
joined along the edges from the deepest up, every union is a branching.

Sorted blocks are joined independently.  Only openings of a block's first or
last path can go on in another block; they are contracted to their branchings
and joined again in a later round, which has few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.operators.joins import checked_broadcast
from snaptrail.session import stored

#: Bytes of a turn in a path: 16 of its digest, 4 of the length of its text.
TURN = 20
#: Paths that are joined at once, and contracted paths that the last round joins in one task.
BLOCK, LAST_ROUND = 10_000, 200_000
#: Stands for the smallest conversation of an empty set.
NOBODY = 2**63 - 1
NO_ENDS = sha256().hexdigest()

PATH = "path binary, n_convs long, conv_id long, ends string, n_children long, n_leaves long, saved long"
NODE = PATH + ", depth long, parent_conv_id long, parent_path binary, open boolean"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path: the turns of each conversation in order, as one binary value."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("record"))
    records = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["record"])
    found = turns.where("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(
        F.unhex(F.array_join(records, "")).alias("path"))
    if conversations is None:
        return found
    every = conversations.select("conv_id").where("conv_id is not null").distinct()
    return every.join(found, "conv_id", "left").select("conv_id", F.coalesce("path", F.unhex(F.lit(""))).alias("path"))


def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbours with the same path in one row, their ids joined by commas."""
    for batch in batches:
        groups = batch.astype({"conv_id": str}).groupby("path", sort=False)["conv_id"]
        found = groups.agg([",".join, "size", "first"]).reset_index()
        yield found.set_axis(["path", "ids", "n_convs", "conv_id"], axis=1).astype({"conv_id": "int64"})


def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each path, from its runs in ascending order of their ids."""
    last = None
    for batch in batches:
        done = []
        for path, ids, n, first in zip(batch["path"], batch["ids"], batch["n_convs"], batch["conv_id"], strict=True):
            if last and last[0] == path:
                last[1].update(b"," + ids.encode())
                last[2] += n
                continue
            if last:
                done.append(last)
            last = [path, sha256(ids.encode()), n, first]
        yield class_rows(done)
    if last:
        yield class_rows([last])


def class_rows(done: list) -> pd.DataFrame:
    rows = [(bytes(path), n, first, ends.hexdigest(), 0, 0, 0) for path, ends, n, first in done]
    return pd.DataFrame(rows, columns=["path", "n_convs", "conv_id", "ends", "n_children", "n_leaves", "saved"])


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns at which two paths agree from the start."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Node:
    """The deepest opening that a set of neighbouring paths shares, with the totals of what is complete below it."""

    path: bytes
    depth: int
    open: bool
    n_convs: int = 0
    conv_id: int = NOBODY
    ends: str | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    #: Rows of complete children, which wait for the smallest conversation of this node.
    children: list[dict] = field(default_factory=list)

    def absorb(self, other: Node) -> Node:
        """This node with the totals of another set that shares the same opening."""
        self.open |= other.open
        self.n_convs += other.n_convs
        self.conv_id = min(self.conv_id, other.conv_id)
        self.ends = self.ends or other.ends
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        few, many = sorted((self.children, other.children), key=len)
        many.extend(few)
        self.children = many
        return self


class Forest:
    """Sets of neighbouring paths; ``rows`` are the nodes that are finished or contracted."""

    def __init__(self, block: pd.DataFrame, whole: bool):
        self.rows: list[dict] = []
        self.paths = [bytes(p) for p in block["path"]]
        totals = block[["n_convs", "conv_id", "ends", "n_children", "n_leaves", "saved"]].itertuples(index=False)
        self.nodes = [Node(p, len(p) // TURN, False, *t) for p, t in zip(self.paths, totals, strict=True)]
        self.nodes[0].open = self.nodes[-1].open = not whole
        self.parents = list(range(len(self.nodes)))

    def set_of(self, i: int) -> int:
        while self.parents[i] != i:
            self.parents[i] = i = self.parents[self.parents[i]]
        return i

    def grow(self) -> list[dict]:
        edges = [shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])]
        for i in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
            left, right = self.set_of(i), self.set_of(i + 1)
            self.nodes[left] = self.raised(self.nodes[left], edges[i]).absorb(self.raised(self.nodes[right], edges[i]))
            self.parents[right] = left
        self.raised(self.nodes[self.set_of(0)], -1)
        return self.rows

    def raised(self, node: Node, depth: int) -> Node:
        """The node of the same set at ``depth``; what lies deeper goes to ``rows``."""
        if node.depth == depth:
            return node
        path = node.path[:node.depth * TURN]
        above = Node(node.path, depth, node.open)
        if node.open:
            for child in node.children:
                child["parent_path"] = path
            self.rows.append(self.row(node, path=path, ends=node.ends, open=True))
            return above
        for child in node.children:
            child["parent_conv_id"] = node.conv_id
        node.n_leaves = node.n_leaves or 1
        for at in range(node.depth, depth, -1):  # turns between two branchings have the same members
            node.saved += (node.n_convs - 1) * int.from_bytes(path[at * TURN - 4:at * TURN]) if at else 0
            row = self.row(node, depth=at, parent_conv_id=node.conv_id if at > depth + 1 else None)
            if at == node.depth:
                row |= {"path": path, "ends": node.ends or NO_ENDS}
            self.rows.append(row)
            node.n_children = 1
        above.n_convs, above.conv_id, above.n_children = node.n_convs, node.conv_id, 1
        above.n_leaves, above.saved, above.children = node.n_leaves, node.saved, [self.rows[-1]]
        return above

    @staticmethod
    def row(node: Node, **more) -> dict:
        return {"path": None, "n_convs": node.n_convs, "conv_id": node.conv_id, "ends": NO_ENDS, "n_children": node.n_children,
                "n_leaves": node.n_leaves, "saved": node.saved, "depth": None, "parent_conv_id": None, "parent_path": None,
                "open": False, **more}


def node_rows(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, dtype=object)


def joined_blocks(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                yield node_rows(Forest(batch.iloc[start:start + size], whole=False).grow())
    return join


def joined_whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All paths that are left; they arrive in one task."""
    left = [batch for batch in batches if len(batch)]
    if left:
        yield node_rows(Forest(pd.concat(left), whole=True).grow())


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK, last_round: int = LAST_ROUND) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``depth`` counts its turns; the root is the opening of no turn.  ``conv_id``
    is its smallest member, ``parent_conv_id`` that of the opening one turn
    shorter (root: null).  ``n_convs`` counts members, ``n_children`` the openings
    one turn longer, ``n_leaves`` the complete conversations that no other
    continues at or below it.  ``saved_tokens`` sums, at and below it, the
    characters of each last text that need not be stored again for further
    members.  ``ends_sha256`` digests the ids of the members that end there.

    Turns are ordered by ``turn``, null first, and equal numbers by digest; null
    roles and texts count as empty.  Rows without ``conv_id`` belong to no
    conversation.  ``conversations`` may name further ones, which have no turns.
    A conversation's path is one value, which limits it to 100 million turns.  The
    last round holds the branchings along the paths at which blocks meet.
    """
    order = ["path", "conv_id"]
    found = stored(paths(turns, conversations), "paths")
    same = found.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(runs, "path binary, ids string, n_convs long, conv_id long")
    left = same.repartition("path").sortWithinPartitions(*order).mapInPandas(classes, PATH)
    rounds, before = [], None
    while True:
        found = stored(left.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(joined_blocks(block), NODE), "openings")
        rounds.append(found.where("not open"))
        left = found.where("open").groupBy("path").agg(
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
            *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
        count = left.count()
        if count <= last_round or (before and count > before / 2):
            break
        before = count
    rounds.append(stored(left.repartition(1).sortWithinPartitions("path").mapInPandas(joined_whole, NODE), "openings"))

    nodes, later = rounds[0], rounds[1]
    for more in rounds[1:]:
        nodes = nodes.unionByName(more)
    for more in rounds[2:]:
        later = later.unionByName(more)
    # Contracted openings are finished in later rounds, each under its own path.
    parents = later.where("path is not null").select(F.col("path").alias("parent_path"), F.col("conv_id").alias("_parent"))
    return nodes.drop("path").join(checked_broadcast(parents), "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
