"""The Merkle manifest against a plain recursive tree, and what tampering does to it."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from snaptrail.llm.manifest import manifest
from tests.llm.rows import ODD_TEXTS, documents

FIELDS = ["doc_id", "source", "text"]


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest([f"{len(str(v).encode())}:{v}" if v is not None else "-" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[str]:
    out = []
    for nodes in tree[:-1]:
        start = i - i % 16
        out += nodes[start:i] + nodes[i + 1:start + 16]
        i //= 16
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 1, 2], [17, 1, 300], [4100, 16], [1] * 20])
def test_equals_recursive_tree(spark, sizes):
    sources = [s for i, n in enumerate(sizes) for s in [None if i == 1 else f"s{i}é"] * n]
    texts = [ODD_TEXTS[i % len(ODD_TEXTS)] or f"Text {i}" for i in range(len(sources))]
    docs = documents(spark, texts, sources=sources).withColumn("tree", F.lit("clash")).withColumn("node", F.lit(1))
    found = {"text": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))}
    rows = {r["doc_id"]: r for r in manifest(docs, FIELDS, found).collect()}

    names = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    ids = {s: [i for i, x in enumerate(sources) if x == s] for s in names}
    trees = {s: levels([leaf(i, s, texts[i]) for i in ids[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    assert len(rows) == len(sources)
    for at, s in enumerate(names):
        for place, i in enumerate(ids[s]):
            row = rows[i]
            proof = siblings(trees[s], place) + siblings(top, at)
            assert (row["source"], row["leaf"], row["subroot"], row["root"]) == (s, trees[s][0][place], trees[s][-1][0], top[-1][0])
            assert row["proof_sha256"] == digest(proof)
            same = i % 5 != 0 or texts[i] == texts[i].lower()
            assert row["verified"] == same == (row["folded_root"] == row["root"])
    # Folding a changed row gives the root of a tree that was built with it.
    changed = next((i for i, r in rows.items() if not r["verified"]), None)
    if changed is not None:
        s = sources[changed]
        place = ids[s].index(changed)
        again = levels(trees[s][0][:place] + [leaf(changed, s, texts[changed].lower())] + trees[s][0][place + 1:])
        roots = levels([again[-1][0] if x == s else trees[x][-1][0] for x in names])
        assert rows[changed]["folded_root"] == roots[-1][0]


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = documents(spark, ["x" * 100_000, None])
    rows = manifest(docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id"))), FIELDS).collect()
    assert len(rows) == 4 and all(r["verified"] for r in rows) and len({r["root"] for r in rows}) == 1
    assert manifest(documents(spark, []), FIELDS).collect() == []
