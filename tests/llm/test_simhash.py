"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from snaptrail.llm.components import connected_components
from snaptrail.llm.simhash import fingerprint, near_links, simhash_groups
from tests.llm.rows import ODD_TEXTS, documents, words


def groups_of(pairs, nodes):
    """Smallest node of each group, by walking the links."""
    near = {n: set() for n in nodes}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    low = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            if (n := todo.pop()) not in low:
                low[n] = start
                todo += near[n]
    return low


def test_fingerprint_by_its_definition():
    text = "The cat\tsat ON the mat"
    parts = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(parts[i: i + 3]), 42) for i in range(len(parts) - 2)]
    bits = "".join("1" if sum(h >> (63 - b) & 1 for h in hashes) * 2 > len(hashes) else "0" for b in range(64))
    assert fingerprint(text) & (2**64 - 1) == int(bits, 2)
    assert fingerprint("A b") & (2**64 - 1) == xxh64_intdigest("a b", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_trie_join_finds_the_groups_of_all_pairs(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(150):
        base = rng.getrandbits(64)
        prints |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(5))}
    prints = [int(p) for p in np.array(sorted(prints), np.uint64).view(np.int64)]
    pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for node_size in (100_000, 4):  # whole nodes, and nodes cut into parts
        found = [(r["a"], r["b"]) for r in near_links(frame, node_size=node_size).collect()]
        assert groups_of(found, prints) == groups_of(pairs, prints)


def test_groups_of_documents(spark):
    rng = random.Random(1)
    texts = [words(rng, 300) for _ in range(5)]
    texts += [texts[0]] * 40 + [texts[1] + " end"] + ODD_TEXTS
    rows = simhash_groups(documents(spark, texts)).collect()
    low = {r["doc_id"]: r["component_id"] for r in rows}
    prints = {r["doc_id"]: r["print"] & (2**64 - 1) for r in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(rows) == len(texts) and low == groups_of(pairs, prints)


def test_components_of_chains_stars_and_nothing(spark):
    rng = random.Random(2)
    nodes = list(range(400))
    rng.shuffle(nodes)
    pairs = list(zip(nodes[:200], nodes[1:200])) + [(nodes[200], n) for n in nodes[201:300]] + [(5, 5), (nodes[0], nodes[1])]
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    low = groups_of(pairs, nodes)
    assert {r["node"]: r["root"] for r in rows} == {n: r for n, r in low.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
