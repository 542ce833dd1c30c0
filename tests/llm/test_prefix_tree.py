"""The prefix tree against a plain dictionary of all openings (invented chat turns)."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from snaptrail.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def turns_of(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("block,last_round", [(10_000, 200_000), (3, 200_000), (4, 12)])
def test_equals_brute_force(spark, block, last_round):
    rng = random.Random(block)
    texts = ["", "a", "é😀", "long text " * 30]
    conversations = {
        rng.randrange(-50, 10**9): [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 6))] for _ in range(150)}
    conversations |= {i: [("user", "hello"), ("assistant", "hi")] for i in range(60)}  # copies
    conversations |= {1_000 + i: [("user", "a")] * i for i in range(30)}  # each one continues the one before
    turns, every = turns_of(spark, conversations)
    tree = prefix_tree(turns.withColumn("path", turns["text"]), every, block=block, last_round=last_round)
    assert sorted(map(tuple, tree.collect()), key=str) == brute_force(conversations)


def test_order_nulls_and_repeated_turns(spark):
    rows = [(1, None, "system", None), (1, 0, None, "b"), (2, 5, "", "b"), (2, None, "system", ""), (None, 0, "user", "lost"),
            (3, 1, "user", "x"), (3, 1, "user", "x"), (4, 1, "user", "x")]
    tree = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tree == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 1}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(turns).collect() == []
    alone = prefix_tree(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]
