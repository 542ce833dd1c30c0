"""Ring sharding: balance, gapless slots, few moves when a shard is added."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snaptrail.llm.sharding import assign_shards, byte_size, shard_in_order
from tests.llm.rows import ODD_TEXTS, documents, words


def sharded(docs, shards):
    return assign_shards(docs.withColumn("bytes", byte_size()), "bytes", shards=shards).select("doc.*", "shard", "slot").collect()


def test_balance_and_slots(spark):
    rng = random.Random(4)
    docs = documents(spark, [words(rng, rng.randint(1, 40)) for _ in range(2_000)] + ["same"] * 500 + ODD_TEXTS)
    docs = docs.withColumn("arc", F.lit("clash"))
    rows = sharded(docs, 7)
    load, slots = {}, {}
    for r in rows:
        load[r["shard"]] = load.get(r["shard"], 0) + r["bytes"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == docs.count() and set(load) == set(range(7))
    assert max(load.values()) - min(load.values()) < 0.02 * sum(load.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(tuple, sharded(docs, 7)), key=str) == sorted(map(tuple, rows), key=str)

    before = {r["doc_id"]: r["shard"] for r in rows}
    stayed = sum(before[r["doc_id"]] == r["shard"] for r in sharded(docs, 8))
    assert stayed > 0.6 * len(rows)


def test_one_huge_document_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["x" * 100_000, "a", "b", "c"])
    assert len(sharded(docs.union(docs), 3)) == 8
    assert sharded(documents(spark, []), 3) == []


def test_slots_follow_the_stored_order(spark, tmp_path):
    rng = random.Random(9)
    docs = documents(spark, [words(rng, rng.randint(1, 30)) for _ in range(600)])
    # Every document twice, far apart; columns with clashing names and a map.
    twice = docs.withColumn("n", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("at", F.col("n") * 10_000 + F.col("doc_id") * 7 % 600)
    twice = twice.withColumns({"slot": F.lit("old"), "file": F.lit(1), "_size": F.lit(2), "tags": F.create_map(F.lit("a"), F.lit("b"))})
    twice.orderBy("at").write.option("maxRecordsPerFile", 50).parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    rows = shard_in_order(stored, 4).collect()
    assert len(rows) == 1200 and set(rows[0].asDict()) == {*stored.columns, "shard"}
    for shard in range(4):
        ordered = sorted((r["slot"], r["at"]) for r in rows if r["shard"] == shard)
        assert [s for s, _ in ordered] == list(range(len(ordered)))
        assert [at for _, at in ordered] == sorted(at for _, at in ordered)
    assert shard_in_order(documents(spark, ["a", None]), 2).count() == 2  # not read from files
    assert shard_in_order(documents(spark, []), 2).count() == 0
