"""The corpus pipeline from end to end on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from snaptrail.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, words


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    item = words(rng, 25)
    clean = [words(rng, 60) for _ in range(120)]
    copies = [clean[0]] * 10
    leaked = [words(rng, 60) + " " + item for _ in range(5)]
    texts = clean + copies + leaked + ODD_TEXTS
    docs = documents(spark, texts, sources=[rng.choice(["a", "b", None]) for _ in texts])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, frames = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = frames[name] = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), name)
        assert kept.columns[: len(docs.columns)] == docs.columns
    ids = {name: {r["doc_id"] for r in frame.collect()} for name, frame in frames.items()}
    everything, first_leak, first_odd = set(range(len(texts))), len(clean + copies), len(clean + copies + leaked)
    assert everything - ids["language"] == {first_odd + i for i in range(4)}
    assert ids["language"] - ids["near_copies"] == set(range(len(clean), len(clean + copies)))
    assert ids["near_copies"] - ids["decontamination"] == set(range(first_leak, first_odd))
    assert ids["mix"] <= ids["decontamination"] and ids["shards"] == ids["mix"]
    assert frames["shards"].count() == frames["mix"].count()
    assert {"shard", "slot"} <= set(frames["shards"].columns)

    # A shard is read in training order: copy k of a document is at the k-th of its positions.
    mix = mixing.mix_sources(frames["decontamination"], keep=("doc_id",)).select("doc.doc_id", "positions").collect()
    positions = {r["doc_id"]: r["positions"] for r in mix}
    by_shard = {}
    for r in frames["shards"].orderBy("shard", "slot").collect():
        by_shard.setdefault(r["shard"], []).append(r["doc_id"])
    for ids_in_order in by_shard.values():
        last = 0.0
        for i in ids_in_order:
            last = min(at for at in positions[i] if at >= last)
