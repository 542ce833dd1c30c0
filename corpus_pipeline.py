"""Prepare a text corpus for training: from raw documents to mixed, sharded training data.

Each stage is a function ``(spark, docs, tables_dir)`` that returns the documents
it keeps; its result is written before the next stage reads it, so a failed stage
can start again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.llm import decontamination, language, mixing, sharding, simhash
from snaptrail.llm.common import held_out, table
from snaptrail.session import stored


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told: those without any letter."""
    model = language.fit_languages(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))
    if not model.languages:  # nothing is labelled, so nothing can be judged
        return docs
    return docs.where(language.language_of(spark, model)("text")["lang"] != language.UNDETERMINED)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    groups = simhash.simhash_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark."""
    return decontamination.without_contamination(docs, table(spark, tables_dir, "benchmark"))


def in_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.curriculum(docs)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``; the slots of a shard are in training order."""
    return sharding.shard_in_order(docs)


STAGES = [
    ("language", in_a_language),
    ("near_copies", one_of_each_copy),
    ("decontamination", without_benchmark),
    ("mix", in_training_order),
    ("shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
