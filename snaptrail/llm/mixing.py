"""Mix sources to target weights along a curriculum.

Every source has a weight that changes linearly over training time.  The
integral of its schedule is its share of the mix; the schedule's inverse
assigns each document copy a position in training; sorting by position gives
the order in which a trainer reads the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.llm.common import running_start, table
from snaptrail.session import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Weight schedule and target words of each source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 1, 2, 3 and so on again: all
    start at weight 1 and move linearly to twice their weight less 1, so that
    the mean over training is the weight.  Targets share the words of all
    sources by weight; none exceeds ``max_repeats`` times its source's size,
    and what that cuts off is shared by weight among the others.  This works on
    one row per source.
    """
    everything = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weighed = sizes.withColumn("weight", ((F.row_number().over(everything) - 1) % 3 + 1).cast("double"))
    # Fill the sources in the order in which a rising common level reaches their limits:
    # a source is at its limit if the level that the others then share still exceeds it.
    most = F.col("source_size") * F.lit(float(max_repeats))
    rising = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = rising.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        weighed.withColumn("most", most).withColumn("level", level)
        .withColumn("open", F.col("most") >= F.col("level") * F.col("weight"))
        # The level of the first source that stays below its limit, the highest of those, holds for all after it.
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(whole))
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "weight", F.lit(1.0).alias("first_weight"),
                (2 * F.col("weight") - 1).alias("last_weight"), "target")
    )


def training_time(share: Column, first: Column, last: Column) -> Column:
    """The time (0 to 1) by which a source with this linear schedule has spent ``share`` of its words."""
    used = share * (first + last) / 2
    return 2 * used / (first + F.sqrt(first * first + 2 * (last - first) * used))


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = ("*",), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The columns ``keep`` of ``docs`` in ``doc``, with ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` has a training time for each copy the mix takes: none for a
    document that it leaves out.  A source is read in a fixed pseudo-random order,
    again from the start when it runs out, until its target is met to within half
    a document; reruns agree.  Documents without words have size 0 and go with
    the copies of their neighbours.  Null is a source of its own.
    """
    rows = docs.select(
        F.struct(*keep).alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.xxhash64("text")).alias("order"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, max_repeats), "mix-targets").withColumnRenamed("source", "_source")
    placed = running_start(rows, "source", "order", "size", "start")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    size, start, whole = F.col("size"), F.col("start"), F.col("source_size")
    # Copy k starts where k readings of the source and the documents before it end.
    readings = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * whole + start)
    taken = F.filter(readings, lambda at: at + size / 2 < F.col("target"))
    share = lambda at: F.least(at / F.col("target"), F.lit(1.0))
    positions = F.transform(taken, lambda at: training_time(share(at), F.col("first_weight"), F.col("last_weight")))
    return joined.select("doc", "size", "source_size", "target", positions.alias("positions"))


def curriculum(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus in training order: the columns of ``docs``, one row per copy taken."""
    copies = mix_sources(docs, max_repeats=max_repeats).select("doc", F.explode("positions").alias("position"))
    return copies.orderBy("position", F.xxhash64("doc.doc_id", "doc.text")).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, in the order of their first position."""
    mix = mix_sources(table(spark, tables_dir, "documents"), keep=("doc_id",)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
        F.element_at(F.concat("positions", F.array(F.lit(None).cast("double"))), 1).alias("first_position"),
    )
    return mix.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
