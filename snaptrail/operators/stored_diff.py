"""Snapshot comparison over rows stored in buckets by key: no row is shuffled to meet its other version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.operators import diff
from snaptrail.operators.joins import checked_broadcast
from snaptrail.spec import REGISTER, RegisterSpec


def compare_keys(keys: DataFrame, pairs: DataFrame, current: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """One row for each added, removed or modified key of each pair, with the values of its first row.

    ``keys`` has one row per snapshot and key (``sources.bucketed``), ``current`` names
    the partition that stands for each date.  Both versions of a key lie in one
    bucket, so grouping them needs no exchange.  ``snapshot_date`` and ``copies``
    tell where the row's key has how many rows.
    """
    sides = F.explode(F.array(F.struct(F.col("run_date").alias("snapshot_date"), F.lit(True).alias("_new")),
                              F.struct(F.col("previous_date").alias("snapshot_date"), F.lit(False).alias("_new"))))
    roles = pairs.select("run_date", sides.alias("_s")).select("run_date", "_s.*").join(current, "snapshot_date")
    tagged = keys.join(checked_broadcast(roles), ["snapshot_date", "files"])
    rest = [c for c in keys.columns if c not in (spec.key, "files")]
    both = tagged.groupBy("run_date", spec.key).agg(
        F.min(F.when(F.col("_new"), F.struct(*rest))).alias("_c"), F.min(F.when(~F.col("_new"), F.struct(*rest))).alias("_p"))
    kind = F.when(F.col("_p").isNull(), "added").when(F.col("_c").isNull(), "removed").otherwise("modified")
    aligned = both.select(
        "run_date", spec.key, kind.alias("kind"), *[F.coalesce("_c", "_p")[c].alias(c) for c in rest],
        *[F.when(F.col("_c").isNotNull(), F.col("_p")[c]).alias(spec.prev(c)) for c in spec.watched])
    modified = F.col("kind") == "modified"
    return aligned.where(~modified | diff.changed(aligned.columns, spec)).withColumn(
        "description", F.when(modified, diff.describe(aligned.columns, spec)))


def with_repeated_rows(changes: DataFrame, snaps: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The change set of ``diff.diff``: the rows of ``compare_keys`` and the further rows of added and removed keys.

    Only keys with several rows are looked up in ``snaps``, the rows of all snapshots.
    """
    again = changes.where((F.col("kind") != "modified") & (F.col("copies") > 1)).select(
        "kind", "run_date", "snapshot_date", spec.key, *[F.col(c).alias(f"_{c}") for c in spec.order])
    first = F.lit(True)
    for c in spec.order:
        first &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    further = snaps.join(checked_broadcast(again), ["snapshot_date", spec.key]).where(~first)
    status = F.when(F.col("kind") == "removed", spec.inactive_label).otherwise(spec.active_label)
    rows = changes.unionByName(further.select("kind", "run_date", *spec.order, *spec.names), allowMissingColumns=True)
    return rows.withColumn("status", status).select(*diff.change_columns(spec))
