"""Digest comparison: leave out of a diff what two snapshots have in common.

Keys are dealt into buckets, and the keys of a bucket with their watched values
make one digest that does not depend on row order.  Two snapshots with equal
digests in a bucket have no added, removed or modified key there, so only the
rows of differing buckets enter the diff.  Digests are small and stay valid as
long as the snapshot's files do: stored next to the archive, they are computed
once for each snapshot, and a new run reads those of its predecessor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.operators import diff
from snaptrail.operators.changed_keys import diff_changed
from snaptrail.operators.joins import checked_broadcast
from snaptrail.session import stored
from snaptrail.spec import REGISTER, RegisterSpec

#: Enough for a few keys in each bucket of a register of some ten thousand keys.
BUCKETS = 4096
SUMS = ["keys", "sum_a", "sum_b"]


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")


def snapshot_digests(snaps: DataFrame, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> DataFrame:
    """snapshot_date, bucket, keys, sum_a, sum_b of every bucket that has keys.

    A key counts with the watched values of its first row, in the form in which
    the diff compares them.  Its two 64-bit hashes are summed by exclusive or:
    every key counts once, so none cancels another.
    """
    firsts = diff.first_rows(snaps.select("snapshot_date", *spec.order, spec.key, *spec.watched), spec)
    values = [F.col(spec.key), *diff.compared_values(spec)]
    return firsts.groupBy("snapshot_date", bucket_of(spec.key, buckets)).agg(
        F.count("*").alias("keys"), F.bit_xor(F.xxhash64(F.lit("a"), *values)).alias("sum_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), *values)).alias("sum_b"))


def differing_buckets(digests: DataFrame, pairs: DataFrame) -> DataFrame:
    """run_date, previous_date, bucket of every bucket in which a pair of snapshots differs."""
    sides = F.explode(F.array("run_date", "previous_date")).alias("snapshot_date")
    both = digests.join(checked_broadcast(pairs.select("run_date", "previous_date", sides)), "snapshot_date")
    sums = F.struct(*SUMS)
    found = both.groupBy("run_date", "previous_date", "bucket").agg(
        F.count("*").alias("_sides"), F.min(sums).alias("_least"), F.max(sums).alias("_most"))
    return found.where((F.col("_sides") < 2) | (F.col("_least") != F.col("_most"))).select("run_date", "previous_date", "bucket")


def rows_to_compare(snaps: DataFrame, differing: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``snaps`` that lie in a differing bucket of a pair of their date."""
    sides = F.explode(F.array("run_date", "previous_date")).alias("snapshot_date")
    wanted = checked_broadcast(differing.select(sides, "bucket").distinct())
    return snaps.withColumn("bucket", bucket_of(key, buckets)).join(wanted, ["snapshot_date", "bucket"], "left_semi").drop("bucket")


def diff_by_digest(snaps: DataFrame, pairs: DataFrame, digests: DataFrame, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``diff.diff(snaps, pairs)``, from the rows of differing buckets alone."""
    differing = stored(differing_buckets(digests, pairs), "differing")
    changes = diff_changed(rows_to_compare(snaps, differing, spec.key, buckets), pairs, spec)
    # A bucket may be there for one of the two pairs of a date only.
    real = checked_broadcast(differing.select("run_date", "bucket"))
    found = changes.withColumn("bucket", bucket_of(spec.key, buckets)).join(real, ["run_date", "bucket"], "left_semi")
    return found.select(*changes.columns)
