"""Fingerprint diff: records identified by (key, credits) instead of by key alone.

A credit change turns a record into "modified"; any other change is
invisible.  New and gone fingerprints come from two anti joins on
(run, fingerprint), over many runs only of keys with a changed one; a gone record whose key reappears with a new fingerprint
is modified and leaves the added and removed sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.text import composite_key
from snaptrail.operators import diff
from snaptrail.operators.changed_keys import rows_of_keys
from snaptrail.session import stored
from snaptrail.spec import REGISTER, RegisterSpec


def fingerprint_sides(tagged: DataFrame, spec: RegisterSpec = REGISTER) -> tuple[DataFrame, ...]:
    """Current rows, previous rows, and of those the rows that are added, removed and modified.

    ``tagged`` are snapshot rows with their ``diff.roles``.  Modified are the gone
    previous rows whose key has a new fingerprint.
    """
    fp = "fingerprint"
    rows = tagged.withColumn(fp, composite_key(spec.key, spec.fingerprint_field))
    cur, prev = rows.where("_cur"), rows.where("not _cur")
    new = cur.join(prev.select("run_date", fp).distinct(), ["run_date", fp], "left_anti")
    gone = prev.join(cur.select("run_date", fp).distinct(), ["run_date", fp], "left_anti")
    modified = gone.join(new.select("run_date", spec.key).distinct(), ["run_date", spec.key], "left_semi")
    keys = modified.select("run_date", spec.key).distinct()
    added, removed = (side.join(keys, ["run_date", spec.key], "left_anti") for side in (new, gone))
    return cur, prev, added, removed, modified


def keys_of_changed_fingerprints(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """run_date, key of every key with a fingerprint that only one snapshot of the pair has."""
    held = snaps.select("snapshot_date", spec.key, spec.fingerprint_field).distinct().join(diff.roles(pairs), "snapshot_date")
    sides = held.groupBy("run_date", spec.key, spec.fingerprint_field).agg(F.count("*").alias("_sides"))
    return sides.where("_sides = 1").select("run_date", spec.key).distinct()


def fingerprint_changes(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """kind, run_date, source row, values and credits_new: one row per new or gone source row.

    A modified row keeps its own old values; ``credits_new`` is that of its key's
    first current row, so the result grows with the rows however often a key repeats.
    Only the rows of keys with a changed fingerprint are shuffled.  ``snaps`` is read
    several times: give it stored.
    """
    keys = stored(keys_of_changed_fingerprints(snaps, pairs, spec), "changed-fingerprints")
    tagged = rows_of_keys(snaps.join(diff.roles(pairs), "snapshot_date"), keys, spec.key)
    cur, _, added, removed, modified = fingerprint_sides(tagged, spec)
    credits, names = spec.fingerprint_field, [c for c in spec.names if c in snaps.columns]
    first = cur.groupBy("run_date", spec.key).agg(F.min(F.struct(*spec.order, credits)).alias("_first"))
    modified = modified.join(first, ["run_date", spec.key]).withColumn("credits_new", F.col(f"_first.{credits}"))
    parts = [df.select(F.lit(kind).alias("kind"), "run_date", *spec.order, *names,
                       (F.col("credits_new") if kind == "modified" else F.lit(None).cast(spec.types[credits])).alias("credits_new"))
             for kind, df in (("added", added), ("removed", removed), ("modified", modified))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fingerprint_diff(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """kind, run_date, source row, values, credits_new, credits_old for every pair.

    Modified rows carry the gone (previous) row's values, joined to every
    current and every previous row of their key for the new and old credits,
    so repeated keys fan out; ``fingerprint_changes`` has one row for each.
    """
    cr = spec.fingerprint_field
    cur, prev, new, gone, gone_mod = fingerprint_sides(snaps.join(diff.roles(pairs), "snapshot_date"), spec)
    cols = [*spec.order, *spec.names]
    c_new = cur.select("run_date", spec.key, F.col(cr).alias("credits_new"))
    c_old = prev.select("run_date", spec.key, F.col(cr).alias("credits_old"))
    modified = gone_mod.join(c_new, ["run_date", spec.key]).join(c_old, ["run_date", spec.key]).select(
        F.lit("modified").alias("kind"), "run_date", *cols, "credits_new", "credits_old")
    none = F.lit(None).cast(spec.types[cr])
    added = new.select(F.lit("added").alias("kind"), "run_date", *cols, none.alias("credits_new"), none.alias("credits_old"))
    removed = gone.select(F.lit("removed").alias("kind"), "run_date", *cols, none.alias("credits_new"), none.alias("credits_old"))
    return added.unionByName(removed).unionByName(modified)
