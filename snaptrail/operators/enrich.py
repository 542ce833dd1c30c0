"""Enrichment of change rows from the division lookup.

The lookup is a small, fixed dimension (distinct field/division pairs), so
it is broadcast after a row-count check; a null field matches a null lookup
field, and a field mapped to two divisions fans out to two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.operators.joins import checked_broadcast
from snaptrail.spec import REGISTER, RegisterSpec


def distinct_lookup(lookup: DataFrame, field: str = "detailed_field", label: str = "division") -> DataFrame:
    """Distinct (field, label) pairs compared exactly, with ``lookup_row`` = their first sheet row."""
    return lookup.groupBy(field, label).agg(F.min("row_no").alias("lookup_row"))


def enrich(
    changes: DataFrame,
    pairs: DataFrame,
    spec: RegisterSpec = REGISTER,
    field: str = "detailed_field",
    label: str = "division",
    default: str | None = "Sin clasificar",
) -> DataFrame:
    """Left lookup of ``spec.lookup_field`` in distinct pairs; ``label`` defaults when unmatched or null.

    Keeps ``lookup_row`` (null when unmatched) so callers can order fan-out rows.
    """
    dim = checked_broadcast(pairs.select(F.col(field).alias("_lk"), F.col(label).alias("_lv"), "lookup_row"))
    joined = changes.join(dim, changes[spec.lookup_field].eqNullSafe(dim["_lk"]), "left")
    value = F.col("_lv") if default is None else F.coalesce(F.col("_lv"), F.lit(default))
    return joined.withColumn(label, value).drop("_lk", "_lv")


def lookup_audit(snap: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER, field: str = "detailed_field") -> DataFrame:
    """field value, current_rows, pair_count: how each field of a snapshot fares in the lookup."""
    rows = snap.groupBy(spec.lookup_field).agg(F.count(F.lit(1)).alias("current_rows"))
    counts = pairs.groupBy(field).agg(F.count(F.lit(1)).cast("int").alias("pair_count"))
    dim = checked_broadcast(counts)
    joined = rows.join(dim, rows[spec.lookup_field].eqNullSafe(dim[field]), "left")
    return joined.select(spec.lookup_field, "current_rows", F.coalesce("pair_count", F.lit(0)).alias("pair_count"))
