"""Change ledgers: union by name, keep-last and keep-first merges, status refresh.

A ledger's identity is (kind, key, run date).  Merges append a batch after the
existing rows and keep one row per identity; the survivor is chosen by an
explicit ordering struct (origin sequence, then row order), through a max/min
aggregation that combines map-side, so a key repeated many times never
gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union-all by column name; a column one side lacks is null there."""
    return a.unionByName(b, allowMissingColumns=True)


def keep_by_order(df: DataFrame, keys: list[str], order: list[Column | str], last: bool = True) -> DataFrame:
    """One row per ``keys``: the last (or first) in ``order``; all columns kept."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    agg = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_k"))
    return out.select(*keys, *[F.col("_k")[c].alias(c) for c in rest]).select(*df.columns)


def upsert(existing: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Existing rows, then the batch; the last row per ``keys`` wins.

    ``order`` names the within-side order columns (present on both sides,
    nulls allowed); an ``_seq`` column (0 existing, 1 batch) ranks the sides.
    Upserting the same batch twice gives the same ledger as once.
    """
    both = append_by_name(existing.withColumn("_seq", F.lit(0)), batch.withColumn("_seq", F.lit(1)))
    merged = keep_by_order(both, keys, ["_seq", *order], last=True)
    return merged.drop("_seq")


def insert_first_seen(existing: DataFrame, batch: DataFrame, fingerprint: str, order: list[str]) -> DataFrame:
    """Existing rows, then each batch row whose fingerprint is new to the ledger and earlier batch rows."""
    first = keep_by_order(batch, [fingerprint], order, last=False)
    fresh = first.join(existing.select(fingerprint).distinct(), fingerprint, "left_anti")
    return append_by_name(existing, fresh)


def refresh_status(ledger: DataFrame, current_keys: DataFrame, key: str, active: str, inactive: str,
                   status: str = "status") -> DataFrame:
    """Re-mark every ledger row by whether its key is in ``current_keys``; rows never added or dropped."""
    keys = current_keys.select(key).distinct().withColumn("_present", F.lit(True))
    out = ledger.join(keys, key, "left")
    new = F.when(F.col("_present"), F.lit(active)).otherwise(F.lit(inactive))
    return out.withColumn(status, new).drop("_present")
