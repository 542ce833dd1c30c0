"""The alternative monitor mode on code-credits fingerprints.

Differences from the default mode: a record is identified by its
fingerprint, the division lookup has no default label, ledgers keep the
first sighting of a fingerprint for all time, and every ledger row's status
is refreshed against the latest snapshot after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.parse import parse_run_date
from snaptrail.functions.text import composite_key
from snaptrail.operators import enrich, ledger
from snaptrail.operators.fingerprint import fingerprint_changes, fingerprint_diff
from snaptrail.operators.joins import checked_broadcast
from snaptrail.plans.pair import SPEC
from snaptrail.plans.snapshots import Landing
from snaptrail.session import stored, work_dir
from snaptrail.sources.ledger_store import read_ledger
from snaptrail.sources.tables import read_table

FP_COLUMNS = ["kind", *SPEC.order, *SPEC.names, "credits_new", "credits_old"]


def _diff(land: Landing) -> DataFrame:
    return fingerprint_diff(land.latest_snapshots(), land.latest_pairs(), SPEC)


def diff_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Latest pair diffed on code-credits fingerprints: only credit changes are modified."""
    return _diff(Landing(spark, root, SPEC)).select(*FP_COLUMNS)


def _first_seen(existing: DataFrame, batch: DataFrame) -> DataFrame:
    fp = composite_key(SPEC.key, SPEC.fingerprint_field)
    old = existing.select(F.lit("ledger").alias("origin"), "ledger_row", F.lit(None).cast("string").alias("file_path"),
                          F.lit(None).cast("bigint").alias("row_no"), fp.alias("fingerprint"), SPEC.key,
                          SPEC.fingerprint_field)
    new = batch.select(F.lit("run").alias("origin"), F.lit(None).cast("bigint").alias("ledger_row"), "file_path",
                       "row_no", fp.alias("fingerprint"), SPEC.key, SPEC.fingerprint_field)
    return ledger.insert_first_seen(old, new, "fingerprint", list(SPEC.order))


def insert_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Added ledger after inserting the run's unseen fingerprints (first sighting wins forever)."""
    land = Landing(spark, root, SPEC)
    existing = read_table(spark, root, "ledger_entries").filter(F.col("kind") == "added")
    batch = _diff(land).filter(F.col("kind") == "added")
    return _first_seen(existing, batch)


def fingerprint_monitor_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fingerprint diff, lookup without default, first-seen ledgers, then a status refresh.

    Returns the run's rows; the three ledgers are written under ``out``.
    """
    out = out or work_dir(spark, "fingerprint")
    land = Landing(spark, root, SPEC)
    cur, _ = land.latest_pair
    current_keys = land.snapshot(cur).select(SPEC.key).distinct()
    rows = enrich.enrich(_diff(land), land.lookup_pairs, SPEC, default=None)
    rows = ledger.refresh_status(rows.withColumn("run_date", F.lit(cur)), current_keys, SPEC.key,
                                 SPEC.active_label, SPEC.inactive_label)
    staged = f"{out}/run"
    rows.write.mode("error").parquet(staged)
    run = spark.read.parquet(staged)
    entries = read_table(spark, root, "ledger_entries")
    existing = {
        "added": entries.filter(F.col("kind") == "added"),
        "removed": entries.filter(F.col("kind") == "removed"),
        "modified": read_table(spark, root, "ledger_changes"),
    }
    for kind, old in existing.items():
        merged = _first_seen(old, run.filter(F.col("kind") == kind))
        merged.write.mode("error").parquet(f"{out}/ledgers/{kind}/inserted")
        inserted = spark.read.parquet(f"{out}/ledgers/{kind}/inserted")
        refreshed = ledger.refresh_status(inserted.withColumn("status", F.lit(None).cast("string")), current_keys,
                                          SPEC.key, SPEC.active_label, SPEC.inactive_label)
        refreshed.write.mode("error").parquet(f"{out}/ledgers/{kind}/current")
    return run.select(*FP_COLUMNS, "run_date", "status", "division")


# ---- first-seen ledgers over all runs ------------------------------------------

SEEN_KEY = ["kind", "fingerprint"]


def _seen(df: DataFrame, credits: str, credits_new, *order: str) -> DataFrame:
    """Ledger rows with all register columns, the fingerprint, and the columns that order a batch."""
    values = [F.col(credits).cast(SPEC.types[SPEC.fingerprint_field]).alias(SPEC.fingerprint_field) if c == SPEC.fingerprint_field
              else F.col(c).cast(SPEC.types[c]).alias(c) for c in SPEC.names]
    return df.select("kind", composite_key(SPEC.key, credits).alias("fingerprint"), "run_date", *values,
                     credits_new.cast(SPEC.types[SPEC.fingerprint_field]).alias("credits_new"), "division", *order)


def absorb_run(spark: SparkSession, batch: DataFrame, order: list[str], path: str) -> None:
    """Append the first row of each fingerprint that the ledgers at ``path`` do not hold yet.

    Absorbing a run again finds all its fingerprints and appends nothing.
    """
    first = ledger.keep_by_order(batch, SEEN_KEY, order, last=False).drop(*order)
    known = read_ledger(spark, path, first.schema).select(*SEEN_KEY)
    first.join(known, SEEN_KEY, "left_anti").write.mode("append").parquet(path)


def first_seen_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The first-seen ledgers after every archived run, each run starting from what the one before stored."""
    path = f"{out or work_dir(spark, 'first-seen')}/ledgers"
    credits, none = SPEC.fingerprint_field, F.lit(None)
    parsed = parse_run_date("run_date")
    old = _seen(read_table(spark, root, "ledger_entries").withColumn("run_date", parsed), credits, none, "ledger_row").unionByName(
        _seen(read_table(spark, root, "ledger_changes").withColumns({"kind": F.lit("modified"), "run_date": parsed}),
              SPEC.prev(credits), F.col(credits), "ledger_row"))
    absorb_run(spark, old, ["ledger_row"], path)

    land = Landing(spark, root, SPEC)
    lookup = read_table(spark, root, "field_divisions").groupBy(F.col("detailed_field").alias("_field")).agg(
        F.min_by("division", "row_no").alias("division"))
    changes = fingerprint_changes(land.snapshots(), land.pairs(), SPEC)
    changes = changes.join(checked_broadcast(lookup), F.col(SPEC.lookup_field).eqNullSafe(F.col("_field")), "left")
    runs = stored(_seen(changes, credits, F.col("credits_new"), *SPEC.order), "fingerprint-runs")
    for run_date in land.dates[1:]:
        absorb_run(spark, runs.where(F.col("run_date") == F.lit(run_date)), list(SPEC.order), path)

    schema = runs.drop(*SPEC.order).schema
    current = land.snapshot(land.latest_pair[0], [SPEC.key])
    refreshed = ledger.refresh_status(read_ledger(spark, path, schema), current, SPEC.key, SPEC.active_label, SPEC.inactive_label)
    return refreshed.select(*SEEN_KEY, SPEC.key, "run_date", "programme_name", credits, "credits_new", "division", "status")
