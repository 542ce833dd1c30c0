"""Jobs over the whole snapshot archive: catalogue, backfill of every pair, lifecycles.

The backfill computes the change set of every consecutive pair of catalogued
dates in one plan: each snapshot row is tagged with the run that reads it as
"current" and the run that reads it as "previous", and the joins run on
(date, key), so the work is one pass over the archive however many pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.parse import strip_ws
from snaptrail.operators import clean, diff, enrich
from snaptrail.operators.changed_keys import diff_changed
from snaptrail.operators.joins import checked_broadcast
from snaptrail.plans.pair import SPEC, WATCHED, summarize
from snaptrail.plans.snapshots import Landing
from snaptrail.session import stored
from snaptrail.sources import catalog as cat
from snaptrail.sources.tables import REGISTER_TEXT


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every landed workbook dated from its name, with its version and whether it is chosen."""
    return Landing(spark, root, SPEC).catalog


def previous_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For every catalogued date, the latest catalogued date strictly before it."""
    return cat.previous_snapshot(Landing(spark, root, SPEC).catalog)


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks that landed after a workbook of a later date in the same folder."""
    return cat.late_files(Landing(spark, root, SPEC).catalog)


def history_inputs(spark: SparkSession, root: str, columns: list[str] | None = None):
    land = Landing(spark, root, SPEC)
    return land, land.snapshots(columns=columns), land.pairs()


def diff_history(spark: SparkSession, root: str) -> DataFrame:
    """The change set of every consecutive pair of catalogued snapshots."""
    _, snaps, pairs = history_inputs(spark, root)
    return diff_changed(snaps, pairs, SPEC).select(*diff.change_columns(SPEC))


def enriched_history(land: Landing, snaps: DataFrame, pairs: DataFrame) -> DataFrame:
    return enrich.enrich(diff_changed(snaps, pairs, SPEC), land.lookup_pairs, SPEC)


def run_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run: snapshot sizes and added, removed and modified counts."""
    _, snaps, pairs = history_inputs(spark, root, WATCHED)
    return summarize(snaps, pairs, diff_changed(snaps, pairs, SPEC))


def snapshot_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per run: previous + added - removed distinct codes, against current distinct codes."""
    _, snaps, pairs = history_inputs(spark, root, [SPEC.key])
    sides = diff.key_sets(snaps, pairs, SPEC)
    counts = sides.groupBy("run_date").agg(*[F.count_if(F.col("side") == s).alias(s) for s in ("added", "removed", "common")])
    full = pairs.select("run_date").join(counts, "run_date", "left").na.fill(0, ["added", "removed", "common"])
    return full.select(
        "run_date",
        (F.col("common") + F.col("removed")).alias("previous_codes"),
        F.col("added").alias("added_codes"),
        F.col("removed").alias("removed_codes"),
        (F.col("common") + F.col("added")).alias("current_codes"),
    )


def programme_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per programme: first and last snapshot, snapshots seen, and times added, removed, modified."""
    _, snaps, pairs = history_inputs(spark, root, WATCHED)
    keys = diff.key_table(snaps, SPEC.key)
    seen = keys.groupBy(SPEC.key).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
    )
    sides = diff.key_sets(snaps, pairs, SPEC).groupBy(SPEC.key).agg(
        F.count_if(F.col("side") == "added").cast("int").alias("times_added"),
        F.count_if(F.col("side") == "removed").cast("int").alias("times_removed"),
    )
    mods = diff.modified(diff.align(snaps, pairs, SPEC), SPEC).groupBy(SPEC.key).agg(
        F.count(F.lit(1)).cast("int").alias("times_modified")
    )
    out = seen.join(sides, SPEC.key, "left").join(mods, SPEC.key, "left")
    return out.select(
        SPEC.key, "first_seen", "last_seen", "snapshots",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("times_added", "times_removed", "times_modified")],
    )


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued snapshot date, version and reason: how many landed rows cleaning dropped."""
    land = Landing(spark, root, SPEC)
    files = land.catalog.select("file_path", "snapshot_date", "version")
    tagged = land.rows.join(checked_broadcast(files), "file_path")
    bad = clean.rejected_rows(tagged, SPEC)
    return bad.groupBy("snapshot_date", "version", "reason").agg(F.count(F.lit(1)).alias("rows"))


def changes_by_division_history(spark: SparkSession, root: str) -> DataFrame:
    """Per archived run, division and kind: change rows and distinct programmes."""
    land, snaps, pairs = history_inputs(spark, root, [*WATCHED, SPEC.lookup_field])
    ch = enriched_history(land, snaps, pairs)
    return ch.groupBy("run_date", "division", "kind").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(SPEC.key).alias("programmes")
    )


def programme_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per programme, the periods of successive snapshots in which its watched values stayed the same."""
    land, snaps, _ = history_inputs(spark, root, [*WATCHED, "programme_name"])
    dates = spark.createDataFrame([(d, i) for i, d in enumerate(land.dates)], "snapshot_date date, number int")
    states = diff.first_rows(snaps, SPEC).join(checked_broadcast(dates), "snapshot_date")
    # A programme has one row per snapshot date at most, so its window stays small.
    life = Window.partitionBy(SPEC.key).orderBy("number")
    gap = F.col("number") - F.lag("number").over(life)
    changed = F.lit(False)
    for name in SPEC.watched:
        changed = changed | diff.differs(F.col(name), F.lag(name).over(life), SPEC.types[name])
    started = F.when(gap.isNull(), "first").when(gap > 1, "returned").when(changed, "modified")
    marked = states.withColumn("started_by", started).withColumn("version", F.count("started_by").over(life).cast("int"))
    values = ["started_by", "programme_name", *SPEC.watched]
    versions = marked.groupBy(SPEC.key, "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.min(F.struct("number", *values)).alias("_first"))
    latest = F.lit(land.dates[-1] if land.dates else None).cast("date")
    return versions.select(SPEC.key, "version", "valid_from", "valid_to", (F.col("valid_to") == latest).alias("is_current"),
                           *[F.col("_first")[c].alias(c) for c in values])


def tuition_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per run and degree level: programmes with tuition on both sides, raised, lowered, and the median change."""
    land = Landing(spark, root, SPEC)
    snaps = land.snapshots(columns=[SPEC.key, "tuition", "degree_level"], materialize=False)
    pairs = diff.align(snaps, land.pairs(), SPEC, ("tuition",)).where("tuition is not null and tuition_prev > 0")
    new, old = F.col("tuition").cast("double"), F.col("tuition_prev").cast("double")
    return pairs.groupBy("run_date", "degree_level").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(new > old).alias("raised"),
        F.count_if(new < old).alias("lowered"),
        F.median(F.when(new != old, (new - old) / old * 100)).alias("median_change_pct"),
    )


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date and text column: rows, missing cells, distinct texts, and texts the snapshot before lacked."""
    land = Landing(spark, root, SPEC)
    rows, n_files = land.landed_rows()
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in REGISTER_TEXT]))
    texts = clean.trim_footer(rows, SPEC.footer_rows, n_files).select("snapshot_date", cells.alias("_c")).select("snapshot_date", "_c.*")
    counts = stored(texts.groupBy("snapshot_date", "column_name", F.when(strip_ws("value") != "", F.col("value")).alias("value")).agg(
        F.count(F.lit(1)).alias("n")), "drift")
    group = ["snapshot_date", "column_name"]
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"), F.count("value").alias("distinct_values"))
    known = counts.where("value is not null")
    pairs = checked_broadcast(land.pairs().withColumnRenamed("run_date", "snapshot_date"))
    before = known.select(F.col("snapshot_date").alias("previous_date"), "column_name", "value")
    fresh = known.join(pairs, "snapshot_date").join(before, ["previous_date", "column_name", "value"], "left_anti").groupBy(*group).agg(
        F.count(F.lit(1)).alias("new_values"))
    dates = spark.createDataFrame([(d, i > 0) for i, d in enumerate(land.dates)], "snapshot_date date, later boolean")
    every = dates.select("*", F.explode(F.array(*map(F.lit, REGISTER_TEXT))).alias("column_name"))
    zero = F.lit(0).cast("bigint")
    return every.join(totals, group, "left").join(fresh, group, "left").select(
        *group, *[F.coalesce(c, zero).alias(c) for c in ("rows", "missing", "distinct_values")],
        F.when(F.col("later"), F.coalesce("new_values", zero)).alias("new_values"))


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date, division and degree level, with totals: programmes, institutions and median tuition.

    A programme stands for its first row.  One whose field has two divisions
    counts in both, and once in every total.
    """
    land = Landing(spark, root, SPEC)
    measured = ["institution_code", "tuition", "degree_level"]
    snaps = land.snapshots(columns=[SPEC.key, SPEC.lookup_field, *measured], materialize=False)
    programmes = stored(diff.first_rows(snaps, SPEC), "programmes")
    divided = enrich.enrich(programmes, land.lookup_pairs, SPEC).select("snapshot_date", SPEC.key, "division", *measured).distinct()
    figures = [F.count("*").alias("programmes"), F.count_distinct("institution_code").alias("institutions"),
               F.median(F.col("tuition").cast("double")).alias("median_tuition")]

    def by(rows: DataFrame, division: str) -> DataFrame:
        """Figures per level and over all levels, for each of the divisions of ``rows`` or all together."""
        parts = ["snapshot_date", "division", "degree_level"]
        rows = rows.withColumn("division", F.lit(None).cast("string")) if division == "all" else rows
        sets = rows.groupingSets([[F.col(p) for p in parts], [F.col(p) for p in parts[:2]]], *parts)
        return sets.agg((F.grouping("degree_level") == 1).alias("all_levels"), *figures).withColumn("all_divisions", F.lit(division == "all"))

    out = by(divided, "each").unionByName(by(programmes, "all"))
    return out.select("snapshot_date", "division", "degree_level", "all_divisions", "all_levels", "programmes", "institutions", "median_tuition")
