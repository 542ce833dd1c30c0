"""Jobs over the latest snapshot pair (current = latest catalogued date).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.functions.parse import parse_number as parse_number_expr
from snaptrail.functions.text import composite_key as composite_key_expr
from snaptrail.operators import clean, diff, enrich
from snaptrail.plans.snapshots import Landing
from snaptrail.session import work_dir
from snaptrail.spec import REGISTER

SPEC = REGISTER
ROW_COLS = [*SPEC.order, *SPEC.names]
KINDS = ("added", "removed", "modified")


WATCHED = [SPEC.key, *SPEC.watched]


def _pair(spark: SparkSession, root: str, columns: list[str] | None = None, materialize: bool = True):
    land = Landing(spark, root, SPEC)
    return land, land.latest_snapshots(columns, materialize), land.latest_pairs()


# ---- cleaning -------------------------------------------------------------

def trim_footer(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row except the two footer rows at the end of each file."""
    land = Landing(spark, root, SPEC)
    return clean.trim_footer(land.rows, SPEC.footer_rows)


def clean_key(spark: SparkSession, root: str) -> DataFrame:
    """file_path, row_no, integer programme_code of every row whose code parses."""
    land = Landing(spark, root, SPEC)
    return clean.clean_key(land.rows.select("file_path", "row_no", SPEC.key), SPEC.key)


def parse_number(spark: SparkSession, root: str) -> DataFrame:
    """Tuition cells read as numbers, tolerating thousands commas and blanks."""
    land = Landing(spark, root, SPEC)
    return land.rows.select("file_path", "row_no", parse_number_expr("tuition").alias("tuition_value"))


def normalize_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows cleaned into typed register rows."""
    land = Landing(spark, root, SPEC)
    return clean.normalize_snapshot(land.rows, SPEC)


def rejected_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cleaning drops, with the reason ('footer' or 'bad_key')."""
    land = Landing(spark, root, SPEC)
    return clean.rejected_rows(land.rows, SPEC)


# ---- the latest pair ------------------------------------------------------

def _current_snapshot(spark: SparkSession, root: str, columns: list[str] | None = None) -> tuple[Landing, DataFrame]:
    """The latest catalogued snapshot alone (only its files are read and cleaned)."""
    land = Landing(spark, root, SPEC)
    return land, land.snapshot(land.latest_pair[0], columns)


def added_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose programme code is absent from the previous snapshot."""
    _, snaps, pairs = _pair(spark, root)
    return diff.added(snaps, pairs, SPEC).select(*ROW_COLS)


def removed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Previous rows whose programme code is gone from the current snapshot."""
    _, snaps, pairs = _pair(spark, root)
    return diff.removed(snaps, pairs, SPEC).select(*ROW_COLS)


def common_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose programme code also occurs in the previous snapshot."""
    _, snaps, pairs = _pair(spark, root)
    return diff.common(snaps, pairs, SPEC).select(*ROW_COLS)


def key_sets(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct code of the pair as 'added', 'removed' or 'common'."""
    _, snaps, pairs = _pair(spark, root, [SPEC.key])
    return diff.key_sets(snaps, pairs, SPEC).select(SPEC.key, "side")


def keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First row of each programme code in source order within the current snapshot."""
    _, cur = _current_snapshot(spark, root)
    first = diff.first_rows(cur, SPEC)
    return first.select(*ROW_COLS)


def align_versions(spark: SparkSession, root: str) -> DataFrame:
    """First current and first previous row of every code on both sides."""
    _, snaps, pairs = _pair(spark, root)
    prev = [SPEC.prev(c) for c in SPEC.names if c != SPEC.key]
    return diff.align(snaps, pairs, SPEC).select(*SPEC.names, *prev)


def _modified(spark, root, columns: list[str] | None = None):
    _, snaps, pairs = _pair(spark, root, columns, materialize=False)
    return diff.modified(diff.align(snaps, pairs, SPEC, SPEC.watched), SPEC)


def modified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Aligned pairs differing in a watched column: current values and previous watched values."""
    return _modified(spark, root).select(*SPEC.names, *[SPEC.prev(c) for c in SPEC.watched])


def describe_changes(spark: SparkSession, root: str) -> DataFrame:
    """'field: old → new' description of every modified programme."""
    return _modified(spark, root, WATCHED).select(SPEC.key, "description")


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and modified rows of the latest pair, with run date and status."""
    _, snaps, pairs = _pair(spark, root)
    return diff.diff(snaps, pairs, SPEC).select(*diff.change_columns(SPEC))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and codes duplicated on each side among the codes both snapshots share."""
    _, snaps, pairs = _pair(spark, root, [SPEC.key])
    audit = diff.duplicate_key_audit(snaps, pairs, SPEC)
    return audit.select("side", "duplicate_rows", "duplicate_codes")


def composite_key(spark: SparkSession, root: str) -> DataFrame:
    """code-credits fingerprint of every current row."""
    _, cur = _current_snapshot(spark, root, [SPEC.key, SPEC.fingerprint_field])
    return cur.select(*SPEC.order, composite_key_expr(SPEC.key, SPEC.fingerprint_field).alias("fingerprint"))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First n current rows in source order and how many rows are left over."""
    _, cur = _current_snapshot(spark, root)
    total = cur.agg(F.count(F.lit(1))).scalar()
    first = cur.select(*SPEC.order, SPEC.key, "programme_name", "institution_name", "degree_level", "municipality")
    top = first.orderBy(*SPEC.order).limit(n)
    w = Window.orderBy(*SPEC.order)
    # The window runs over the n kept rows only.
    return top.select(
        F.row_number().over(w).alias("position"),
        SPEC.key, "programme_name", "institution_name", "degree_level", "municipality",
        F.greatest(F.lit(0).cast("bigint"), total - n).alias("remaining"),
    )


def _sizes(snaps: DataFrame, pairs: DataFrame) -> DataFrame:
    counts = snaps.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    cur = counts.select(F.col("snapshot_date").alias("run_date"), F.col("n").alias("current_rows"))
    prev = counts.select(F.col("snapshot_date").alias("previous_date"), F.col("n").alias("previous_rows"))
    return pairs.join(cur, "run_date", "left").join(prev, "previous_date", "left").select(
        "run_date", "previous_date",
        F.coalesce("current_rows", F.lit(0).cast("bigint")).alias("current_rows"),
        F.coalesce("previous_rows", F.lit(0).cast("bigint")).alias("previous_rows"),
    )


def summarize(snaps: DataFrame, pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """run_date, previous_date, snapshot sizes and change counts per kind, one row per pair."""
    counts = changes.groupBy("run_date").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
    out = _sizes(snaps, pairs).join(counts, "run_date", "left")
    return out.select(
        "run_date", "previous_date", "current_rows", "previous_rows",
        *[F.coalesce(F.col(k), F.lit(0).cast("bigint")).alias(k) for k in KINDS],
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the latest pair and counts of added, removed and modified rows."""
    _, snaps, pairs = _pair(spark, root, WATCHED)
    return summarize(snaps, pairs, diff.diff(snaps, pairs, SPEC))


def size_guard(spark: SparkSession, root: str, max_rows: int = 12000) -> DataFrame:
    """Accept the latest comparison only if neither cleaned side exceeds ``max_rows``."""
    _, snaps, pairs = _pair(spark, root, [SPEC.key])
    s = _sizes(snaps, pairs)
    return s.select(
        "current_rows", "previous_rows", F.lit(max_rows).cast("bigint").alias("max_rows"),
        ((F.col("current_rows") <= max_rows) & (F.col("previous_rows") <= max_rows)).alias("accepted"),
    )


def enriched_changes(land: Landing, snaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Change rows labelled with their division (lookup_row kept for ordering)."""
    return enrich.enrich(diff.diff(snaps, pairs, SPEC), land.lookup_pairs, SPEC)


def enrich_division(spark: SparkSession, root: str) -> DataFrame:
    """Each change of the latest pair labelled with its academic division."""
    land, snaps, pairs = _pair(spark, root)
    return enriched_changes(land, snaps, pairs).select(*diff.change_columns(SPEC), "division")


def changes_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct programmes per (division, kind) in the latest run."""
    land, snaps, pairs = _pair(spark, root, [*WATCHED, SPEC.lookup_field])
    ch = enriched_changes(land, snaps, pairs)
    return ch.groupBy("division", "kind").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(SPEC.key).alias("programmes")
    )


def distinct_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detailed-field to division pairs of the lookup sheet."""
    land = Landing(spark, root, SPEC)
    return land.lookup_pairs.select("detailed_field", "division")


def lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the current snapshot that the lookup misses (0) or maps more than once (>1)."""
    land, cur = _current_snapshot(spark, root, [SPEC.lookup_field])
    return enrich.lookup_audit(cur, land.lookup_pairs, SPEC)


def digest(changes: DataFrame, n: int = 10) -> DataFrame:
    """kind, position, total, more and the first n rows of every kind (position 0 when empty)."""
    order = [*SPEC.order, F.col("lookup_row").asc_nulls_first()]
    w = Window.partitionBy("kind").orderBy(*order)
    cols = [SPEC.key, "programme_name", "institution_name", "degree_level", "municipality", "division", "description"]
    # row_number <= n becomes a partial WindowGroupLimit before the shuffle.
    top = changes.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    totals = changes.groupBy("kind").agg(F.count(F.lit(1)).alias("total"))
    spark = changes.sparkSession
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    full = kinds.join(totals, "kind", "left").select("kind", F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))
    rows = full.join(top.select("kind", "position", *cols), "kind", "left")
    return rows.select(
        "kind",
        F.coalesce("position", F.lit(0)).cast("int").alias("position"),
        "total",
        F.greatest(F.col("total") - n, F.lit(0).cast("bigint")).alias("more"),
        *cols,
    )


def run_digest(spark: SparkSession, root: str, attachments: str | None = None) -> DataFrame:
    """Per-kind digest of the latest run: count, first ten changes and how many more.

    The full change rows of every kind are written as CSV attachments under
    ``attachments`` (one folder per kind), as sent along with the digest.
    """
    land, snaps, pairs = _pair(spark, root)
    changes = enriched_changes(land, snaps, pairs)
    out = attachments or work_dir(spark, "digest")
    # The changes are computed once; attachments, lists and totals read them from there.
    changes.write.mode("error").parquet(f"{out}/rows")
    changes = spark.read.schema(changes.schema).parquet(f"{out}/rows")
    rows = changes.select(*diff.change_columns(SPEC), "division")
    rows.write.mode("error").partitionBy("kind").option("header", True).csv(f"{out}/changes")
    return digest(changes)
