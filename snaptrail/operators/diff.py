"""Snapshot comparison: added, removed and modified records.

All operators work on a *snapshot table*: normalized register rows with a
``snapshot_date`` column and the source order columns (file_path, row_no),
holding one or many dates.  A *pairs table* (run_date, previous_date) says
which snapshots are compared, so the latest pair and a full backfill of every
consecutive pair are the same plan.

Scale notes.  Key sets are distinct (date, key) aggregates, which combine
map-side, so a hot key (one code holding a large share of all rows) reaches
the shuffle once per map task.  "First row per key" is a min-by aggregation,
never a window partitioned by key, for the same reason.  Anti joins keep the
hot key on the probe side only, where AQE's skew handling can split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.parse import strip_ws
from snaptrail.functions.text import plain_numeral
from snaptrail.operators.joins import checked_broadcast
from snaptrail.spec import REGISTER, RegisterSpec


#: Optional column of a snapshot table: names of the columns that a row's file does not have.
LACKS = "lacks"


def _pairs(pairs: DataFrame) -> DataFrame:
    return checked_broadcast(pairs.select("run_date", "previous_date"))


def key_table(snaps: DataFrame, key: str) -> DataFrame:
    """Distinct (snapshot_date, key)."""
    return snaps.select("snapshot_date", key).distinct()


def added(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Rows of each run's snapshot whose key is absent from its previous snapshot (repeats kept)."""
    cur = snaps.join(_pairs(pairs).withColumnRenamed("run_date", "snapshot_date"), "snapshot_date")
    prev_keys = key_table(snaps, spec.key).withColumnRenamed("snapshot_date", "previous_date")
    return cur.join(prev_keys, ["previous_date", spec.key], "left_anti").withColumnRenamed("snapshot_date", "run_date")


def removed(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Rows of each previous snapshot whose key is gone from the run's snapshot, old values kept."""
    prev = snaps.join(_pairs(pairs).withColumnRenamed("previous_date", "snapshot_date"), "snapshot_date")
    cur_keys = key_table(snaps, spec.key).withColumnRenamed("snapshot_date", "run_date")
    return prev.join(cur_keys, ["run_date", spec.key], "left_anti").withColumnRenamed("snapshot_date", "previous_date")


def common(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Rows of each run's snapshot whose key also occurs in its previous snapshot."""
    cur = snaps.join(_pairs(pairs).withColumnRenamed("run_date", "snapshot_date"), "snapshot_date")
    prev_keys = key_table(snaps, spec.key).withColumnRenamed("snapshot_date", "previous_date")
    return cur.join(prev_keys, ["previous_date", spec.key], "left_semi").withColumnRenamed("snapshot_date", "run_date")


def key_sets(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """run_date, key, side ('added' only current, 'removed' only previous, 'common' both)."""
    p = _pairs(pairs)
    keys = key_table(snaps, spec.key)
    cur = keys.join(p.withColumnRenamed("run_date", "snapshot_date"), "snapshot_date").select(
        F.col("snapshot_date").alias("run_date"), spec.key, F.lit(1).alias("_c"), F.lit(0).alias("_p")
    )
    prev = keys.join(p.withColumnRenamed("previous_date", "snapshot_date"), "snapshot_date").select(
        "run_date", spec.key, F.lit(0).alias("_c"), F.lit(1).alias("_p")
    )
    both = cur.unionByName(prev).groupBy("run_date", spec.key).agg(F.max("_c").alias("_c"), F.max("_p").alias("_p"))
    side = F.when((F.col("_c") == 1) & (F.col("_p") == 1), "common").when(F.col("_c") == 1, "added").otherwise("removed")
    return both.select("run_date", spec.key, side.alias("side"))


def first_rows(snaps: DataFrame, spec: RegisterSpec = REGISTER, by: tuple[str, ...] = ("snapshot_date",)) -> DataFrame:
    """The first row (smallest file_path, row_no) of every (date, key); all values kept.

    A min over a struct led by the order columns: a partial aggregation, so
    repeated keys collapse before the shuffle.
    """
    group = [*by, spec.key]
    rest = [c for c in snaps.columns if c not in group]
    lead = [c for c in spec.order if c in rest]
    tail = [c for c in rest if c not in lead]
    first = snaps.groupBy(*group).agg(F.min(F.struct(*lead, *tail)).alias("_f"))
    return first.select(*group, *[F.col("_f")[c].alias(c) for c in lead + tail])


def roles(pairs: DataFrame) -> DataFrame:
    """snapshot_date, run_date, _cur: the runs that read a snapshot as current, and those that read it as previous."""
    p = _pairs(pairs)
    return checked_broadcast(p.select(F.col("run_date").alias("snapshot_date"), "run_date", F.lit(True).alias("_cur")).unionByName(
        p.select(F.col("previous_date").alias("snapshot_date"), "run_date", F.lit(False).alias("_cur"))))


def align(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER, previous: tuple[str, ...] | None = None) -> DataFrame:
    """First current and first previous row of every key on both sides of each pair.

    Current values keep their names; previous values get the ``_prev`` suffix.
    Every snapshot row is tagged with its roles (current in the run of its
    date, previous in the run after it: a broadcast table of two rows per
    pair), and one grouped min over (run_date, key) picks the first row of
    each role, so the whole alignment is a single, map-side-combined shuffle.
    ``previous`` names the previous values to return (default: all); the others
    are not shuffled.
    """
    return align_tagged(snaps.join(roles(pairs), "snapshot_date"), spec, previous)


def align_tagged(tagged: DataFrame, spec: RegisterSpec = REGISTER, previous: tuple[str, ...] | None = None) -> DataFrame:
    """``align`` for snapshot rows that have their ``roles`` already."""
    rest = [c for c in tagged.columns if c not in ("snapshot_date", "run_date", "_cur", spec.key)]
    lead = [c for c in spec.order if c in rest]
    tail = [c for c in rest if c not in lead]
    old = [c for c in tail if previous is None or c in previous]
    firsts = tagged.groupBy("run_date", spec.key).agg(
        F.min(F.when(F.col("_cur"), F.struct(*lead, *tail))).alias("_c"),
        F.min(F.when(~F.col("_cur"), F.struct(*lead, *old))).alias("_p"),
    )
    both = firsts.filter(F.col("_c").isNotNull() & F.col("_p").isNotNull())
    return both.select(
        "run_date", spec.key,
        *[F.col("_c")[c].alias(c) for c in lead + tail],
        *[F.col("_p")[c].alias(spec.prev(c)) for c in lead + old],
    )


def differs(new: Column, old: Column, dtype: T.DataType) -> Column:
    """Watched-value difference: numbers by value (null equals null), text byte-exact with null equal to ''."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(new, F.lit("")) != F.coalesce(old, F.lit(""))
    return ~new.eqNullSafe(old)


def compared_values(spec: RegisterSpec = REGISTER) -> list[Column]:
    """The watched values as arguments of a hash that is equal wherever ``differs`` finds no difference."""
    values: list = []
    for name in spec.watched:
        text = isinstance(spec.types[name], T.StringType)
        # Hashes pass over nulls, so a missing number is hashed as a flag of its own.
        values += [F.coalesce(name, F.lit(""))] if text else [F.col(name), F.col(name).isNull()]
    return values


def text_form(c: Column, dtype: T.DataType, null_token: str) -> Column:
    """Text of a value inside a change description."""
    if isinstance(dtype, T.DecimalType):
        s = plain_numeral(c)
    elif isinstance(dtype, T.DateType):
        s = F.date_format(c, "yyyy-MM-dd")
    else:
        s = c.cast("string")
    return strip_ws(F.coalesce(s, F.lit(null_token)))


def comparable(name: str, columns: list[str], spec: RegisterSpec = REGISTER) -> Column:
    """Whether the files of both aligned rows have the column; true if nothing is said about it."""
    if LACKS not in columns:
        return F.lit(True)
    return ~F.array_contains(F.concat(LACKS, spec.prev(LACKS)), name)


def describe(columns: list[str], spec: RegisterSpec = REGISTER) -> Column:
    """'field: old → new' for every watched field whose trimmed text differs, joined by ' | '."""
    parts = []
    for name in spec.watched:
        dtype = spec.types[name]
        new = text_form(F.col(name), dtype, spec.null_token)
        old = text_form(F.col(spec.prev(name)), dtype, spec.null_token)
        parts.append(F.when((new != old) & comparable(name, columns, spec), F.concat(F.lit(f"{name}: "), old, F.lit(" → "), new)))
    text = F.concat_ws(" | ", *parts)
    return F.when(text == "", F.lit(spec.fallback_description)).otherwise(text)


def changed(columns: list[str], spec: RegisterSpec = REGISTER) -> Column:
    """Whether the two aligned versions differ in at least one watched column that both files have."""
    found = F.lit(False)
    for name in spec.watched:
        found |= differs(F.col(name), F.col(spec.prev(name)), spec.types[name]) & comparable(name, columns, spec)
    return found


def modified(aligned: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Aligned pairs that differ in at least one watched column, with their description.

    A column that the file of either row lacks is not compared (see ``LACKS``).
    """
    return aligned.filter(changed(aligned.columns, spec)).withColumn("description", describe(aligned.columns, spec))


def change_columns(spec: RegisterSpec = REGISTER) -> list[str]:
    """Canonical change-table columns."""
    return (
        ["kind", "run_date", "status", *spec.order]
        + spec.names
        + [spec.prev(c) for c in spec.watched]
        + ["description"]
    )


def diff(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The change set of every pair: kind, run_date, status, source row, values, watched _prev, description.

    Added and removed keep repeated keys; modified has one row per key (its
    current first row).  Status is fixed at detection time.  Of the register
    columns, those that ``snaps`` has are returned; it needs the key and the
    watched columns.
    """
    aligned = align(snaps, pairs, spec, (*spec.watched, LACKS))
    return change_rows(added(snaps, pairs, spec), removed(snaps, pairs, spec), modified(aligned, spec), spec)


def change_rows(added: DataFrame, removed: DataFrame, modified: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The three kinds of changes in the canonical layout, with their status."""
    names = [c for c in spec.names if c in added.columns]
    types = spec.types
    prev_nulls = {spec.prev(c): F.lit(None).cast(types[c]) for c in spec.watched}
    add = added.select(
        F.lit("added").alias("kind"), "run_date", F.lit(spec.active_label).alias("status"),
        *spec.order, *names, *[v.alias(k) for k, v in prev_nulls.items()],
        F.lit(None).cast("string").alias("description"),
    )
    rem = removed.select(
        F.lit("removed").alias("kind"), "run_date", F.lit(spec.inactive_label).alias("status"),
        *spec.order, *names, *[v.alias(k) for k, v in prev_nulls.items()],
        F.lit(None).cast("string").alias("description"),
    )
    mod = modified.select(
        F.lit("modified").alias("kind"), "run_date", F.lit(spec.active_label).alias("status"),
        *spec.order, *names, *[spec.prev(c) for c in spec.watched], "description",
    )
    return add.unionByName(rem).unionByName(mod)


def duplicate_key_audit(snaps: DataFrame, pairs: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """run_date, side, duplicate_rows, duplicate_codes among keys both sides share.

    Only counts per key are shuffled, never the rows themselves.
    """
    p = _pairs(pairs)
    counts = snaps.groupBy("snapshot_date", spec.key).agg(F.count(F.lit(1)).alias("n"))
    cur = counts.join(p.withColumnRenamed("run_date", "snapshot_date"), "snapshot_date").select(
        F.col("snapshot_date").alias("run_date"), "previous_date", spec.key, F.col("n").alias("n_cur")
    )
    prev = counts.select(F.col("snapshot_date").alias("previous_date"), spec.key, F.col("n").alias("n_prev"))
    shared = cur.join(prev, ["previous_date", spec.key])
    agg = shared.groupBy("run_date").agg(
        F.sum(F.when(F.col("n_cur") > 1, F.col("n_cur")).otherwise(0)).alias("current_rows"),
        F.count_if(F.col("n_cur") > 1).alias("current_codes"),
        F.sum(F.when(F.col("n_prev") > 1, F.col("n_prev")).otherwise(0)).alias("previous_rows"),
        F.count_if(F.col("n_prev") > 1).alias("previous_codes"),
    )
    full = p.select("run_date").join(agg, "run_date", "left")
    sides = F.expr(
        "stack(2, 'current', coalesce(current_rows, 0L), coalesce(current_codes, 0L), "
        "'previous', coalesce(previous_rows, 0L), coalesce(previous_codes, 0L)) "
        "as (side, duplicate_rows, duplicate_codes)"
    )
    return full.select("run_date", sides)
