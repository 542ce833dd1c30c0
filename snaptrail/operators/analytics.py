"""Reporting operators over change ledgers: counts, top-n, timelines, facets, search.

Several top-n lists over one table are computed with a single aggregation:
rows are unpivoted to (section, label), counted once, and ranked per section
on the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.parse import parse_run_date
from snaptrail.functions.text import display_string
from snaptrail.operators.joins import broadcast_if_bounded
from snaptrail.session import stored


def count_by(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def compare_counts(df: DataFrame, col: str, by: str, a: str, b: str) -> DataFrame:
    """Counts of ``by == a`` and ``by == b`` rows side by side per non-null ``col``, missing side 0."""
    kept = df.filter(F.col(col).isNotNull() & F.col(by).isin(a, b))
    return kept.groupBy(col).agg(F.count_if(F.col(by) == a).alias(a), F.count_if(F.col(by) == b).alias(b))


def distinct_by(df: DataFrame, col: str, key: str, name: str, approx_rsd: float | None = None) -> DataFrame:
    """Distinct ``key`` values per ``col`` (exact, or HyperLogLog++ with relative error ``approx_rsd``)."""
    agg = F.count_distinct(key) if approx_rsd is None else F.approx_count_distinct(key, approx_rsd)
    return df.groupBy(col).agg(agg.alias(name))


def top_n(df: DataFrame, value: str, count: str, n: int) -> DataFrame:
    """The n rows with the largest ``count`` (ties broken by ``value`` ascending)."""
    return df.orderBy(F.col(count).desc(), F.col(value).asc()).limit(n)


def top_values(df: DataFrame, col: str, n: int, null_label: str = "N/A") -> DataFrame:
    """label, rows: the n most frequent values of ``col``, null counted as ``null_label``."""
    counts = df.groupBy(F.coalesce(F.col(col).cast("string"), F.lit(null_label)).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return top_n(counts, "label", "rows", n)


def top_lists(df: DataFrame, lists: list[tuple], null_label: str = "N/A") -> DataFrame:
    """section, label, value for several top-n lists over one table in one aggregation.

    ``lists`` holds (section, value expression, n) or (section, value
    expression, n, row condition); a row counts in a list only where the
    condition holds.
    """
    if not lists:
        return df.sparkSession.createDataFrame([], "section string, label string, value bigint")
    items = []
    for entry in lists:
        section, expr = entry[0], entry[1]
        keep = entry[3] if len(entry) > 3 else F.lit(True)
        items.append(F.struct(
            F.lit(section).alias("section"),
            F.coalesce(expr.cast("string"), F.lit(null_label)).alias("label"),
            keep.alias("keep"),
        ))
    exploded = df.select(F.explode(F.array(*items)).alias("_i")).filter("_i.keep")
    counts = exploded.groupBy("_i.section", "_i.label").agg(F.count(F.lit(1)).alias("value"))
    limits = F.create_map(*[x for entry in lists for x in (F.lit(entry[0]), F.lit(entry[2]))])
    # Ranking runs over the aggregated counts (one row per section and label).
    w = Window.partitionBy("section").orderBy(F.col("value").desc(), F.col("label").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w))
    # The constant bound lets every map task cut its lists before the shuffle.
    most = max(entry[2] for entry in lists)
    return ranked.filter((F.col("_r") <= most) & (F.col("_r") <= limits[F.col("section")])).select("section", "label", "value")


def share_of_total(df: DataFrame, col: str, null_label: str = "N/A") -> DataFrame:
    """Value, rows, percent of all rows (null counted as ``null_label``)."""
    counts = df.groupBy(F.coalesce(F.col(col), F.lit(null_label)).alias(col)).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated counts, one row per distinct value.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(col, "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def run_timeline(df: DataFrame, date_col: str = "run_date") -> DataFrame:
    """run_date, rows: rows per parsed run date, unparseable dates as one null row."""
    return df.groupBy(parse_run_date(date_col).alias("run_date")).agg(F.count(F.lit(1)).alias("rows"))


def latest_run_count(ledgers: DataFrame, kinds: list[str], kind_col: str = "kind", date_col: str = "run_date") -> DataFrame:
    """kind, last_run_date, rows: each ledger's own latest parsable run date and its row count.

    No parsable date gives a null date and all rows; an empty ledger gives 0.
    """
    per_date = ledgers.groupBy(kind_col, parse_run_date(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    per_kind = per_date.groupBy(kind_col).agg(
        F.max("_d").alias("last_run_date"),
        F.max_by("_n", "_d").alias("_at_last"),
        F.sum("_n").alias("_all"),
    )
    spark = ledgers.sparkSession
    names = spark.createDataFrame([(k,) for k in kinds], f"{kind_col} string")
    out = names.join(per_kind, kind_col, "left")
    rows = F.when(F.col("_all").isNull(), F.lit(0).cast("bigint")).when(
        F.col("last_run_date").isNull(), F.col("_all")
    ).otherwise(F.col("_at_last"))
    return out.select(kind_col, "last_run_date", rows.alias("rows"))


def facet_values(df: DataFrame, facets: list[str], date_facet: tuple[str, Column] | None = None) -> DataFrame:
    """facet, value, position: sorted distinct non-null values per facet; the date facet newest first."""
    items = [F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in facets]
    if date_facet is not None:
        items.append(F.struct(F.lit(date_facet[0]).alias("facet"), date_facet[1].alias("value")))
    values = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.facet", "_i.value")
    values = values.filter(F.col("value").isNotNull()).distinct()
    desc_facet = date_facet[0] if date_facet is not None else None
    key = F.when(F.col("facet") == F.lit(desc_facet), F.lit(None)).otherwise(F.col("value"))
    key_desc = F.when(F.col("facet") == F.lit(desc_facet), F.col("value"))
    # The window runs over distinct facet values only.
    w = Window.partitionBy("facet").orderBy(key.asc(), key_desc.desc())
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def search_text(cols: list[tuple[str, str]]) -> Column:
    """Display texts of (column, kind) joined with single spaces and lower-cased."""
    return F.lower(F.concat_ws(" ", *[display_string(c, k) for c, k in cols]))


def search(df: DataFrame, text: Column, query: str) -> DataFrame:
    """Rows whose lower-cased display text contains the lower-cased query literally."""
    q = query.lower()
    return df.filter(F.instr(text, q) > 0) if q else df


def facet_condition(selection: dict[str, str | None], values: dict[str, Column] | None = None) -> Column:
    """Every non-blank facet equals its value exactly (null never matches).

    ``values`` gives the offered form of facets that are stored in several forms.
    """
    cond = F.lit(True)
    for col, value in selection.items():
        if value not in (None, ""):
            cond = cond & ((values or {}).get(col, F.col(col)) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed without a single-task window.

    Rows are range-partitioned on the order and stored, so that both readers see
    the same ranges; each range is numbered locally and shifted by the row
    counts of the ranges before it (a table with one row per range).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = Window.partitionBy("_pid").orderBy(*order)
    # One offset per range: at most ``n`` rows.
    numbered = ranged.join(broadcast_if_bounded(offsets, n), "_pid").withColumn(
        name, F.col("_offset") + F.row_number().over(local)
    )
    return numbered.drop("_pid", "_offset")


def before_after(df: DataFrame, old: str, new: str, label: str, id_col: str, width: int = 40) -> DataFrame:
    """id, old, new, label for rows where both values are numbers above 0 (equal pairs stay)."""
    o, n = F.col(old).cast("double"), F.col(new).cast("double")
    kept = df.filter(o.isNotNull() & n.isNotNull() & (o > 0) & (n > 0))
    return kept.select(id_col, o.alias("old"), n.alias("new"),
                       F.coalesce(F.substring(label, 1, width), F.lit("")).alias("label"))


def pair_extent(pairs: DataFrame) -> DataFrame:
    """extent: the largest old or new value (null when there are no pairs)."""
    return pairs.agg(F.max(F.greatest("old", "new")).alias("extent"))
