"""Reporting jobs over the stored change ledgers (dashboard and analysis data).

Each function takes ``(spark, tables_dir)``; ledgers are ``ledger_entries``
(kinds added and removed) and ``ledger_changes`` (the modified ledger).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.parse import parse_run_date as parse_run_date_expr
from snaptrail.functions.parse import strip_ws
from snaptrail.functions.text import display_string as display_expr
from snaptrail.functions.text import first_changed_field as first_field_expr
from snaptrail.functions.text import format_amount as format_amount_expr
from snaptrail.functions.text import map_category as map_category_expr
from snaptrail.operators import analytics, clean, ledger
from snaptrail.session import work_dir
from snaptrail.sources.catalog import snapshot_timeline as timeline_of
from snaptrail.sources.ledger_store import read_ledger as read_ledger_path
from snaptrail.sources.tables import LEDGER_ENTRIES, read_table

UNCLASSIFIED = "Sin clasificar"

# Columns of the added/removed detail view, in display order.
DETAIL_VIEW = [
    "ledger_row", "run_date", "programme_code", "programme_name", "institution_name", "degree_level",
    "sector", "modality", "department", "municipality", "credits", "tuition", "period_unit",
    "registration_date", "field_broad", "division",
]

# Display kind of each detail column (how its value is rendered as text).
DISPLAY_KIND = {"tuition": "double", "tuition_prev": "double", "registration_date": "date"}

# Columns of the modified detail view that a search covers, in display order.
MODIFIED_VIEW = [
    "run_date", "description", "programme_code", "programme_name", "institution_name", "degree_level", "sector",
    "modality", "modality_prev", "department", "credits", "credits_prev", "tuition", "tuition_prev",
    "registration_date", "division",
]

# Sector and degree level to display class.
SECTOR_CLASSES = {"Oficial": "b-oficial"}
LEVEL_CLASSES = {
    "Maestría": "b-maestria",
    "Doctorado": "b-doctorado",
    "Especialización universitaria": "b-esp-univ",
    "Especialización médico quirúrgica": "b-esp-med",
    "Especialización tecnológica": "b-esp-tec",
}


def entries(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    df = read_table(spark, root, "ledger_entries")
    return df if kind is None else df.filter(F.col("kind") == kind)


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_changes")


def iso_run_date(col: str = "run_date") -> Column:
    """yyyy-mm-dd of a parsed run date, '' when it does not parse."""
    return F.coalesce(F.date_format(parse_run_date_expr(col), "yyyy-MM-dd"), F.lit(""))


def detail_texts(view: list[str] = DETAIL_VIEW[1:]) -> list[tuple[Column, str]]:
    """The columns of a detail view as a search sees them, with their display kinds."""
    out = []
    for c in view:
        if c == "run_date":
            out.append((iso_run_date(), "text"))
        else:
            out.append((F.col(c), DISPLAY_KIND.get(c, "text")))
    return out


# ---- run dates -------------------------------------------------------------

def parse_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Ledger run-date text read into a date (several formats; otherwise null)."""
    return entries(spark, root).select(
        "ledger_row", F.col("run_date").alias("run_date_text"), parse_run_date_expr("run_date").alias("run_date")
    )


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Parsed run dates as ISO text, dd/mm/yyyy stamps and dd-mm-yy file-name dates."""
    d = parse_run_date_expr("run_date")
    return entries(spark, root).select(
        "ledger_row",
        F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit("")).alias("iso"),
        F.date_format(d, "dd/MM/yyyy").alias("stamp"),
        F.date_format(d, "dd-MM-yy").alias("name_date"),
    )


def latest_run_count(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger's own latest run date and the rows that run wrote."""
    both = entries(spark, root).select("kind", "run_date").unionByName(
        changes(spark, root).select(F.lit("modified").alias("kind"), "run_date")
    )
    return analytics.latest_run_count(both, ["added", "removed", "modified"])


def run_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Rows per parsed run date of the added ledger (unparseable dates as null)."""
    return analytics.run_timeline(entries(spark, root, "added"))


def sort_records(spark: SparkSession, root: str) -> DataFrame:
    """Added ledger newest run first (unparseable last), then code, then ledger row, with positions."""
    df = entries(spark, root, "added").select("ledger_row", parse_run_date_expr("run_date").alias("run_date"),
                                              "programme_code")
    order = [F.col("run_date").desc_nulls_last(), F.col("programme_code").asc(), F.col("ledger_row").asc()]
    return analytics.global_position(df, order).select("ledger_row", "run_date", "programme_code", "position")


# ---- value rendering -------------------------------------------------------

def display_string(spark: SparkSession, root: str) -> DataFrame:
    """Display text of tuition, credits and registration date of every ledger row."""
    return entries(spark, root).select(
        "ledger_row",
        display_expr("tuition", "double").alias("tuition_text"),
        display_expr("credits").alias("credits_text"),
        display_expr("registration_date", "date").alias("registration_text"),
    )


def format_amount(spark: SparkSession, root: str) -> DataFrame:
    """Tuition in es-CO style (dot thousands, comma decimals, dash when missing)."""
    return entries(spark, root).select("ledger_row", format_amount_expr("tuition").alias("amount"))


def map_category(spark: SparkSession, root: str) -> DataFrame:
    """Display classes of sector and degree level."""
    return entries(spark, root).select(
        "ledger_row",
        map_category_expr("sector", SECTOR_CLASSES, "b-privado", null_value="").alias("sector_class"),
        map_category_expr("degree_level", LEVEL_CLASSES, "b-esp-univ", null_value=None).alias("level_class"),
    )


def display_records(df: DataFrame) -> DataFrame:
    """Detail-view records with every value as its display text (ledger_row kept as is)."""
    cols = [F.col("ledger_row")]
    for c in DETAIL_VIEW[1:]:
        if c == "run_date":
            cols.append(iso_run_date().alias(c))
        else:
            cols.append(display_expr(c, DISPLAY_KIND.get(c, "text")).alias(c))
    return df.select(*cols)


def export_change_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the added ledger's display records as UTF-8 JSON (newest run first) and as CSV.

    Returns the written records read back from the JSON export.
    """
    out = out or work_dir(spark, "export")
    recs = display_records(entries(spark, root, "added")).orderBy(F.col("run_date").desc(), F.col("ledger_row"))
    recs.write.mode("error").json(f"{out}/json")
    recs.write.mode("error").option("header", True).csv(f"{out}/csv")
    schema = recs.schema
    return spark.read.schema(schema).json(f"{out}/json")


# ---- filters and search ----------------------------------------------------

SELECTION = {"degree_level": "Maestría", "sector": "Privado", "division": None, "modality": None,
             "department": None, "run_date": None}


def selected(selection: dict | None) -> Column:
    """Rows that match a selection of facets; run dates are compared as the option lists offer them."""
    return analytics.facet_condition(SELECTION if selection is None else selection, {"run_date": iso_run_date()})


def facet_filter(spark: SparkSession, root: str, selection: dict | None = None) -> DataFrame:
    """Added rows matching every selected facet exactly (Maestría, Privado by default)."""
    return entries(spark, root, "added").filter(selected(selection)).select("ledger_row", "programme_code", "degree_level", "sector")


def filtered_count(spark: SparkSession, root: str, selection: dict | None = None) -> DataFrame:
    """'Showing n of N': rows kept by the facet selection and all added rows."""
    return entries(spark, root, "added").agg(F.count_if(selected(selection)).alias("shown"), F.count(F.lit(1)).alias("total"))


def search_rows(spark: SparkSession, root: str, query: str = "PÚBLICA") -> DataFrame:
    """Added rows whose joined display text contains the query, ignoring case but not accents."""
    df = entries(spark, root, "added")
    kept = analytics.search(df, analytics.search_text(detail_texts()), query)
    return kept.select("ledger_row", "programme_code", "programme_name")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The detail-view columns of the ledger, in view order."""
    return clean.project_columns(entries(spark, root), DETAIL_VIEW)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Missing division labels replaced by the unclassified label."""
    df = clean.fill_defaults(entries(spark, root), {"division": UNCLASSIFIED})
    return df.select("ledger_row", "kind", "division")


def resolve_column(spark: SparkSession, root: str, tokens=("MUNICIP", "PREV")) -> DataFrame:
    """The first modified-ledger column whose name holds every token, with its values."""
    return clean.resolve_column(changes(spark, root), list(tokens), "ledger_row")


def read_ledger(spark: SparkSession, root: str, kind: str = "removed") -> DataFrame:
    """The removed ledger with its declared schema (empty, same columns, if absent)."""
    df = read_ledger_path(spark, f"{root.rstrip('/')}/ledger_entries.parquet", LEDGER_ENTRIES)
    return df.filter(F.col("kind") == kind)


def append_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Added/removed ledger and modified ledger in one table, matched by column name."""
    return ledger.append_by_name(entries(spark, root), changes(spark, root))


def keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The last ledger row per kind, programme code and stored run-date text."""
    df = entries(spark, root).select("kind", "programme_code", "run_date", "ledger_row", "division", "status")
    return ledger.keep_by_order(df, ["kind", "programme_code", "run_date"], ["ledger_row"], last=True)


# ---- counts per division ---------------------------------------------------

def count_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Added rows per non-null division."""
    return analytics.count_by(entries(spark, root, "added"), "division")


def compare_counts_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Added and removed rows side by side per division (missing side 0)."""
    return analytics.compare_counts(entries(spark, root), "division", "kind", "added", "removed")


def _modified_by_division(spark, root) -> DataFrame:
    return changes(spark, root).withColumn("division", F.coalesce("division", F.lit(UNCLASSIFIED)))


def distinct_modified_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Distinct programmes ever modified, per division."""
    return analytics.distinct_by(_modified_by_division(spark, root), "division", "programme_code", "programmes")


def approx_distinct_modified(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct modified programmes per division."""
    return analytics.distinct_by(_modified_by_division(spark, root), "division", "programme_code",
                                 "programmes_estimate", approx_rsd=rsd)


def top_by_distinct(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n divisions with the most distinct modified programmes."""
    return analytics.top_n(distinct_modified_by_division(spark, root), "division", "programmes", n)


def historical_division_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chart data: added vs removed per division, and the top divisions by distinct modified programmes.

    Each figure's data is written under ``out`` (JSON) unless it is empty.
    """
    cmp = compare_counts_by_division(spark, root)
    longer = cmp.select(F.explode(F.array(
        F.struct(F.lit("added").alias("section"), F.col("division"), F.col("added").alias("value")),
        F.struct(F.lit("removed").alias("section"), F.col("division"), F.col("removed").alias("value")),
    )).alias("_r")).select("_r.*")
    top = top_by_distinct(spark, root).select(F.lit("modified_top").alias("section"), "division",
                                             F.col("programmes").alias("value"))
    out = out or work_dir(spark, "charts")
    for name, data in (("added_removed", longer), ("modified_top", top)):
        if not data.isEmpty():
            data.coalesce(1).write.mode("error").json(f"{out}/{name}")
    return longer.unionByName(top)


# ---- modified-ledger fields ------------------------------------------------

def first_changed_field(spark: SparkSession, root: str) -> DataFrame:
    """Name of the first field listed in each modified-ledger description."""
    return changes(spark, root).select("ledger_row", first_field_expr("description").alias("field"))


def changed_field_counts(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """The n most frequent first changed fields."""
    df = changes(spark, root).withColumn("field", first_field_expr("description"))
    return analytics.top_values(df, "field", n).select(F.col("label").alias("field"), "rows")


def changed_field_counts_any(spark: SparkSession, root: str) -> DataFrame:
    """Modified-ledger rows naming each field anywhere in their description."""
    df = changes(spark, root).filter(F.col("description").isNotNull())
    parts = F.split(F.col("description"), r" \| ")
    fields = F.array_distinct(F.transform(
        parts, lambda p: strip_ws(F.substring_index(p, ":", 1))
    ))
    per_row = df.select("ledger_row", F.explode(fields).alias("field"))
    return per_row.groupBy("field").agg(F.count(F.lit(1)).alias("rows"))


def filter_changed_field(spark: SparkSession, root: str, field: str = "tuition", first_only: bool = True) -> DataFrame:
    """Modified rows whose first changed field is ``field`` (or, with ``first_only`` off, any listed field)."""
    df = changes(spark, root)
    if first_only:
        cond = first_field_expr("description") == field
    else:
        parts = F.split(F.col("description"), r" \| ")
        cond = F.exists(parts, lambda p: strip_ws(F.substring_index(p, ":", 1)) == field)
    return df.filter(F.coalesce(cond, F.lit(False))).select("ledger_row", "programme_code", "description")


def before_after_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Old and new credits of modified rows (both above 0) with a 40-character label."""
    return analytics.before_after(changes(spark, root), "credits_prev", "credits", "programme_name", "ledger_row")


def pair_extent(spark: SparkSession, root: str) -> DataFrame:
    """Largest old or new credit value among the before/after pairs."""
    return analytics.pair_extent(before_after_pairs(spark, root))


# ---- dashboard pages -------------------------------------------------------

def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter option lists of the added view (run dates newest first)."""
    return analytics.facet_values(
        entries(spark, root, "added"),
        ["degree_level", "sector", "division", "modality", "department"],
        ("run_date", iso_run_date()),
    ).select("facet", "value", "position")


def top_values(spark: SparkSession, root: str, col: str = "institution_name", n: int = 12) -> DataFrame:
    """The n most frequent values of ``col`` among added rows."""
    return analytics.top_values(entries(spark, root, "added"), col, n)


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's row count and percentage of the added ledger."""
    return analytics.share_of_total(entries(spark, root, "added"), "sector")


def _last_run_section(spark, root, kind: str) -> DataFrame:
    lrc = latest_run_count(spark, root).filter(F.col("kind") == kind)
    return lrc.select(F.lit("last_run").alias("section"), F.lit("rows").alias("label"), F.col("rows").alias("value"))


def _timeline_section(df: DataFrame) -> DataFrame:
    return df.groupBy(iso_run_date().alias("label")).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("timeline").alias("section"), "label", "value"
    )


def added_removed_report(spark: SparkSession, root: str, kind: str = "added") -> DataFrame:
    """Added (or removed) page data: last-run count, timeline and six top-n lists."""
    df = entries(spark, root, kind)
    tops = analytics.top_lists(df, [
        ("level", F.col("degree_level"), 10), ("sector", F.col("sector"), 10),
        ("institution", F.col("institution_name"), 12), ("division", F.col("division"), 10),
        ("department", F.col("department"), 15), ("modality", F.col("modality"), 10),
    ])
    return _last_run_section(spark, root, kind).unionByName(_timeline_section(df)).unionByName(tops)


def modified_report(spark: SparkSession, root: str) -> DataFrame:
    """Modified page data: last-run count, timeline, top changed fields and top breakdowns."""
    df = changes(spark, root)
    tops = analytics.top_lists(df, [
        ("field", first_field_expr("description"), 15), ("institution", F.col("institution_name"), 12),
        ("level", F.col("degree_level"), 10), ("division", F.col("division"), 10),
        ("department", F.col("department"), 12),
    ])
    return _last_run_section(spark, root, "modified").unionByName(_timeline_section(df)).unionByName(tops)


def snapshot_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count of every dated snapshot file version, footers included."""
    return timeline_of(read_table(spark, root, "snapshot_rows"))


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """Front page: latest snapshot size, latest and total change counts, top added/removed breakdowns."""
    tl = snapshot_timeline(spark, root)
    latest = tl.orderBy(F.col("snapshot_date").desc(), F.col("version").desc()).limit(1).select(
        F.lit("snapshot").alias("section"), F.lit("latest_rows").alias("label"), F.col("raw_rows").alias("value")
    )
    lrc = latest_run_count(spark, root).select(F.lit("last_run").alias("section"), F.col("kind").alias("label"),
                                               F.col("rows").alias("value"))
    kinds = entries(spark, root).select("kind").unionByName(changes(spark, root).select(F.lit("modified").alias("kind")))
    totals_by_kind = kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(k,) for k in ("added", "removed", "modified")], "label string")
    totals = names.join(totals_by_kind.withColumnRenamed("kind", "label"), "label", "left").select(
        F.lit("total").alias("section"), "label", F.coalesce("n", F.lit(0).cast("bigint")).alias("value")
    )
    e = entries(spark, root)
    add, rem = F.col("kind") == "added", F.col("kind") == "removed"
    tops = analytics.top_lists(e, [
        ("added_level", F.col("degree_level"), 10, add), ("added_sector", F.col("sector"), 10, add),
        ("added_division", F.col("division"), 12, add), ("removed_level", F.col("degree_level"), 10, rem),
        ("removed_department", F.col("department"), 12, rem),
    ])
    return latest.unionByName(lrc).unionByName(totals).unionByName(tops)


def removed_report(spark: SparkSession, root: str) -> DataFrame:
    """Removed page data: the same sections as the added page, over the removed ledger."""
    return added_removed_report(spark, root, kind="removed")


# ---- the detail views of all ledgers ----------------------------------------

LEDGERS = ("added", "removed", "modified")
BROWSED = {"run_date": "2024-01-17", "sector": "Privado"}


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    return changes(spark, root) if name == "modified" else entries(spark, root, name)


def browse_ledgers(spark: SparkSession, root: str, selection: dict | None = None, query: str = "MAESTRÍA",
                   changed_field: str | None = "tuition", sort: str = "tuition", descending: bool = True) -> DataFrame:
    """Rows of all three ledgers that match the facets and the search text, with their position in the chosen order.

    Missing values of the sort column come last in either direction; ties keep
    the ledger's order.  ``changed_field`` restricts the modified ledger only.
    """
    out = None
    for name in LEDGERS:
        df = _view(spark, root, name).filter(selected(BROWSED if selection is None else selection))
        if name == "modified" and changed_field:
            df = df.filter(F.startswith("description", F.lit(changed_field)))
        view = MODIFIED_VIEW if name == "modified" else DETAIL_VIEW[1:]
        df = analytics.search(df, analytics.search_text(detail_texts(view)), query)
        value = parse_run_date_expr("run_date") if sort == "run_date" else F.col(sort)
        if dict(df.dtypes)[sort] == "double":
            value = F.nanvl(value, F.lit(None).cast("double"))
        df = df.select(F.lit(name).alias("ledger"), "ledger_row", parse_run_date_expr("run_date").alias("run_date"),
                       "programme_code", "programme_name", "tuition", value.alias("_sort"))
        first = F.col("_sort").desc_nulls_last() if descending else F.col("_sort").asc_nulls_last()
        placed = analytics.global_position(df, [first, F.col("ledger_row").asc()]).drop("_sort")
        out = placed if out is None else out.unionByName(placed)
    return out


def ledger_filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Filter option lists of all three ledger views (run dates newest first)."""
    out = None
    for name in LEDGERS:
        df = _view(spark, root, name).withColumn("changed_field", first_field_expr("description") if name == "modified" else F.lit(None))
        facets = ["degree_level", "sector", "division", "department", "changed_field" if name == "modified" else "modality"]
        options = analytics.facet_values(df, facets, ("run_date", iso_run_date())).select(
            F.lit(name).alias("ledger"), "facet", "value", "position")
        out = options if out is None else out.unionByName(options)
    return out
