"""Cleaning landed sheet rows into typed register rows.

Order matters and follows the register's own rules: drop each file's footer
notice first, then coerce the key (rows whose key does not parse are dropped),
then default and parse the typed columns.  Every dropped row can be recovered
with its reason by ``rejected_rows``, so nothing disappears silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.parse import integer_part, parse_money, parse_register_date
from snaptrail.operators.joins import broadcast_if_bounded, checked_broadcast
from snaptrail.spec import REGISTER, RegisterSpec


def footer_bounds(rows: DataFrame, n: int) -> DataFrame:
    """file_path, footer_from: the n-th highest row_no of every file (files with n rows or more).

    ``row_number() <= n`` over each file is planned as a partial
    WindowGroupLimit before the shuffle, so every map task sends at most n
    (file_path, row_no) pairs per file, however large the file.
    """
    w = Window.partitionBy("file_path").orderBy(F.col("row_no").desc())
    top = rows.select("file_path", "row_no").withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return top.groupBy("file_path").agg(F.min("row_no").alias("footer_from"), F.count(F.lit(1)).alias("_k")).filter(
        F.col("_k") == n
    ).drop("_k")


def with_footer_flag(rows: DataFrame, n: int, file_bound: int | None = None) -> DataFrame:
    """Adds ``_footer``: true for the ``n`` highest row_no rows of each file."""
    if n <= 0:
        return rows.withColumn("_footer", F.lit(False))
    bounds = footer_bounds(rows, n)
    # One narrow row per file: counted if the caller did not, so that the rows themselves are not shuffled.
    small = checked_broadcast(bounds) if file_bound is None else broadcast_if_bounded(bounds, file_bound)
    joined = rows.join(small, "file_path", "left")
    flag = F.col("footer_from").isNull() | (F.col("row_no") >= F.col("footer_from"))
    return joined.withColumn("_footer", flag).drop("footer_from")


def trim_footer(rows: DataFrame, n: int = 2, file_bound: int | None = None) -> DataFrame:
    """Drop the ``n`` highest row_no rows of every file; other rows unchanged."""
    cols = rows.columns
    return with_footer_flag(rows, n, file_bound).filter(~F.col("_footer")).select(*cols)


def clean_key(rows: DataFrame, key: str = "programme_code") -> DataFrame:
    """Key cell trimmed; a decimal numeral gives its integer part, other rows are dropped."""
    return rows.withColumn(key, integer_part(key)).filter(F.col(key).isNotNull())


def typed_columns(spec: RegisterSpec = REGISTER) -> list:
    """Expressions reading every text cell into its declared type."""
    out = []
    for name, dtype in spec.columns:
        c = F.col(name)
        if name == spec.key:
            e = integer_part(c)
        elif name in spec.zero_defaults:
            # Missing or unreadable counts default to 0.
            e = F.coalesce(integer_part(c, dtype, drop_commas=True), F.lit(0).cast(dtype))
        elif isinstance(dtype, T.DecimalType):
            e = parse_money(c, dtype)
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            e = integer_part(c, dtype)
        elif isinstance(dtype, T.DateType):
            e = parse_register_date(c)
        else:
            e = c
        out.append(e.alias(name))
    return out


def normalize_snapshot(rows: DataFrame, spec: RegisterSpec = REGISTER, file_bound: int | None = None) -> DataFrame:
    """Footer trim, key coercion, numeric defaults and lenient dates, in that order.

    Extra leading columns of ``rows`` (e.g. snapshot_date, version) are kept.
    """
    return normalize_flagged(with_footer_flag(rows, spec.footer_rows, file_bound), spec)


def rejected_rows(rows: DataFrame, spec: RegisterSpec = REGISTER, file_bound: int | None = None) -> DataFrame:
    """file_path, row_no, reason ('footer' or 'bad_key'), raw_code: rows cleaning drops."""
    return rejected_flagged(with_footer_flag(rows, spec.footer_rows, file_bound), spec)


def _extra(df: DataFrame, spec: RegisterSpec) -> list[str]:
    return [c for c in df.columns if c not in spec.names and c not in spec.order and c != "_footer"]


def normalize_flagged(flagged: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The kept rows of footer-flagged rows, typed (see ``normalize_snapshot``)."""
    kept = flagged.filter(~F.col("_footer"))
    typed = kept.select(*_extra(flagged, spec), *spec.order, *typed_columns(spec))
    return typed.filter(F.col(spec.key).isNotNull())


def rejected_flagged(flagged: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The dropped rows of footer-flagged rows, with their reason (see ``rejected_rows``)."""
    reason = F.when(F.col("_footer"), F.lit("footer")).when(integer_part(spec.key).isNull(), F.lit("bad_key"))
    out = flagged.select(*_extra(flagged, spec), *spec.order, reason.alias("reason"), F.col(spec.key).alias("raw_code"))
    return out.filter(F.col("reason").isNotNull())


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls of the given columns with a default (other values, empty text included, stay)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def project_columns(df: DataFrame, cols: list[str], strict: bool = False) -> DataFrame:
    """Keep listed columns in list order; lenient mode skips absent ones, strict mode fails."""
    missing = [c for c in cols if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[c for c in cols if c in df.columns])


def resolve_column(df: DataFrame, tokens: list[str], id_col: str) -> DataFrame:
    """id_col, resolved_name, value of the first column whose upper-cased name holds every token.

    No match gives an empty result with the same columns.
    """
    want = [t.upper() for t in tokens]
    name = next((c for c in df.columns if all(t in c.upper() for t in want)), None)
    if name is None:
        return df.select(F.col(id_col), F.lit(None).cast("string").alias("resolved_name"),
                         F.lit(None).cast("string").alias("value")).filter(F.lit(False))
    return df.select(F.col(id_col), F.lit(name).alias("resolved_name"), F.col(name).cast("string").alias("value"))
