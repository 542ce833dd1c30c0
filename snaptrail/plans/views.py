"""Ledger views answered from a stored order and a text index instead of the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.functions.parse import parse_run_date
from snaptrail.operators.analytics import search_text
from snaptrail.plans.ledgers import DETAIL_VIEW, detail_texts, entries
from snaptrail.session import work_dir
from snaptrail.sources import ordered


def ledger_page(spark: SparkSession, root: str, page: int = 3, page_rows: int = 50, out: str | None = None) -> DataFrame:
    """One page of the added ledger, newest run first: the detail view with each row's position in the whole order."""
    path = out or work_dir(spark, "ledger-order")
    rows = entries(spark, root, "added").select(*DETAIL_VIEW).withColumn("run_date", parse_run_date("run_date"))
    ordered.write_ordered(rows, [F.col("run_date").desc_nulls_last(), F.col("programme_code").asc(), F.col("ledger_row").asc()], path)
    return ordered.read_page(spark, path, (page - 1) * page_rows + 1, page * page_rows)


def search_ledger_index(spark: SparkSession, root: str, query: str = "PÚBLICA", out: str | None = None) -> DataFrame:
    """Added rows whose displayed text contains the query, found through the text index."""
    path = out or work_dir(spark, "ledger-index")
    rows = entries(spark, root, "added")
    # Searches mostly name an institution or a programme, so their rows lie together.
    near = [F.col("institution_name"), F.col("programme_name"), F.col("ledger_row")]
    ordered.write_searchable(rows.select(*DETAIL_VIEW), search_text(detail_texts()), near, path)
    return ordered.search_stored(spark, path, query).select("ledger_row", "programme_code", "programme_name")
