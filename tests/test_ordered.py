"""Stored order and text index: equal to sorting and scanning everything, while reading less."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from snaptrail.plans import ledgers, views
from snaptrail.sources import ordered


def invented(spark, n: int):
    rng = random.Random(5)
    names = ["Gestión Pública", "Derecho", "Música 😀 y voz", "a.b%c_d", "", None, "ñu", "Física\nAplicada"]
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(names), f"{rng.randint(0, 9999):04d}") for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, value int, name string, code string")


def test_pages_equal_slices_of_the_sorted_rows(spark, tmp_path):
    rows, df = invented(spark, 1_000)
    path = str(tmp_path / "order")
    ordered.write_ordered(df, [F.col("value").desc_nulls_last(), F.col("id").asc()], path, range_rows=90)
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for first, last in [(1, 10), (85, 300), (991, 1_200), (2_000, 2_010)]:
        page = ordered.read_page(spark, path, first, last).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in page] == [(i + 1, r[0]) for i, r in enumerate(expected)][first - 1: last]
    touched = spark.read.parquet(f"{path}/ranges").where("first <= 10").count()
    plan = ordered.read_page(spark, path, 1, 10)._jdf.queryExecution().executedPlan().toString()
    assert touched == 1 and re.search(r"PartitionFilters: [^]]*\(order_range#\d+ = 0\)", plan)


def test_search_equals_a_scan_and_reads_few_blocks(spark, tmp_path):
    rows, df = invented(spark, 3_000)
    path = str(tmp_path / "index")
    text = F.lower(F.concat_ws(" ", "name", "code"))
    ordered.write_searchable(df, text, [F.col("name"), F.col("code"), F.col("id")], path, range_rows=500)
    for query in ["PÚBLICA", "publica", "b%c_", "ca 😀 y", "😀", "física\na", "o 12", "ñ", "", "0123", "nowhere at all"]:
        found = {r["id"] for r in ordered.search_stored(spark, path, query).collect()}
        joined = {r[0]: " ".join(x for x in (r[2], r[3]) if x is not None).lower() for r in rows}
        assert found == {i for i, t in joined.items() if query.lower() in t}, query
    some = ordered.candidate_blocks(spark, path, "música").count()
    assert 0 < some < 0.3 * 3_000 / ordered.BLOCK_ROWS


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "id long, name string")
    ordered.write_searchable(df, F.lower("name"), [F.col("id")], str(tmp_path / "none"))
    assert ordered.search_stored(spark, str(tmp_path / "none"), "abc").collect() == []
    assert ordered.read_page(spark, str(tmp_path / "none"), 1, 10).collect() == []


def test_ledger_views_equal_the_full_jobs(spark, data_root):
    for name in ("sf0.01", "odd"):
        root = f"{data_root}/{name}"
        full = ledgers.search_rows(spark, root).collect()
        assert sorted(views.search_ledger_index(spark, root).collect(), key=str) == sorted(full, key=str)
        order = {r["position"]: r["ledger_row"] for r in ledgers.sort_records(spark, root).collect()}
        page = {r["position"]: r["ledger_row"] for r in views.ledger_page(spark, root).collect()}
        assert page == {p: order[p] for p in range(101, 151) if p in order}
