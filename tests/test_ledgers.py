"""Ledger merges and storage: idempotence, partition-scoped writes, restartable ingest and replay."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.operators import analytics, ledger
from snaptrail.plans.snapshots import Landing
from snaptrail.sources import archive, ledger_store
from tests.builders import landed_file, record, write_tables

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_keeps_last_row_and_is_idempotent(spark):
    existing = spark.createDataFrame(
        [(1, D1, "old", 1), (1, D1, "older-dup", 0), (2, D1, "keep", 2), (3, None, "n1", 3), (3, None, "n2", 4)],
        "code long, run_date date, v string, ledger_row long")
    batch = spark.createDataFrame([(1, D1, "new", 5), (1, D1, "newer", 6), (4, D2, "add", 7)],
                                  "code long, run_date date, v string, ledger_row long")
    once = ledger.upsert(existing, batch, ["code", "run_date"], ["ledger_row"])
    twice = ledger.upsert(once, batch, ["code", "run_date"], ["ledger_row"])
    want = [(1, D1, "newer"), (2, D1, "keep"), (3, None, "n2"), (4, D2, "add")]
    def key(t):
        return t[0], str(t[1])

    assert sorted(rows_of(once, ["code", "run_date", "v"]), key=key) == sorted(want, key=key)
    assert rows_of(twice, ["code", "run_date", "v"]) == rows_of(once, ["code", "run_date", "v"])


def test_insert_first_seen_never_replaces(spark):
    existing = spark.createDataFrame([("1-30", 1, None)], "fp string, ledger_row long, row_no long")
    batch = spark.createDataFrame([("1-30", None, 1), ("2-30", None, 5), ("2-30", None, 3)],
                                  "fp string, ledger_row long, row_no long")
    out = ledger.insert_first_seen(existing, batch, "fp", ["row_no"])
    assert rows_of(out, ["fp", "row_no"]) == [("1-30", None), ("2-30", 3)]
    again = ledger.insert_first_seen(out, batch, "fp", ["row_no"])
    assert again.count() == out.count()


def test_partition_write_replaces_only_touched_dates(spark, tmp_path):
    path = str(tmp_path / "ledger")
    schema = "code long, v string, run_date date"
    ledger_store.write_partitions(spark.createDataFrame([(1, "a", D1), (2, "b", D2)], schema), path)
    ledger_store.write_partitions(spark.createDataFrame([(3, "c", D2)], schema), path)
    read = ledger_store.read_partitions
    assert rows_of(read(spark, path, T.StructType.fromDDL(schema)), ["code", "v"]) == [(1, "a"), (3, "c")]


def test_a_write_stopped_before_publishing_leaves_the_ledger_readable(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "ledger"), T.StructType.fromDDL("code long, run_date date")
    ledger_store.write_partitions(spark.createDataFrame([(1, D1), (2, None)], schema), path)

    def stop(*_):
        raise RuntimeError("stopped halfway")

    with monkeypatch.context() as m:
        m.setattr(ledger_store, "read_rows", stop)
        with pytest.raises(RuntimeError):
            ledger_store.write_partitions(spark.createDataFrame([(3, D1)], schema), path)
    assert {r["code"] for r in ledger_store.read_partitions(spark, path, schema).collect()} == {1, 2}


def _three_dates(spark, base):
    a = landed_file("in/r/registro 01-01-25.xlsx", [record("1"), record("2")])
    b = landed_file("in/r/registro 01-02-25.xlsx", [record("1", credits="40"), record("3")])
    c = landed_file("in/r/registro 01-03-25.xlsx", [record("2"), record("3")])
    b2 = landed_file("in/r/registro 01-02-25__120000.xlsx", [record("1", credits="41"), record("3")])
    return write_tables(spark, base, a + b + c + b2)


def test_ingest_is_idempotent_and_keeps_versions(spark, tmp_path):
    root = _three_dates(spark, str(tmp_path))
    land = Landing(spark, root)
    out = str(tmp_path / "archive")
    first_dates = land.catalog.filter(F.col("snapshot_date") < F.lit(D2))
    assert archive.ingest(spark, first_dates, land.rows, out) == 1
    assert archive.ingest(spark, land.catalog, land.rows, out) == 3
    assert archive.ingest(spark, land.catalog, land.rows, out) == 0
    arc = archive.read_archive(spark, out)
    assert arc.count() == 8
    chosen = {r["file_path"] for r in arc.filter("chosen").select("file_path").distinct().collect()}
    assert "in/r/registro 01-02-25.xlsx" not in chosen and "in/r/registro 01-02-25__120000.xlsx" in chosen
    index = {r["file_path"]: r["stored_rows"] for r in archive.archive_index(spark, out).collect()}
    assert set(index.values()) == {2}


def test_archived_rows_stay_when_their_workbook_is_no_longer_landed(spark, tmp_path):
    north = landed_file("in/north/registro 01-01-25.xlsx", [record("1"), record("2")])
    south = landed_file("in/south/registro 01-01-25.xlsx", [record("3")])
    out = str(tmp_path / "archive")
    for rows in (north, south):
        land = Landing(spark, write_tables(spark, str(tmp_path), rows))
        assert archive.ingest(spark, land.catalog, land.rows, out) == 1
    assert {r["programme_code"] for r in archive.read_archive(spark, out).collect()} == {1, 2, 3}


def test_global_position_matches_a_sort(spark):
    rnd = random.Random(7)
    data = [(rnd.choice([None, D1, D2]), rnd.randint(1, 5), i) for i in range(300)]
    df = spark.createDataFrame(data, "d date, code int, id long")
    order = [F.col("d").desc_nulls_last(), F.col("code").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in analytics.global_position(df, order, partitions=5).collect()}
    ranked = sorted(data, key=lambda t: (t[0] is None, -(t[0].toordinal() if t[0] else 0), t[1], t[2]))
    assert got == {t[2]: i + 1 for i, t in enumerate(ranked)}


def test_positions_are_distinct_when_other_columns_follow(spark):
    df = spark.range(400_000, numPartitions=4).select((F.col("id") * 7919 % 1009).alias("code"), "id", F.lit("x").alias("extra"))
    placed = analytics.global_position(df, [F.col("code").asc(), F.col("id").desc()], partitions=7)
    n, low, high = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert (n, low, high) == (400_000, 1, 400_000)


def test_top_lists_match_brute_force_counts(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", "c", None]), rnd.choice(["x", "y"])) for _ in range(200)]
    df = spark.createDataFrame(data, "u string, w string")
    out = analytics.top_lists(df, [("u", F.col("u"), 2), ("w", F.col("w"), 5)]).collect()
    counts = {}
    for u, w in data:
        counts[("u", u or "N/A")] = counts.get(("u", u or "N/A"), 0) + 1
        counts[("w", w)] = counts.get(("w", w), 0) + 1
    for r in out:
        assert counts[(r["section"], r["label"])] == r["value"]
    top_u = sorted((v for (s, _), v in counts.items() if s == "u"), reverse=True)[:2]
    assert sorted((r["value"] for r in out if r["section"] == "u"), reverse=True) == top_u
    assert len([r for r in out if r["section"] == "w"]) == 2
