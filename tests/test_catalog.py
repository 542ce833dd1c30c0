"""Catalogue of landed files: naming rules, versions, repeats and late arrivals."""

from __future__ import annotations

import datetime as dt

from snaptrail.sources.catalog import late_files, previous_snapshot, snapshot_catalog
from snaptrail.sources.tables import SNAPSHOT_FILES


def manifest(spark, entries):
    return spark.createDataFrame([(p, t, 1, "x") for p, t in entries], SNAPSHOT_FILES)


T = dt.datetime(2025, 1, 1)


def at(days, hours=0):
    return T + dt.timedelta(days=days, hours=hours)


def test_names_dates_and_versions(spark):
    files = manifest(spark, [
        ("in/a/registro 15-01-25.xlsx", at(0)),
        ("in/a/registro 15-01-25.xlsx", at(0, 5)),
        ("in/a/registro 15-01-25__103700.xlsx", at(0, 3)),
        ("in/a/registro 31-02-25.xlsx", at(1)),
        ("in/a/registro copia final.xlsx", at(2)),
        ("in/a/Registro 16-01-25.xlsx", at(2)),
        ("in/b/registro 15-01-25.xlsx", at(0)),
    ])
    rows = {r["file_path"]: r for r in snapshot_catalog(files).collect()}
    assert set(rows) == {"in/a/registro 15-01-25.xlsx", "in/a/registro 15-01-25__103700.xlsx", "in/b/registro 15-01-25.xlsx"}
    a0, a1, b0 = (rows["in/a/registro 15-01-25.xlsx"], rows["in/a/registro 15-01-25__103700.xlsx"],
                  rows["in/b/registro 15-01-25.xlsx"])
    assert (a0["version"], a0["chosen"], a0["landed_at"]) == (0, False, at(0))
    assert (a1["version"], a1["chosen"]) == (103700, True)
    assert b0["chosen"] and b0["folder"] == "in/b" and b0["snapshot_date"] == dt.date(2025, 1, 15)


def test_previous_dates_ignore_landing_order(spark):
    files = manifest(spark, [
        ("in/a/registro 03-06-26.xlsx", at(1)), ("in/a/registro 13-05-26.xlsx", at(9)),
        ("in/a/registro 01-04-26.xlsx", at(0)),
    ])
    got = {r[0]: r[1] for r in previous_snapshot(snapshot_catalog(files)).collect()}
    assert got == {dt.date(2026, 4, 1): None, dt.date(2026, 5, 13): dt.date(2026, 4, 1), dt.date(2026, 6, 3): dt.date(2026, 5, 13)}


def test_late_files(spark):
    files = manifest(spark, [
        ("in/a/registro 06-08-25.xlsx", at(0)), ("in/a/registro 27-08-25.xlsx", at(1)),
        ("in/a/registro 13-08-25.xlsx", at(2)), ("in/a/registro 10-09-25.xlsx", at(3)),
        ("in/b/registro 01-08-25.xlsx", at(4)),
    ])
    got = [(r["file_path"], r["overtaken_by"]) for r in late_files(snapshot_catalog(files)).collect()]
    assert got == [("in/a/registro 13-08-25.xlsx", dt.date(2025, 8, 27))]
