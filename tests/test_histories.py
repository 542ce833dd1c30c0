"""Jobs over all snapshots and ledgers against plain-Python versions on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest

from snaptrail.plans import fingerprint, history, ledgers
from snaptrail.sources.tables import LEDGER_CHANGES, LEDGER_ENTRIES, REGISTER_TEXT
from tests.builders import landed_file, record, write_tables

DAYS = [dt.date(2025, m, 1) for m in range(1, 6)]


def row_of(schema, **values):
    return tuple(values.get(c) for c in schema.names)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Programme 1 changes twice, 2 leaves and returns, 3 comes late, 4 is listed twice."""
    plan = [
        [record("1", tuition="100"), record("2", credits="20"), record("4"), record("4", municipality="Otra")],
        [record("1", tuition="150"), record("4"), record("4", municipality="Otra")],
        [record("1", tuition="150"), record("2", credits="20"), record("4")],
        [record("1", tuition="120", credits="31"), record("2", credits="20"), record("3"), record("4", sector=" ")],
        [record("1", tuition="120", credits="31"), record("2", credits="20"), record("3")],
    ]
    rows = [r for d, records in zip(DAYS, plan) for r in landed_file(f"in/r/registro {d:%d-%m-%y}.xlsx", records)]
    entry = {"kind": "added", "status": "Activo", "credits": 30, "sector": "Privado", "degree_level": "Maestría", "division": "D"}
    entries = [row_of(LEDGER_ENTRIES, **entry, ledger_row=i, programme_code=c, run_date=d, tuition=t)
               for i, (c, d, t) in enumerate([(1, "2024-01-17", 5.0), (1, "17/01/2024", 9.0), (8, "17/1/2024", None), (9, "junk", 7.0)])]
    changes = [row_of(LEDGER_CHANGES, **{**entry, "kind": None}, ledger_row=1, programme_code=1, run_date="17/01/24", tuition=3.0,
                      credits_prev=29, description="tuition: 2 → 3")]
    return write_tables(spark, str(tmp_path_factory.mktemp("histories")), rows, entries=entries, changes=changes)


def test_versions(spark, root):
    got = {(r["programme_code"], r["version"]): (r["valid_from"], r["valid_to"], r["started_by"], r["is_current"])
           for r in history.programme_versions(spark, root).collect()}
    a, b, c, d, e = DAYS
    assert got == {
        (1, 1): (a, a, "first", False), (1, 2): (b, c, "modified", False), (1, 3): (d, e, "modified", True),
        (2, 1): (a, a, "first", False), (2, 2): (c, e, "returned", True), (3, 1): (d, e, "first", True), (4, 1): (a, d, "first", False)}


def test_tuition_changes(spark, root):
    got = {r["run_date"]: (r["compared"], r["raised"], r["lowered"], r["median_change_pct"])
           for r in history.tuition_change_history(spark, root).collect()}
    assert got == {DAYS[1]: (2, 1, 0, 50.0), DAYS[2]: (2, 0, 0, None), DAYS[3]: (3, 0, 1, pytest.approx(-20.0)), DAYS[4]: (3, 0, 0, None)}


def test_drift(spark, root):
    rows = history.snapshot_drift(spark, root).collect()
    assert len(rows) == len(DAYS) * len(REGISTER_TEXT)
    got = {(r["snapshot_date"], r["column_name"]): tuple(r)[2:] for r in rows}
    assert got[DAYS[0], "tuition"] == (4, 0, 1, None)
    assert got[DAYS[1], "tuition"] == (3, 0, 2, 1)
    assert got[DAYS[3], "sector"] == (4, 1, 1, 0)


def test_first_seen_ledgers(spark, root, tmp_path):
    first = fingerprint.first_seen_history(spark, root, out=str(tmp_path)).collect()
    again = fingerprint.first_seen_history(spark, root, out=str(tmp_path)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    got = {(r["kind"], r["fingerprint"]): (r["run_date"], r["credits_new"], r["division"], r["status"]) for r in first}
    day = dt.date(2024, 1, 17)
    assert got == {
        ("added", "1-30"): (day, None, "D", "Activo"), ("added", "8-30"): (day, None, "D", "Inactivo"), ("added", "9-30"): (None, None, "D", "Inactivo"),
        ("modified", "1-29"): (day, 30, "D", "Activo"), ("removed", "2-20"): (DAYS[1], None, "División A", "Activo"),
        ("added", "2-20"): (DAYS[2], None, "División A", "Activo"), ("modified", "1-30"): (DAYS[3], 31, "División A", "Activo"),
        ("added", "3-30"): (DAYS[3], None, "División A", "Activo"), ("removed", "4-30"): (DAYS[4], None, "División A", "Inactivo")}


def test_a_repeated_code_does_not_multiply_fingerprint_changes(spark, tmp_path):
    rows = [r for day, credits in (("01-01-25", "30"), ("01-02-25", "40"))
            for r in landed_file(f"in/r/registro {day}.xlsx", [record("1", credits=credits)] * 30)]
    land = fingerprint.Landing(spark, write_tables(spark, str(tmp_path), rows))
    assert fingerprint.fingerprint_changes(land.snapshots(), land.pairs()).count() == 30


def test_browsing_and_options(spark, root):
    rows = ledgers.browse_ledgers(spark, root, query="maestría").collect()
    assert {(r["ledger"], r["ledger_row"]): r["position"] for r in rows} == {
        ("added", 1): 1, ("added", 0): 2, ("added", 2): 3, ("modified", 1): 1}
    rows = ledgers.browse_ledgers(spark, root, {"division": "D"}, query="", changed_field="credits", sort="programme_code", descending=False).collect()
    assert {r["ledger_row"]: r["position"] for r in rows} == {0: 1, 1: 2, 2: 3, 3: 4}

    options = {}
    for r in ledgers.ledger_filter_options(spark, root).orderBy("ledger", "facet", "position").collect():
        options.setdefault((r["ledger"], r["facet"]), []).append(r["value"])
    assert options["added", "run_date"] == ["2024-01-17", ""] and options["modified", "changed_field"] == ["tuition"]
    for value in filter(None, options["added", "run_date"]):
        assert ledgers.facet_filter(spark, root, {"run_date": value}).count() == 3
