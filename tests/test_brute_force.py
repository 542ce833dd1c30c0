"""Queries without reference SQL against plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from snaptrail.functions import parse_run_date
from snaptrail.plans import ledgers

FOLDERS = ["sf0.01", "odd"]


def table(data_root, folder, name):
    return pq.read_table(f"{data_root}/{folder}/{name}.parquet").to_pylist()


def run_days(spark, rows):
    """The date of each run-date text, read by the parser that test_functions holds against written-out dates."""
    texts = spark.createDataFrame([(t,) for t in {r["run_date"] for r in rows}], "t string")
    return dict(map(tuple, texts.select("t", parse_run_date("t")).collect()))


def iso(day):
    return day.isoformat() if day else ""


def display(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return str(int(v)) if v == int(v) else repr(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def first_field(desc):
    if desc is None:
        return "nan"
    head = desc.split(":", 1)[0].strip()
    return head or "Otro"


def check_top(got: dict, counts: Counter, n: int):
    """Kept labels carry their exact counts; no dropped label outranks a kept one."""
    assert len(got) == min(n, len(counts))
    for label, value in got.items():
        assert counts[label] == value
    if got:
        floor = min(got.values())
        assert all(v <= floor for k, v in counts.items() if k not in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_display_and_amounts(spark, data_root, folder):
    rows = {r["ledger_row"]: r for r in table(data_root, folder, "ledger_entries")}
    for r in ledgers.display_string(spark, f"{data_root}/{folder}").collect():
        src = rows[r["ledger_row"]]
        assert r["tuition_text"] == display(src["tuition"])
        assert r["credits_text"] == display(src["credits"])
        assert r["registration_text"] == display(src["registration_date"])
    for r in ledgers.format_amount(spark, f"{data_root}/{folder}").collect():
        v = rows[r["ledger_row"]]["tuition"]
        if v is None:
            assert r["amount"] == "—"
        else:
            text = f"{v:,.3f}".rstrip("0").rstrip(".")
            assert r["amount"] == text.replace(",", "_").replace(".", ",").replace("_", ".")


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_matches_lowercased_display_text(spark, data_root, folder):
    cols = ["programme_code", "programme_name", "institution_name", "degree_level", "sector", "modality",
            "department", "municipality", "credits", "tuition", "period_unit", "registration_date", "field_broad",
            "division"]
    want, entries = set(), table(data_root, folder, "ledger_entries")
    days = run_days(spark, entries)
    for r in entries:
        if r["kind"] != "added":
            continue
        text = " ".join([iso(days[r["run_date"]])] + [display(r[c]) for c in cols]).lower()
        if "pública" in text:
            want.add(r["ledger_row"])
    got = {r["ledger_row"] for r in ledgers.search_rows(spark, f"{data_root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_lists(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    entries = table(data_root, folder, "ledger_entries")
    changes = table(data_root, folder, "ledger_changes")
    added = [r for r in entries if r["kind"] == "added"]
    inst = Counter(r["institution_name"] if r["institution_name"] is not None else "N/A" for r in added)
    check_top({r["label"]: r["rows"] for r in ledgers.top_values(spark, root).collect()}, inst, 12)
    fields = Counter(first_field(r["description"]) for r in changes)
    check_top({r["field"]: r["rows"] for r in ledgers.changed_field_counts(spark, root).collect()}, fields, 15)
    progs = {}
    for r in changes:
        progs.setdefault(r["division"] or "Sin clasificar", set()).add(r["programme_code"])
    distinct = Counter({k: len(v) for k, v in progs.items()})
    check_top({r["division"]: r["programmes"] for r in ledgers.top_by_distinct(spark, root).collect()}, distinct, 10)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_sections(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    added = [r for r in table(data_root, folder, "ledger_entries") if r["kind"] == "added"]
    report = {}
    for r in ledgers.added_removed_report(spark, root).collect():
        report.setdefault(r["section"], {})[r["label"]] = r["value"]
    tops = {"level": ("degree_level", 10), "sector": ("sector", 10), "institution": ("institution_name", 12),
            "division": ("division", 10), "department": ("department", 15), "modality": ("modality", 10)}
    for section, (col, n) in tops.items():
        counts = Counter(r[col] if r[col] is not None else "N/A" for r in added)
        check_top(report.get(section, {}), counts, n)
    day_of = run_days(spark, added)
    assert report["timeline"] == dict(Counter(iso(day_of[r["run_date"]]) for r in added))
    days = [day_of[r["run_date"]] for r in added if day_of[r["run_date"]]]
    assert report["last_run"]["rows"] == (sum(1 for d in days if d == max(days)) if days else len(added))
