"""Composite jobs against their parts and against plain-Python counts."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from snaptrail.plans import ledgers
from tests.test_brute_force import check_top, first_field, iso, run_days, table


def test_dashboard_overview(spark, data_root):
    root = f"{data_root}/sf0.01"
    entries = table(data_root, "sf0.01", "ledger_entries")
    changes = table(data_root, "sf0.01", "ledger_changes")
    out = {}
    for r in ledgers.dashboard_overview(spark, root).collect():
        out.setdefault(r["section"], {})[r["label"]] = r["value"]
    kinds = Counter(r["kind"] for r in entries)
    assert out["total"] == {"added": kinds["added"], "removed": kinds["removed"], "modified": len(changes)}
    for section, kind, col, n in [("added_level", "added", "degree_level", 10), ("added_sector", "added", "sector", 10),
                                  ("added_division", "added", "division", 12),
                                  ("removed_level", "removed", "degree_level", 10),
                                  ("removed_department", "removed", "department", 12)]:
        counts = Counter(r[col] if r[col] is not None else "N/A" for r in entries if r["kind"] == kind)
        check_top(out.get(section, {}), counts, n)
    rows = table(data_root, "sf0.01", "snapshot_rows")
    per_version = Counter()
    for r in rows:
        m = re.search(r"([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)", r["file_path"])
        if not m:
            continue
        year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
        try:
            day = dt.date(year, int(m.group(2)), int(m.group(1)))
        except ValueError:
            continue
        v = re.search(r"__([0-9]{6})", r["file_path"])
        per_version[(day, int(v.group(1)) if v else 0)] += 1
    assert out["snapshot"]["latest_rows"] == per_version[max(per_version)]


def test_modified_report(spark, data_root):
    root = f"{data_root}/sf0.01"
    changes = table(data_root, "sf0.01", "ledger_changes")
    out = {}
    for r in ledgers.modified_report(spark, root).collect():
        out.setdefault(r["section"], {})[r["label"]] = r["value"]
    check_top(out["field"], Counter(first_field(r["description"]) for r in changes), 15)
    check_top(out["institution"], Counter(r["institution_name"] or "N/A" for r in changes), 12)
    days = run_days(spark, changes)
    assert out["timeline"] == dict(Counter(iso(days[r["run_date"]]) for r in changes))


def test_historical_analysis_is_its_two_figures(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    got = ledgers.historical_division_analysis(spark, root, out=str(tmp_path / "charts")).collect()
    cmp = {r["division"]: (r["added"], r["removed"]) for r in ledgers.compare_counts_by_division(spark, root).collect()}
    added = {r["division"]: r["value"] for r in got if r["section"] == "added"}
    removed = {r["division"]: r["value"] for r in got if r["section"] == "removed"}
    assert added == {k: v[0] for k, v in cmp.items()} and removed == {k: v[1] for k, v in cmp.items()}
    top = {r["division"]: r["value"] for r in got if r["section"] == "modified_top"}
    assert top == {r["division"]: r["programmes"] for r in ledgers.top_by_distinct(spark, root).collect()}
    assert {p.name for p in (tmp_path / "charts").iterdir()} == {"added_removed", "modified_top"}


def test_fingerprint_run_labels_the_fingerprint_diff(spark, data_root, tmp_path):
    from snaptrail.plans import fingerprint
    from snaptrail.plans.snapshots import Landing

    root = f"{data_root}/sf0.01"
    run = fingerprint.fingerprint_monitor_run(spark, root, out=str(tmp_path / "fp")).collect()
    base = fingerprint.diff_by_fingerprint(spark, root).collect()
    pairs = {}
    for r in table(data_root, "sf0.01", "field_divisions"):
        pairs.setdefault(r["detailed_field"], set()).add(r["division"])
    want = Counter()
    for r in base:
        for division in sorted(pairs.get(r["field_detailed"], {None}), key=str):
            want[(r["kind"], r["file_path"], r["row_no"], division)] += 1
    assert Counter((r["kind"], r["file_path"], r["row_no"], r["division"]) for r in run) == want
    land = Landing(spark, root)
    current = {r[0] for r in land.snapshot(land.latest_pair[0]).select("programme_code").collect()}
    assert all(r["status"] == ("Activo" if r["programme_code"] in current else "Inactivo") for r in run)
    assert {r["run_date"] for r in run} == {land.latest_pair[0]}
