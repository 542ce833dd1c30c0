"""Exports and stored ledgers read back as computed; the approximate count stays near the exact one."""

from __future__ import annotations

import glob
import json

from snaptrail.plans import ledgers


def test_json_export_keeps_accents_and_csv_has_a_header(spark, data_root, tmp_path):
    out = str(tmp_path / "export")
    recs = ledgers.export_change_records(spark, f"{data_root}/sf0.001", out=out)
    lines = [line for f in sorted(glob.glob(f"{out}/json/part-*")) for line in open(f, encoding="utf-8")]
    assert len(lines) == recs.count() > 0
    text = "".join(lines)
    assert "\\u00" not in text and any(ch in text for ch in "áéíóúñ")
    dates = [json.loads(line)["run_date"] for line in lines]
    assert dates == sorted(dates, reverse=True)
    header = open(sorted(glob.glob(f"{out}/csv/part-*"))[0], encoding="utf-8").readline().strip()
    assert header.startswith("ledger_row,run_date,programme_code")


def test_approximate_distinct_is_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = {r["division"]: r["programmes"] for r in ledgers.distinct_modified_by_division(spark, root).collect()}
    approx = {r["division"]: r["programmes_estimate"] for r in ledgers.approx_distinct_modified(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (5 if v < 100 else 0.05 * v)
