"""Comparison within stored buckets: the same changes as the full diff, without an exchange (all register rows are invented)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from snaptrail.plans.history import diff_history
from snaptrail.plans.snapshots import Landing
from snaptrail.sources import bucketed
from tests.builders import landed_file, record, write_tables


def test_rows_are_moved_once_and_keys_with_many_rows_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "MANY_ROWS", 2)
    many = [record("777", municipality=m) for m in "DCBAE"]
    rows = landed_file("in/b/registro 01-01-25.xlsx", [record("1"), *many]) + landed_file("in/a/registro 01-01-25.xlsx", [*many, record("1"), record("2")])
    land = Landing(spark, write_tables(spark, str(tmp_path), rows))
    firsts = bucketed.first_row_of_keys(land.snapshots().withColumn("files", F.lit("x")), buckets=8)
    found = {(r["programme_code"], r["file_path"][3], r["row_no"], r["municipality"], r["copies"]) for r in firsts.collect()}
    assert found == {(777, "a", 1, "D", 10), (1, "a", 6, "Villa", 2), (2, "a", 7, "Villa", 1)}
    plan = firsts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
