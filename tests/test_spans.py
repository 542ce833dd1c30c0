"""Sketches of single runs: large numbers within the stated error, and runs that are added or replaced alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from snaptrail.plans import spans


def changes(spark, first: int, last: int, run_date: str):
    return spark.range(first, last).select(
        F.lit("added").alias("kind"), F.lit(None).cast("string").alias("division"), F.lit(run_date).cast("date").alias("run_date"),
        F.col("id").alias("programme_code"))


def test_spans_from_runs_added_one_by_one(spark, tmp_path):
    path = str(tmp_path / "sketches")
    for first, last, day in [(0, 60_000, "2025-01-10"), (50_000, 110_000, "2025-02-10"), (0, 30, "2025-08-01"), (0, 20, "2025-08-01")]:
        spans.add_runs(changes(spark, first, last, day), path)
    found = {(str(r["first_quarter"]), str(r["last_quarter"])): r["programmes_estimate"] for r in spans.changed_in_spans(spark, path).collect()}
    assert found[("2025-07-01", "2025-07-01")] == 20 and len(found) == 3
    assert all(abs(found[("2025-01-01", last)] - 110_000) < 0.05 * 110_000 for last in ("2025-01-01", "2025-07-01"))
