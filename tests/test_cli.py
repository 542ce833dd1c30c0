"""The command line lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

from snaptrail.__main__ import jobs, main


def test_a_job_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["run_summary", f"{data_root}/sf0.001", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["current_rows"] > 0
