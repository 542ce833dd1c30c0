"""Physical-plan shape of the main jobs: pushdown, no cartesian products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from snaptrail.plans import history, ledgers, pair


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [pair.diff_snapshots, pair.enrich_division, history.diff_history,
                                 ledgers.added_removed_report, ledgers.sort_records,
                                 history.programme_lifecycle])
def test_no_cartesian_product_and_no_python(spark, data_root, job):
    text = plan_text(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_latest_pair_pushes_file_filter_into_the_scan(spark, data_root):
    from snaptrail.plans.snapshots import Landing

    land = Landing(spark, f"{data_root}/sf0.001")
    snaps = land.snapshots(list(land.latest_pair), materialize=False)
    text = plan_text(snaps)
    assert "PushedFilters: [In(file_path" in text or "PushedFilters: [IsNotNull(file_path), In(file_path" in text


def test_ledger_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(ledgers.count_by_division(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<kind:string,division:string>" in text
