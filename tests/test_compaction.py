"""Compacting stored ledgers: the same rows, little storage, readable throughout (invented rows)."""

from __future__ import annotations

import datetime as dt
import os
from snaptrail.sources import ledger_store as store


def versions(path: str) -> list[str]:
    return sorted(d for d in os.listdir(f"{path}/rows") if d.startswith("version="))


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_grace_period_and_versions_of_earlier_runs(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ledger")
    schema = "run_date date, kind string, programme_code long, n long"
    for n in range(3):
        days = [(dt.date(2025, 1, 1 + i), "added", i, n) for i in range(n + 1)] + [(None, "added", 9, n)]
        store.write_partitions(spark.createDataFrame(days, schema), path)
    table = store.read_partitions(spark, path, spark.createDataFrame([], schema).schema)
    want = rows_of(table)
    at_work = table  # planned before the compaction
    assert len(store.replaced_versions(spark, path)) == 2
    assert store.compact(spark, path, table.schema, grace=dt.timedelta(hours=1)) == [] and len(versions(path)) == 3
    assert rows_of(at_work) == want
    monkeypatch.setattr(store, "_own_versions", set())
    assert len(store.compact(spark, path, table.schema)) == 2 and len(versions(path)) == 3
    assert rows_of(store.read_partitions(spark, path, table.schema)) == want
