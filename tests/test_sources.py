"""Reading a ledger that does not exist yet, and resolving a column by name tokens."""

from __future__ import annotations

from snaptrail.operators.clean import project_columns, resolve_column
from snaptrail.sources.ledger_store import read_ledger
from snaptrail.sources.tables import LEDGER_ENTRIES


def test_missing_ledger_reads_as_empty_with_its_columns(spark, tmp_path):
    df = read_ledger(spark, str(tmp_path / "not-yet-written"), LEDGER_ENTRIES)
    assert df.count() == 0 and df.schema == LEDGER_ENTRIES


def test_resolve_column_by_tokens(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id long, municipality string, municipality_prev string")
    got = resolve_column(df, ["MUNICIP", "PREV"], "id").collect()
    assert [(r["resolved_name"], r["value"]) for r in got] == [("municipality_prev", "b")]
    assert resolve_column(df, ["DIVISION"], "id").count() == 0


def test_lenient_projection_skips_absent_columns(spark):
    df = spark.createDataFrame([(1, "x")], "a long, c string")
    assert project_columns(df, ["c", "b", "a"]).columns == ["c", "a"]
