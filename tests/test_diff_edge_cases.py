"""The change set of a hand-built snapshot pair whose outcomes are derived by hand."""

from __future__ import annotations

import pytest

from snaptrail.plans import fingerprint, pair
from tests.builders import landed_file, record, write_tables

PREV = "in/r1/registro 20-08-25.xlsx"
CUR = "in/r1/registro 27-08-25.xlsx"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    prev = [
        record("1"), record("3"), record("4"), record("5"), record("6", credits=None),
        record("7", modality=None), record("8", tuition=None), record("9"), record("10"),
    ]
    cur = [
        record("1", tuition="100.0"), record("2"), record("2"), record("4", modality="B", credits="32"),
        record("5", modality="A "), record("6", credits="0"), record("7", modality=""), record("8"),
        record(" 9 "), record("9.0", modality="B"), record("10", programme_name="Otro nombre"), record("n/a"),
    ]
    rows = landed_file(PREV, prev) + landed_file(CUR, cur)
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), rows)


def by_kind(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["kind"], []).append(r)
    return out


def test_kinds_and_counts(spark, root):
    kinds = by_kind(pair.diff_snapshots(spark, root))
    assert sorted(r["programme_code"] for r in kinds["added"]) == [2, 2]
    assert [r["programme_code"] for r in kinds["removed"]] == [3]
    assert sorted(r["programme_code"] for r in kinds["modified"]) == [4, 5, 8]
    assert {r["status"] for r in kinds["removed"]} == {"Inactivo"}
    assert {r["status"] for r in kinds["added"] + kinds["modified"]} == {"Activo"}


def test_descriptions(spark, root):
    desc = {r["programme_code"]: r["description"] for r in pair.describe_changes(spark, root).collect()}
    assert desc[4] == "modality: A → B | credits: 30 → 32"
    assert desc[5] == "Cambio en otros campos"
    assert desc[8] == "tuition: nan → 100"


def test_modified_keeps_previous_watched_values(spark, root):
    rows = {r["programme_code"]: r for r in pair.modified_rows(spark, root).collect()}
    assert rows[4]["modality_prev"] == "A" and rows[4]["credits_prev"] == 30
    assert rows[8]["tuition_prev"] is None


def test_bad_key_and_footer_rows_are_quarantined(spark, root):
    rej = {(r["file_path"], r["reason"]) for r in pair.rejected_snapshot_rows(spark, root).collect()}
    assert (CUR, "bad_key") in rej
    reasons = [r["reason"] for r in pair.rejected_snapshot_rows(spark, root).collect()]
    assert reasons.count("footer") == 4 and reasons.count("bad_key") == 1


def test_duplicate_audit_counts_rows_of_repeated_shared_codes(spark, root):
    audit = {r["side"]: (r["duplicate_rows"], r["duplicate_codes"]) for r in pair.duplicate_key_audit(spark, root).collect()}
    assert audit == {"current": (2, 1), "previous": (0, 0)}


def test_run_summary(spark, root):
    s = pair.run_summary(spark, root).collect()[0]
    assert (s["current_rows"], s["previous_rows"]) == (11, 9)
    assert (s["added"], s["removed"], s["modified"]) == (2, 1, 3)


def test_fingerprint_mode_sees_only_the_credit_change(spark, root):
    kinds = by_kind(fingerprint.diff_by_fingerprint(spark, root))
    assert [(r["programme_code"], r["credits_new"], r["credits_old"]) for r in kinds["modified"]] == [(4, 32, 30)]
    assert sorted(r["programme_code"] for r in kinds["added"]) == [2, 2]
    assert [r["programme_code"] for r in kinds["removed"]] == [3]


def test_enrichment_defaults_unmatched_fields(spark, root):
    rows = pair.enrich_division(spark, root).collect()
    assert {r["division"] for r in rows} == {"División A"}
