"""Diffs that fetch only the rows of changed keys: the same changes, and unchanged rows stay where they are (all register rows are invented)."""

from __future__ import annotations

import random

from snaptrail.operators import diff, fingerprint
from snaptrail.plans.snapshots import Landing
from tests.builders import landed_file, record, write_tables
from tests.test_digest import monthly_files


def landing(spark, tmp_path) -> Landing:
    rows = monthly_files(4, random.Random(11))
    # Codes with several rows: some come and go, some only change the order of their rows.
    rows += landed_file("in/s/registro 01-02-25.xlsx", [record("777", municipality=m) for m in "ABC"] + [record("778", "A"), record("778", "B")])
    rows += landed_file("in/s/registro 01-03-25.xlsx", [record("778", "B"), record("778", "A"), record("779", municipality=None)])
    rows += landed_file("in/s/registro 01-04-25.xlsx", [record("778", "B"), record("779", municipality="")])
    return Landing(spark, write_tables(spark, str(tmp_path), rows))


def test_fingerprints_compare_only_keys_that_changed(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), [r for m in (1, 2, 3) for r in landed_file(
        f"in/s/registro 01-0{m}-25.xlsx",
        [record(str(code), tuition=str(m), credits=str(30 + m * (code == 7))) for code in range(1, 101)] + [record("8", credits=str(40 + m // 3))])])
    land = Landing(spark, root)
    snaps, pairs = land.snapshots(), land.pairs()
    keys = fingerprint.keys_of_changed_fingerprints(snaps, pairs)
    assert sorted((r["run_date"].month, r["programme_code"]) for r in keys.collect()) == [(2, 7), (3, 7), (3, 8)]
    changes = fingerprint.fingerprint_changes(snaps, pairs).select("kind", "programme_code", "credits", "credits_new")
    assert sorted(map(tuple, changes.collect())) == [("modified", 7, 31, 32), ("modified", 7, 32, 33), ("modified", 8, 40, 30)]
