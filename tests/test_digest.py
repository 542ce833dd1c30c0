"""Digest comparison: the same changes as the full diff, from few rows (all register rows are invented)."""

from __future__ import annotations

import random

from snaptrail.operators import diff, digest
from snaptrail.plans.history import diff_history
from snaptrail.plans.snapshots import Landing
from snaptrail.sources import archive
from tests.builders import landed_file, record, write_tables


def as_rows(df):
    return sorted(map(str, df.select(*diff.change_columns()).collect()))


def monthly_files(months: int, rng: random.Random) -> list[tuple]:
    """A register that changes little: new and lost codes, repeated codes in another order, missing values."""
    state = {code: record(str(code), tuition=rng.choice(["100", None])) for code in range(300)}
    rows = []
    for month in range(1, months + 1):
        for _ in range(3):
            state.pop(rng.choice(list(state)))
            state[rng.randrange(300, 400)] = record(str(rng.randrange(300, 400)))
            changed = rng.choice(list(state))
            state[changed] = state[changed] | {"tuition": rng.choice([None, "", "7"]), "modality": rng.choice([None, "", "B"])}
        sites = [record("999", municipality=m) for m in "XYZ"]
        rng.shuffle(sites)
        rows += landed_file(f"in/r/registro 01-{month:02}-25.xlsx", [*state.values(), *sites])
    return rows


def test_same_changes_from_the_rows_of_differing_buckets(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), monthly_files(5, random.Random(7)))
    land = Landing(spark, root)
    snaps, pairs = land.snapshots(), land.pairs()
    sums = digest.snapshot_digests(snaps)
    assert as_rows(digest.diff_by_digest(snaps, pairs, sums)) == as_rows(diff.diff(snaps, pairs))
    compared = digest.rows_to_compare(snaps, digest.differing_buckets(sums, pairs), "programme_code")
    assert 0 < compared.count() < snaps.count() / 5


def test_equal_snapshots_compare_nothing(spark, tmp_path):
    same = [record(str(i)) for i in range(50)]
    root = write_tables(spark, str(tmp_path), landed_file("in/r/registro 01-01-25.xlsx", same)
                        + landed_file("in/r/registro 01-02-25.xlsx", same[::-1]))
    land = Landing(spark, root)
    assert digest.differing_buckets(digest.snapshot_digests(land.snapshots()), land.pairs()).count() == 0


def test_two_names_of_one_moment_keep_their_rows(spark, tmp_path):
    """A download at midnight has the same date and version as one without a time."""
    out = str(tmp_path / "archive")
    for i, name in enumerate(["registro 01-01-25.xlsx", "registro 01-01-25__000000.xlsx"]):
        root = write_tables(spark, str(tmp_path), landed_file(f"in/r/{name}", [record(str(i)), record("9")]))
        land = Landing(spark, root)
        archive.ingest(spark, land.catalog, land.rows, out)
    stored = {r["file_path"]: r["stored_rows"] for r in archive.archive_index(spark, out).collect()}
    assert stored == {"in/r/registro 01-01-25.xlsx": 2, "in/r/registro 01-01-25__000000.xlsx": 2}
