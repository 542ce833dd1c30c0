"""Laws of the snapshot diff on generated snapshots (rows invented by the generator)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snaptrail.operators import diff
from snaptrail.spec import REGISTER

D0, D1 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)

record = st.tuples(
    st.integers(1, 6),                                   # programme code (repeats likely)
    st.sampled_from(["A", "B", "A ", "", None]),         # modality
    st.integers(0, 3),                                   # credits
    st.sampled_from([Decimal("100.00"), Decimal("100.50"), None]),  # tuition
)


def snapshot_rows(spark, recs_by_date):
    rows = []
    for date, recs in recs_by_date.items():
        for i, (code, modality, credits, tuition) in enumerate(recs, start=1):
            vals = {c: None for c in REGISTER.names}
            vals.update(programme_code=code, modality=modality, credits=credits, tuition=tuition, municipality="M",
                        degree_level="Maestría", field_detailed="F")
            rows.append((date, f"f-{date}", i, *[vals[c] for c in REGISTER.names]))
    schema = "snapshot_date date, file_path string, row_no long, " + ", ".join(
        f"{c} {t.simpleString()}" for c, t in REGISTER.columns)
    return spark.createDataFrame(rows, schema)


def pairs(spark, cur, prev):
    return spark.createDataFrame([(cur, prev)], "run_date date, previous_date date")


def kinds(df):
    out = {"added": [], "removed": [], "modified": []}
    for r in df.select("kind", "programme_code", "row_no").collect():
        out[r["kind"]].append((r["programme_code"], r["row_no"]))
    return {k: sorted(v) for k, v in out.items()}


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(record, max_size=8))
def test_self_diff_is_empty(spark, recs):
    snaps = snapshot_rows(spark, {D0: recs, D1: recs})
    assert diff.diff(snaps, pairs(spark, D1, D0)).count() == 0


@SETTINGS
@given(st.lists(record, max_size=8), st.lists(record, max_size=8))
def test_swapping_sides_swaps_added_and_removed(spark, a, b):
    snaps = snapshot_rows(spark, {D0: a, D1: b})
    fwd = kinds(diff.diff(snaps, pairs(spark, D1, D0)))
    back = kinds(diff.diff(snaps, pairs(spark, D0, D1)))
    assert fwd["added"] == back["removed"] and fwd["removed"] == back["added"]
    assert sorted(c for c, _ in fwd["modified"]) == sorted(c for c, _ in back["modified"])


@SETTINGS
@given(st.lists(record, max_size=8), st.lists(record, max_size=8))
def test_kinds_are_disjoint_and_codes_balance(spark, a, b):
    snaps = snapshot_rows(spark, {D0: a, D1: b})
    k = kinds(diff.diff(snaps, pairs(spark, D1, D0)))
    added, removed, modified = ({c for c, _ in k[x]} for x in ("added", "removed", "modified"))
    assert not (added & removed) and not (added & modified) and not (removed & modified)
    prev_codes, cur_codes = {r[0] for r in a}, {r[0] for r in b}
    assert len(prev_codes) + len(added) - len(removed) == len(cur_codes)


def test_result_does_not_depend_on_partitioning(spark, data_root):
    from snaptrail.plans import pair

    root = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(str, pair.enrich_division(spark, root).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
