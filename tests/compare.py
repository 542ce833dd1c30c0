"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["snapshot_rows", "snapshot_files", "field_divisions", "ledger_entries", "ledger_changes"]


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of(records) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in records]
    return sorted(out, key=repr)


def duck_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in idx) for r in data])


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def diff_report(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nsql-only {len(list((cb - ca).elements()))}: {only_b}"
