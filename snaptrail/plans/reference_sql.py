"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file in this folder is named for the query it states and
runs over views named after the tables.  Files starting with ``_`` hold
shared definitions that a query file includes with a line ``-- @<name>``
(``_snapshots.sql``: catalogue, cleaned snapshots and change sets;
``_ledgers.sql``: ledgers with parsed run dates).
Tests compare each query's Spark result with DuckDB's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, with the shared snapshot definitions expanded."""
    shared = {p.stem[1:]: p.read_text() for p in HERE.glob("_*.sql")}
    out = {}
    for p in sorted(HERE.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        text = p.read_text()
        for name, body in shared.items():
            text = text.replace(f"-- @{name}", body)
        out[p.stem] = text
    return out
