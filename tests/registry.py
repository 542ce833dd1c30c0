"""Jobs by name: every public (spark, tables_dir) function of the plan modules."""

from __future__ import annotations

from snaptrail.plans import fingerprint, history, ledgers, pair, spans, views, workbooks

MODULES = [pair, history, ledgers, fingerprint, workbooks, spans, views]


def _collect() -> dict:
    out = {}
    for m in MODULES:
        for name in dir(m):
            f = getattr(m, name)
            if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == m.__name__:
                out.setdefault(name, f)
    return out


QUERIES = _collect()
