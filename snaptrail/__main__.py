"""Command line: run one job over a tables folder and write its result as Parquet.

    python -m snaptrail diff_history /data/register /data/out/diff_history
    python -m snaptrail --list

Jobs are the public (spark, tables_dir) functions of ``snaptrail.plans``.
Session settings come from the environment (spark-submit or spark-defaults),
with AQE and skew handling switched on.
"""

from __future__ import annotations

import argparse
import sys

from snaptrail.plans import archive, fingerprint, history, ledgers, monitor, pair, spans, workbooks
from snaptrail.session import build_session

MODULES = [pair, history, ledgers, monitor, fingerprint, archive, workbooks, spans]


def jobs() -> dict:
    """Job name to function: every public function of the plan modules taking (spark, tables_dir)."""
    out = {}
    for m in MODULES:
        for name in dir(m):
            f = getattr(m, name)
            code = getattr(f, "__code__", None)
            returns = getattr(f, "__annotations__", {}).get("return")
            if (callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == m.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "root") and returns == "DataFrame"):
                out.setdefault(name, f)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snaptrail", description="Run a snapshot change-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding snapshot_rows.parquet, snapshot_files.parquet, ...")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    spark = build_session(args.master)
    table[args.job](spark, args.tables).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
