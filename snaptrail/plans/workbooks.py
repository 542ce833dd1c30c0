"""The scheduled run from downloaded workbooks on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.diff import LACKS
from snaptrail.plans.monitor import load_store, run_monitor, start_ledgers
from snaptrail.plans.pair import SPEC
from snaptrail.plans.snapshots import Landing
from snaptrail.session import stored, work_dir
from snaptrail.sources import archive
from snaptrail.sources.tables import REGISTER_TEXT, SNAPSHOT_FILES
from snaptrail.sources.workbook import decode_sheets

logger = logging.getLogger(__name__)

SHEET = "Programas"
#: Columns without which a workbook does not count as landed.
REQUIRED = ("programme_code", "credits", "registration_date")


def landed_sheets(spark: SparkSession, root: str) -> tuple[Landing, DataFrame]:
    """The readable workbooks as a landing of their own, and a report of all: file_path, problem, lacks."""
    files = spark.read.parquet(f"{root.rstrip('/')}/landed_workbooks.parquet")
    decoded = decode_sheets(files.withColumnRenamed("file_path", "path"), REGISTER_TEXT, SHEET, REQUIRED)
    sheets = stored(decoded, "sheets")
    report = sheets.where("row_no IS NULL").select("file_path", "problem", LACKS)
    readable = report.where("problem IS NULL").select("file_path", LACKS)
    rows = sheets.where("row_no IS NOT NULL").drop("problem", LACKS).join(readable, "file_path")
    manifest = readable.select("file_path", *[F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_FILES.fields[1:]])
    return Landing(spark, root, SPEC, tables={"snapshot_rows": rows, "snapshot_files": manifest}), report


def monitor_workbooks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One scheduled run over downloaded workbooks: decode, archive, diff the two latest dates, merge into the ledgers.

    Workbooks that cannot be read, or lack the sheet or a required column, are
    reported in ``<out>/workbooks`` and in the log; the run goes on without them.
    A watched column that one side's workbook lacks is not compared.
    """
    out = out or work_dir(spark, "workbooks")
    land, report = landed_sheets(spark, root)
    for r in report.where("problem IS NOT NULL").collect():  # one row per unreadable file
        logger.warning("workbook %s gives no rows: %s", r["file_path"], r["problem"])
    report.write.mode("append").parquet(f"{out}/workbooks")
    archive.ingest(spark, land.catalog, land.rows.drop(LACKS), f"{out}/archive", SPEC)
    load_store(spark, start_ledgers(spark, root), f"{out}/ledgers", f"{out}/run_log")
    return run_monitor(spark, land, f"{out}/ledgers", f"{out}/run_log")
