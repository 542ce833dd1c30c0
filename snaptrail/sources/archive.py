"""Typed snapshot archive: every catalogued workbook's cleaned rows, one partition per workbook.

Ingest is idempotent and restartable: only files that the archive index does
not list are written, each to a partition of its own below its date, version
and folder, and the index is appended after the data.  A stop between the two leaves
partitions that the next run writes again with identical content.  Stored files
are never rewritten, so they stay when their workbooks are no longer landed.
``chosen`` is not stored: it is derived from the index when the archive is
read, because a later download can supersede a stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.operators.clean import normalize_flagged, rejected_flagged, with_footer_flag
from snaptrail.operators.joins import broadcast_if_bounded, checked_broadcast
from snaptrail.session import setting, small_reads
from snaptrail.sources.ledger_store import read_ledger
from snaptrail.spec import REGISTER, RegisterSpec

INDEX = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"data": f"{root}/rows", "quarantine": f"{root}/quarantine", "index": f"{root}/index"}


def read_index(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, _paths(root)["index"], INDEX)


PARTITION = ("snapshot_date", "version", "folder")
#: Two names can give the same date, version and folder; the file keeps their partitions apart.
FILE = "file_id"


def ingest(spark: SparkSession, catalog: DataFrame, rows: DataFrame, root: str, spec: RegisterSpec = REGISTER) -> int:
    """Archive the cleaned rows (and quarantine the rejected rows) of every new catalogued file.

    Returns the number of files newly indexed.
    """
    p = _paths(root)
    new_files = catalog.select(*INDEX.names).join(read_index(spark, root).select("file_path"), "file_path", "left_anti")
    n_files = new_files.count()
    if not n_files:
        return 0
    parts = new_files.select("file_path", *PARTITION, F.sha1("file_path").alias(FILE))
    tagged = rows.join(broadcast_if_bounded(parts, n_files), "file_path")
    flagged = with_footer_flag(tagged, spec.footer_rows, n_files)
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), small_reads(spark):
        for part, path in ((normalize_flagged(flagged, spec), p["data"]), (rejected_flagged(flagged, spec), p["quarantine"])):
            part.write.mode("overwrite").partitionBy(*PARTITION, FILE).parquet(path)
    new_files.coalesce(1).write.mode("append").parquet(p["index"])
    return n_files


def read_data(spark: SparkSession, root: str, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The stored rows of all files."""
    text = [T.StructField("file_path", T.StringType()), T.StructField("row_no", T.LongType())]
    parts = [f for f in INDEX.fields if f.name in PARTITION]
    schema = T.StructType([*text, *(T.StructField(c, t) for c, t in spec.columns), *parts])
    return read_ledger(spark, _paths(root)["data"], schema.add(FILE, T.StringType())).drop(FILE)


def read_archive(spark: SparkSession, root: str, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Archived rows with snapshot_date, version and chosen (highest version per folder and date)."""
    index = read_index(spark, root)
    w = Window.partitionBy("folder", "snapshot_date")
    chosen = index.select("file_path", (F.col("version") == F.max("version").over(w)).alias("chosen"))
    data = read_data(spark, root, spec)
    cols = ["snapshot_date", "version", "chosen", *spec.order, *spec.names]
    return data.join(checked_broadcast(chosen), "file_path").select(*cols)


def archived_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue of the archived files (same columns as the landing catalogue)."""
    index = read_index(spark, root)
    w = Window.partitionBy("folder", "snapshot_date")
    return index.select("file_path", "folder", "snapshot_date", "version", "landed_at",
                        (F.col("version") == F.max("version").over(w)).alias("chosen"))


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """file_path, folder, snapshot_date, version, stored_rows of every archived file."""
    index = read_index(spark, root)
    counts = read_data(spark, root).groupBy("file_path").agg(F.count(F.lit(1)).alias("stored_rows"))
    out = index.join(counts, "file_path", "left")
    return out.select("file_path", "folder", "snapshot_date", "version",
                      F.coalesce("stored_rows", F.lit(0).cast("bigint")).alias("stored_rows"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["quarantine"]).drop(FILE)
