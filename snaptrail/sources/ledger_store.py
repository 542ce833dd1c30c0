"""Ledger storage: Parquet tables partitioned by run date, with a run log.

No transactional table format is assumed.  A write adds new files under a
version of its own and then publishes it: one small file says which version
stands for each run date it wrote.  Readers follow the published versions, so
they see a run date's old or new rows, never a part of them, and a write that
stops halfway changes nothing.  The run log is appended last.

Superseded versions stay readable for those already at work.  ``compact`` stores
the standing rows once and removes the replaced versions that this process wrote
itself; older ones are the folder owner's to remove (``replaced_versions``).  A
ledger has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from snaptrail.operators.joins import checked_broadcast

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ledger", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

PUBLISHED = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("write", T.StringType()),
])

#: Versions that this process wrote: folder of the ledger and version.
_own_versions: set[tuple[str, str]] = set()


def read_ledger(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a ledger with its declared schema; a ledger that does not exist reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def marks_of(spark: SparkSession, path: str) -> DataFrame:
    """Every publication of a run date."""
    return read_ledger(spark, f"{path.rstrip('/')}/published", PUBLISHED)


def published(spark: SparkSession, path: str) -> DataFrame:
    """run_date, version: the version that stands for each run date."""
    return marks_of(spark, path).groupBy("run_date").agg(F.max_by("version", "number").alias("version"))


def write_partitions(df: DataFrame, path: str, dates: list | None = None) -> int:
    """Replace the run dates present in ``df``, or the given ``dates``, in the ledger at ``path``; returns the rows written.

    Other run dates stay.  ``df`` may read the ledger itself: its old files are
    not touched.
    """
    spark, path, version, counted = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex, Observation()
    _own_versions.add((path, version))
    rows = df.observe(counted, F.count(F.lit(1)).alias("rows")).withColumn("version", F.lit(version))
    rows.write.mode("append").partitionBy("version", "run_date").parquet(f"{path}/rows")
    if dates is None:
        written = read_rows(spark, path, df.schema).where(F.col("version") == version)
        dates = [r["run_date"] for r in written.select("run_date").distinct().collect()]  # one row per run
    last = marks_of(spark, path).agg(F.max("number")).first()[0] or 0
    marks = [(d, version, last + 1, dt.datetime.now(), version) for d in dates]
    # Each publication has a folder of its own, so that it can go together with its version.
    spark.createDataFrame(marks, PUBLISHED).coalesce(1).write.mode("append").partitionBy("write").parquet(f"{path}/published")
    return counted.get["rows"]


def read_dates(spark: SparkSession, path: str, schema: T.StructType, dates: list) -> DataFrame:
    """The standing rows of the given run dates; no other run date is read."""
    known = [d for d in dates if d is not None]
    wanted = F.coalesce(F.col("run_date").isin(known), F.lit(None in dates))
    versions = [r["version"] for r in published(spark, path).where(wanted).select("version").distinct().collect()]  # one row per run
    return read_partitions(spark, path, schema, versions).where(wanted)


def replaced_versions(spark: SparkSession, path: str, grace: dt.timedelta = dt.timedelta()) -> list[str]:
    """Versions of which nothing has been standing for at least ``grace``."""
    marks = marks_of(spark, path).where(F.col("published_at") <= F.lit(dt.datetime.now() - grace))
    standing = marks.groupBy("run_date").agg(F.max_by("version", "number").alias("version"))
    gone = marks.select("version").distinct().join(standing, "version", "left_anti")
    return [r["version"] for r in gone.collect()]  # one row per write


def compact(spark: SparkSession, path: str, schema: T.StructType, grace: dt.timedelta = dt.timedelta()) -> list[str]:
    """Store the standing rows as one version and remove what this process wrote and replaced at least ``grace`` ago.

    Returns the replaced versions that it leaves to the owner of the folder.
    Readers find complete contents throughout: the new version is published as a
    whole before anything is removed, and a stop in between leaves only more to
    remove.  A ledger that has one version already is not written again.
    """
    path = path.rstrip("/")
    current = published(spark, path).collect()  # one row per run
    if len({r["version"] for r in current}) > 1:
        rows = read_partitions(spark, path, schema)
        # Ranges split a run date that holds a large share of the rows, and keep the others in one file each.
        write_partitions(rows.repartitionByRange("run_date", *schema.names[:3]), path, [r["run_date"] for r in current])
    left = []
    for version in replaced_versions(spark, path, grace):
        if (path, version) in _own_versions:
            remove_folder(spark, f"{path}/published/write={version}")
            remove_folder(spark, f"{path}/rows/version={version}")
            _own_versions.discard((path, version))
        else:
            left.append(version)
    return left


def remove_folder(spark: SparkSession, folder: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all versions, published or not."""
    return read_ledger(spark, f"{path.rstrip('/')}/rows", T.StructType([*schema.fields, T.StructField("version", T.StringType())]))


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, versions: list[str] | None = None) -> DataFrame:
    """The ledger at ``path`` as last published; empty if nothing was.  ``versions`` names those that need to be read."""
    rows = read_rows(spark, path, schema)
    if versions is not None:
        rows = rows.where(F.col("version").isin(versions))
    # One row per run date.
    current = checked_broadcast(published(spark, path).withColumnsRenamed({"run_date": "_date", "version": "_version"}))
    kept = rows.join(current, (rows["version"] == current["_version"]) & rows["run_date"].eqNullSafe(current["_date"]))
    return kept.select(*schema.names)


def log_run(spark: SparkSession, log_path: str, ledger: str, run_date, status: str, rows: int) -> None:
    """Append one run-log row."""
    row = [(uuid.uuid4().hex, ledger, run_date, status, int(rows), dt.datetime.now())]
    spark.createDataFrame(row, RUN_LOG).coalesce(1).write.mode("append").parquet(log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_ledger(spark, log_path, RUN_LOG)


def completed_dates(spark: SparkSession, log_path: str, ledger: str) -> set:
    """Run dates the log records as completed for ``ledger`` (a small collect)."""
    log = read_run_log(spark, log_path).filter((F.col("ledger") == ledger) & (F.col("status") == "completed"))
    return {r[0] for r in log.select("run_date").distinct().collect()}
