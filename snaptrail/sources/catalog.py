"""Catalogue of landed workbooks, dated from their file names.

A workbook ``<folder>/registro dd-mm-yy[__HHMMSS].xlsx`` holds the register of
one folder (region) at date 20yy-mm-dd; a ``__HHMMSS`` suffix marks a later
download of the same date, which supersedes the earlier one.  The catalogue is
one row per distinct file, so it is small (it grows with the number of files,
not with their rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.parse import _ymd

# Base name of a dated workbook: stem, day-month-two-digit-year, optional time suffix.
DATED_NAME = r"^{stem} ([0-9]{{2}})-([0-9]{{2}})-([0-9]{{2}})(__([0-9]{{6}}))?\.xlsx$"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def dated_files(files: DataFrame, stem: str = "registro") -> DataFrame:
    """``files`` with a valid dated name, with their folder, snapshot_date and version."""
    pattern = DATED_NAME.format(stem=stem)
    name = base_name(F.col("file_path"))
    date = _ymd(F.regexp_extract(name, pattern, 3).cast("int") + 2000, F.regexp_extract(name, pattern, 2), F.regexp_extract(name, pattern, 1))
    dated = files.filter(name.rlike(pattern)).withColumn("snapshot_date", date).filter(F.col("snapshot_date").isNotNull())
    version = F.coalesce(F.regexp_extract(name, pattern, 5).try_cast("int"), F.lit(0))
    return dated.withColumn("version", version).withColumn("folder", folder_of(F.col("file_path")))


def snapshot_catalog(files: DataFrame, stem: str = "registro") -> DataFrame:
    """file_path, folder, snapshot_date, version, landed_at, chosen.

    Repeated manifest entries collapse to one row with the earliest
    ``landed_at``; undated names and impossible dates are left out; ``chosen``
    marks the highest version of each (folder, snapshot_date).
    """
    dated = dated_files(files.groupBy("file_path").agg(F.min("landed_at").alias("landed_at")), stem)
    w = Window.partitionBy("folder", "snapshot_date")
    return dated.select(
        "file_path",
        "folder",
        "snapshot_date",
        "version",
        "landed_at",
        (F.col("version") == F.max("version").over(w)).alias("chosen"),
    )


def previous_snapshot(catalog: DataFrame) -> DataFrame:
    """snapshot_date, previous_date: the latest catalogued date strictly before each date."""
    dates = catalog.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    # One row per distinct date: the window runs over a table of dates only.
    return dates.select("snapshot_date", F.lag("snapshot_date").over(w).alias("previous_date"))


def late_files(catalog: DataFrame) -> DataFrame:
    """Files that landed after a file of a later snapshot date in the same folder.

    overtaken_by = the latest snapshot_date in the folder among files that
    landed strictly before the late file.
    """
    # Files landing at the same instant are not "strictly earlier", so the
    # running maximum is taken over earlier distinct landing instants.
    seen = catalog.select("file_path", "folder", "snapshot_date", "landed_at")
    earlier = (
        catalog.groupBy("folder", "landed_at")
        .agg(F.max("snapshot_date").alias("_d"))
        .withColumn(
            "_before",
            F.max("_d").over(
                Window.partitionBy("folder").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("folder", "landed_at", "_before")
    )
    out = seen.join(earlier, ["folder", "landed_at"]).filter(F.col("_before") > F.col("snapshot_date"))
    return out.select("file_path", "folder", "snapshot_date", "landed_at", F.col("_before").alias("overtaken_by"))


def dated_path(path: Column) -> tuple[Column, Column]:
    """(date, version) from a path containing dd-mm-yy or dd-mm-yyyy and an optional __HHMMSS."""
    pattern = r"([0-9]{2})-([0-9]{2})-([0-9]{2}(?:[0-9]{2})?)"
    y = F.regexp_extract(path, pattern, 3)
    year = F.when(F.length(y) == 2, y.cast("int") + 2000).otherwise(y.cast("int"))
    date = F.when(
        path.rlike(pattern),
        _ymd(year, F.regexp_extract(path, pattern, 2), F.regexp_extract(path, pattern, 1)),
    )
    version = F.coalesce(F.regexp_extract(path, r"__([0-9]{6})", 1).try_cast("int"), F.lit(0))
    return date, version


def snapshot_timeline(rows: DataFrame) -> DataFrame:
    """Raw rows per (snapshot_date, version) of dated files, footers included."""
    per_file = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    date, version = dated_path(F.col("file_path"))
    return (
        per_file.select(date.alias("snapshot_date"), version.alias("version"), "n")
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "version")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("raw_rows"))
    )
