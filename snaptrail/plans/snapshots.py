"""Snapshots as the register stood at each catalogued date.

Snapshot D is the normalized rows of the chosen files (highest version per
folder) dated D.  ``Landing`` bundles the tables of one landing area and
builds snapshot tables for one or many dates; only catalogue-sized results
(dates, file paths) are ever collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.operators.clean import normalize_snapshot
from snaptrail.operators.enrich import distinct_lookup
from snaptrail.operators.joins import broadcast_if_bounded
from snaptrail.session import work_dir
from snaptrail.sources.archive import archived_catalog, read_archive
from snaptrail.sources.catalog import snapshot_catalog
from snaptrail.sources.tables import read_table
from snaptrail.spec import REGISTER, RegisterSpec


class Landing:
    """The landed tables below one folder, with catalogue and snapshot builders.

    With ``archive`` (a folder written by ``sources.archive.ingest``) snapshots
    are read from the typed archive, pruned to the wanted snapshot_date
    partitions, instead of being cleaned again from the landed rows: the way
    to run history jobs over a large register.  ``tables`` gives landed tables
    that do not lie below the folder.
    """

    def __init__(self, spark: SparkSession, root: str, spec: RegisterSpec = REGISTER, archive: str | None = None,
                 as_of=None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.archive = archive
        # Only snapshots dated on or before ``as_of`` exist for this landing (a run as of a past date).
        self.as_of = as_of
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.root, name)

    @property
    def rows(self) -> DataFrame:
        return self.table("snapshot_rows")

    @property
    def files(self) -> DataFrame:
        return self.table("snapshot_files")

    @property
    def catalog(self) -> DataFrame:
        cat = archived_catalog(self.spark, self.archive) if self.archive else snapshot_catalog(self.files)
        if self.as_of is not None:
            cat = cat.filter(F.col("snapshot_date") <= F.lit(self.as_of))
        return cat

    @property
    def lookup_pairs(self) -> DataFrame:
        return distinct_lookup(self.table("field_divisions"))

    @cached_property
    def chosen(self) -> list[tuple]:
        """(snapshot_date, file_path, version) of every chosen file.

        One collect of catalogue rows: one row per landed workbook, the same
        order of size as the file listing Spark's own file index keeps on
        the driver, and never the rows inside the files.
        """
        rows = self.catalog.filter("chosen").select("snapshot_date", "file_path", "version").collect()
        return sorted((r[0], r[1], r[2]) for r in rows)

    @property
    def dates(self) -> list:
        """Catalogued snapshot dates, ascending (every date has a chosen file)."""
        return sorted({d for d, _, _ in self.chosen})

    @property
    def latest_pair(self) -> tuple:
        """(current, previous) dates; previous is None with fewer than two dates."""
        d = self.dates
        if not d:
            return None, None
        return d[-1], (d[-2] if len(d) > 1 else None)

    def pairs(self, dates=None) -> DataFrame:
        """run_date, previous_date for every date with a predecessor (optionally only ``dates``)."""
        d = self.dates
        wanted = None if dates is None else set(dates)
        rows = [(d[i], d[i - 1]) for i in range(1, len(d)) if wanted is None or d[i] in wanted]
        return self.spark.createDataFrame(rows, "run_date date, previous_date date")

    def latest_pairs(self) -> DataFrame:
        cur, prev = self.latest_pair
        schema = "run_date date, previous_date date"
        if prev is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.createDataFrame([(cur, prev)], schema)

    def landed_rows(self, dates=None) -> tuple[DataFrame, int]:
        """Raw rows of the chosen files of ``dates`` (default: all) tagged with snapshot_date and version.

        Returns the rows and the number of files, the proven bound for
        per-file tables.  For given dates the chosen paths (a handful per
        date) reach the Parquet scan as an IN filter.
        """
        wanted = None if dates is None else {d for d in dates if d is not None}
        files = [f for f in self.chosen if wanted is None or f[0] in wanted]
        cat = self.spark.createDataFrame(files, "snapshot_date date, file_path string, version int")
        rows = self.rows
        if wanted is not None:
            rows = rows.filter(F.col("file_path").isin([f[1] for f in files]))
        dim = broadcast_if_bounded(cat.select("file_path", "snapshot_date", "version"), len(files))
        return rows.join(dim, "file_path"), len(files)

    def snapshots(self, dates=None, chosen_only: bool = True, materialize: bool = True,
                  columns: list[str] | None = None) -> DataFrame:
        """Normalized rows with snapshot_date (and version) for the given dates (default: all).

        For a few dates the chosen file paths are collected (bounded by the
        number of folders) and pushed into the Parquet scan as an IN filter.
        With ``materialize`` the cleaned rows are written once below the
        shared work folder and read back, so the several branches of a diff
        scan the cleaned table instead of re-cleaning the landed rows; the
        write also cuts the lineage; jobs that read the rows once turn it off.
        ``columns`` names the register columns to keep beside the date and the
        source order (default: all), so that a job stores and reads only those.
        """
        kept = ["snapshot_date", *self.spec.order, *(columns or [])] if columns is not None else None
        if self.archive:
            arc = read_archive(self.spark, self.archive, self.spec)
            if chosen_only:
                arc = arc.filter("chosen")
            if dates is not None:
                arc = arc.filter(F.col("snapshot_date").isin([d for d in dates if d is not None]))
            return arc.select(*kept) if kept else arc.drop("chosen")
        if chosen_only:
            tagged, bound = self.landed_rows(dates)
        else:
            cat = self.catalog
            if dates is not None:
                cat = cat.filter(F.col("snapshot_date").isin([d for d in dates if d is not None]))
            tagged, bound = self.rows.join(cat.select("file_path", "snapshot_date", "version"), "file_path"), None
        clean = normalize_snapshot(tagged, self.spec, bound)
        if kept:
            clean = clean.select(*kept)
        if not materialize:
            return clean
        path = work_dir(self.spark, "snapshots")
        clean.write.parquet(path)
        return self.spark.read.schema(clean.schema).parquet(path)

    def latest_snapshots(self, columns: list[str] | None = None, materialize: bool = True) -> DataFrame:
        return self.snapshots([d for d in self.latest_pair if d is not None], columns=columns, materialize=materialize)

    def snapshot(self, date, columns: list[str] | None = None) -> DataFrame:
        """One snapshot, for jobs that read it once."""
        return self.snapshots([date] if date is not None else [], columns=columns, materialize=False)
