"""Snapshots stored ready for comparison: one row for each key, in a table bucketed and sorted by key.

Comparing snapshots needs the rows of a key side by side, and shuffles them for
that at each comparison.  Stored in buckets they are shuffled once, when the
snapshot arrives; every later comparison joins them where they lie.  A key has
one row per snapshot (its first, with the number of its rows), so a key that
holds a large share of the register does not fill its bucket.

A partition belongs to a date and the list of files that the snapshot came from.
If a later file changes the snapshot, it gets a new partition, and readers ask
for the one of the current files.  The index names the complete partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.operators.joins import checked_broadcast
from snaptrail.session import setting, stored
from snaptrail.sources.ledger_store import read_ledger
from snaptrail.spec import REGISTER, RegisterSpec

PARTITION = ["snapshot_date", "files"]
INDEX = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("files", T.StringType())])
#: Buckets are fixed for the life of a table: choose them so that one holds some 100 MB of a few snapshots.
BUCKETS = 64
#: Rows of one key in one snapshot that may meet in a task.
MANY_ROWS = 1000


def repeated_keys(snaps: DataFrame, spec: RegisterSpec = REGISTER) -> DataFrame:
    """Keys with over ``MANY_ROWS`` rows in a snapshot, with the place of the first (``_first``) and their number (``_many``)."""
    rows = snaps.select(*PARTITION, spec.key, *spec.order)
    many = rows.groupBy(*PARTITION, spec.key).agg(F.count("*").alias("_many")).where(F.col("_many") > MANY_ROWS)
    group = [*PARTITION, spec.key, "_many"]
    repeated = rows.join(checked_broadcast(stored(many, "repeated-keys")), [*PARTITION, spec.key])
    return repeated.groupBy(*group).agg(F.min(F.struct(*spec.order)).alias("_first"))


def first_row_of_keys(snaps: DataFrame, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> DataFrame:
    """The first row of every key of a snapshot (columns of ``PARTITION``), and ``copies``: how many rows it has.

    Rows are dealt as the buckets are and moved only once for that.  Of keys with
    many rows the first alone is moved, so none of them fills a task.
    """
    rest = [*spec.order, *(c for c in spec.names if c != spec.key)]
    repeated = stored(repeated_keys(snaps, spec), "first-of-repeated")
    known = snaps.join(checked_broadcast(repeated), [*PARTITION, spec.key], "left")
    kept = known.where(F.col("_many").isNull() | F.struct(*spec.order).eqNullSafe(F.col("_first")))
    firsts = kept.repartition(buckets, spec.key).groupBy(*PARTITION, spec.key).agg(
        F.min(F.struct(*rest)).alias("_row"), F.coalesce(F.max("_many"), F.count("*")).alias("copies"))
    return firsts.select(spec.key, *[F.col("_row")[c].alias(c) for c in rest], "copies", *PARTITION)


def open_table(spark: SparkSession, path: str, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> str:
    """The name under which this session knows the bucketed table at ``path``; a new table is empty."""
    location = f"{path.rstrip('/')}/buckets-{buckets}"
    name = f"snapshot_keys_{hashlib.sha1(location.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        text = [T.StructField("file_path", T.StringType()), T.StructField("row_no", T.LongType())]
        values = [T.StructField(c, t) for c, t in spec.columns if c != spec.key]
        fields = [T.StructField(spec.key, spec.types[spec.key]), *text, *values, T.StructField("copies", T.LongType()), *INDEX.fields]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION)}) "
                  f"CLUSTERED BY (`{spec.key}`) SORTED BY (`{spec.key}`) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    if not stored_snapshots(spark, path).isEmpty():  # other sessions may have added some
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def stored_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Date and files of every snapshot that is stored completely."""
    return read_ledger(spark, f"{path.rstrip('/')}/index", INDEX)


def store_snapshots(snaps: DataFrame, path: str, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> None:
    """Add snapshots (register rows with the columns of ``PARTITION``) to the table at ``path``.

    A write that stopped halfway is not in the index, and the next one replaces its partitions.
    """
    spark = snaps.sparkSession
    name = open_table(spark, path, spec, buckets)
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        # Dealt as the buckets are, each bucket of a snapshot becomes one file.
        first_row_of_keys(snaps, spec, buckets).write.insertInto(name, overwrite=True)
    snaps.select(*PARTITION).distinct().coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/index")


def read_keys(spark: SparkSession, path: str, spec: RegisterSpec = REGISTER, buckets: int = BUCKETS) -> DataFrame:
    """The stored first rows of all snapshots."""
    return spark.table(open_table(spark, path, spec, buckets))
