"""The monitor as a stream over the landing manifest.

Removal is an absence, so only whole snapshots can be compared.  The stream
consumes manifest entries (one per landed workbook) in two steps:

1. Spark's state store keeps, for each folder and date, the files that stand
   for it.  Repeated entries and superseded versions end here; only a changed
   choice goes on.
2. Each micro-batch of changed choices restates the runs that they touch: those
   of their dates and those of the dates that follow.  It reads the choices of
   these dates and their predecessors, computes the enriched change sets, and
   writes them as a new *epoch* of each run date, together with the run date's
   ledger rows and report totals.

A ledger row's identity includes its run date, so a run's rows and totals live
under its own date, and restating a run replaces exactly its own contribution.
The earlier ledgers are epoch -1 of their run dates.

Everything is read as the latest epoch of every run date, so superseded rows
never show and nothing is deleted or overwritten.  A micro-batch that is replayed
after a failure writes the same (run_date, epoch) partitions with the same rows,
and the Structured Streaming checkpoint makes a restarted stream continue after
the last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from snaptrail.operators import diff, enrich
from snaptrail.operators.changed_keys import diff_changed
from snaptrail.operators.clean import normalize_snapshot
from snaptrail.operators.joins import broadcast_if_bounded, checked_broadcast
from snaptrail.operators.totals import TOTALS, ledger_totals
from snaptrail.plans.monitor import LEDGER_COLUMNS, LEDGER_SCHEMA, dedup, merge
from snaptrail.session import setting, small_reads
from snaptrail.sources.catalog import dated_files
from snaptrail.sources.ledger_store import read_ledger
from snaptrail.sources.tables import SNAPSHOT_FILES
from snaptrail.spec import REGISTER, RegisterSpec

STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
PARTITION_MODE = "spark.sql.sources.partitionOverwriteMode"
#: The files that stand for a folder and date from an epoch on.
CHOICE = T.StructType([T.StructField("folder", T.StringType()), T.StructField("snapshot_date", T.DateType()),
                       T.StructField("version", T.IntegerType()), T.StructField("files", T.ArrayType(T.StringType()))])
START = -1


def _paths(out: str) -> dict[str, str]:
    return {name: f"{out.rstrip('/')}/{name}" for name in ("choices", "changes", "epochs", "ledgers", "totals", "snapshots")}


class ChosenFiles(StatefulProcessor):
    """Keeps the highest version of one folder and date, and passes it on when it changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("chosen", "version int, files array<string>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        version, files = self.kept.get() if self.kept.exists() else (-1, [])
        known = (version, set(files))
        version, files = known
        for batch in rows:
            for path, number in zip(batch["file_path"], batch["version"], strict=True):
                if number > version:
                    version, files = int(number), {path}
                elif number == version:
                    files = files | {path}
        if (version, files) != known:
            self.kept.update((version, sorted(files)))
            yield pd.DataFrame({"folder": [key[0]], "snapshot_date": [key[1]], "version": [version], "files": [sorted(files)]})

    def close(self) -> None:
        pass


EPOCH = T.StructField("epoch", T.LongType())
EPOCHS = T.StructType([T.StructField("run_date", T.DateType()), EPOCH])


def change_schema(spec: RegisterSpec) -> T.StructType:
    """The stored change sets; a stream that has not found any change yet reads as empty."""
    types = {**spec.types, **{spec.prev(c): spec.types[c] for c in spec.watched}, "run_date": T.DateType(),
             "row_no": T.LongType(), "lookup_row": T.LongType()}
    names = [*diff.change_columns(spec), "division", "lookup_row"]
    return T.StructType([*(T.StructField(c, types.get(c, T.StringType())) for c in names), EPOCH])


def latest_epochs(spark: SparkSession, out: str) -> DataFrame:
    """run_date, epoch: the epoch that stands for each restated run date."""
    return read_ledger(spark, _paths(out)["epochs"], EPOCHS).groupBy("run_date").agg(F.max("epoch").alias("epoch"))


def write_epoch(df: DataFrame, path: str, date: str = "run_date") -> None:
    """Write the epoch's partitions; a replayed batch writes its own ones again."""
    with setting(df.sparkSession, PARTITION_MODE, "dynamic"):
        df.write.mode("overwrite").partitionBy(date, "epoch").parquet(path)


def mark(spark: SparkSession, out: str, run_dates: list, epoch: int) -> None:
    """Publish an epoch of the given run dates."""
    spark.createDataFrame([(d, epoch) for d in run_dates], EPOCHS).coalesce(1).write.mode("append").parquet(_paths(out)["epochs"])


def load_start(spark: SparkSession, out: str, ledgers: DataFrame) -> None:
    """Store the earlier ledgers and their totals, once."""
    p = _paths(out)
    if read_ledger(spark, p["epochs"], EPOCHS).where(F.col("epoch") == START).isEmpty():
        write_epoch(dedup(ledgers).select(*LEDGER_COLUMNS).withColumn("epoch", F.lit(START)), p["ledgers"])
        start = read_epoch(spark, p["ledgers"], LEDGER_SCHEMA, START)
        write_epoch(ledger_totals(start).withColumn("epoch", F.lit(START)), p["totals"])
        dates = [r["run_date"] for r in start.select("run_date").distinct().collect()]  # one row per run
        mark(spark, out, dates or [None], START)


def read_epoch(spark: SparkSession, path: str, schema: T.StructType, epoch: int) -> DataFrame:
    return read_ledger(spark, path, T.StructType([*schema.fields, EPOCH])).where(F.col("epoch") == epoch).drop("epoch")


def restate(spark: SparkSession, files: dict, pairs: list[tuple], rows: DataFrame, lookup_pairs: DataFrame,
            spec: RegisterSpec, staging: str) -> DataFrame:
    """Enriched change rows of ``pairs`` (run date, previous date), from the ``files`` of each date.

    The cleaned snapshots are written to ``staging`` once and read back, so the
    branches of the diff do not clean the landed rows again.
    """
    chosen = [(path, date, version) for date, found in files.items() for path, version in found]
    dim = broadcast_if_bounded(spark.createDataFrame(chosen, "file_path string, snapshot_date date, version int"), len(chosen))
    tagged = rows.filter(F.col("file_path").isin([c[0] for c in chosen])).join(dim, "file_path")
    snaps = normalize_snapshot(tagged, spec, len(chosen))
    snaps.write.parquet(staging)
    snaps = spark.read.schema(snaps.schema).parquet(staging)
    return enrich.enrich(diff_changed(snaps, spark.createDataFrame(pairs, "run_date date, previous_date date"), spec), lookup_pairs, spec)


def process_batch(spark: SparkSession, choices: DataFrame, epoch: int, rows: DataFrame, lookup_pairs: DataFrame,
                  out: str, spec: RegisterSpec = REGISTER) -> list:
    """Absorb one micro-batch of changed choices; returns the run dates restated."""
    p = _paths(out)
    write_epoch(choices.withColumn("epoch", F.lit(epoch)), p["choices"], "snapshot_date")
    known = spark.read.schema(T.StructType([*CHOICE.fields, EPOCH])).parquet(p["choices"])
    # One row per snapshot date.
    latest = dict(known.groupBy("snapshot_date").agg(F.max("epoch")).collect())
    dates = sorted(latest)
    pairs = [(cur, prev) for prev, cur in zip(dates, dates[1:]) if epoch in (latest[cur], latest[prev])]
    if not pairs:
        return []
    touched = known.where(F.col("snapshot_date").isin(list({d for pair in pairs for d in pair})))
    standing = touched.groupBy("snapshot_date", "folder").agg(F.max_by(F.struct("version", "files"), "epoch").alias("c"))
    files: dict = {}
    for r in standing.select("snapshot_date", "c.*").collect():  # one row per folder and touched date
        files.setdefault(r["snapshot_date"], []).extend((path, r["version"]) for path in r["files"])

    # A new staging folder per attempt: a replayed batch never overwrites an earlier attempt's files.
    staging = f"{p['snapshots']}/{epoch}-{uuid.uuid4().hex[:12]}"
    restated = restate(spark, files, pairs, rows, lookup_pairs, spec, staging)
    write_epoch(restated.select(*diff.change_columns(spec), "division", "lookup_row").withColumn("epoch", F.lit(epoch)), p["changes"])
    run_dates = [cur for cur, _ in pairs]
    # The start rows of these run dates, then the changes; the last row of an identity wins.
    start = read_epoch(spark, p["ledgers"], LEDGER_SCHEMA, START).where(F.col("run_date").isin(run_dates))
    changes = read_ledger(spark, p["changes"], change_schema(spec)).where(F.col("epoch") == epoch)
    ledger = merge(start, changes.select(*LEDGER_COLUMNS, "file_path", "row_no", "lookup_row")).select(*LEDGER_COLUMNS)
    write_epoch(ledger.withColumn("epoch", F.lit(epoch)), p["ledgers"])
    write_epoch(ledger_totals(read_epoch(spark, p["ledgers"], LEDGER_SCHEMA, epoch)).withColumn("epoch", F.lit(epoch)), p["totals"])
    mark(spark, out, run_dates, epoch)
    return run_dates


def start(spark: SparkSession, manifest_path: str, rows: DataFrame, lookup_pairs: DataFrame, out: str,
          checkpoint: str, spec: RegisterSpec = REGISTER, files_per_batch: int = 1,
          start_ledgers: DataFrame | None = None) -> StreamingQuery:
    """Start the stream over manifest files under ``manifest_path`` and process what is available."""
    with small_reads(spark):
        load_start(spark, out, spark.createDataFrame([], LEDGER_SCHEMA) if start_ledgers is None else start_ledgers)
    manifests = spark.readStream.schema(SNAPSHOT_FILES).option("maxFilesPerTrigger", files_per_batch).parquet(manifest_path)
    entries = dated_files(manifests).select("folder", "snapshot_date", "file_path", "version")
    choices = entries.groupBy("folder", "snapshot_date").transformWithStateInPandas(ChosenFiles(), CHOICE, "Update", "None")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with small_reads(spark):
            process_batch(spark, batch, batch_id, rows, lookup_pairs, out, spec)

    with setting(spark, *STATE_STORE):
        return (choices.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def current(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    """The latest epoch of every run date of a stored table."""
    # One row per run date.
    epochs = checked_broadcast(latest_epochs(spark, out).withColumnsRenamed({"run_date": "_date", "epoch": "_epoch"}))
    rows = read_ledger(spark, _paths(out)[table], schema)
    return rows.join(epochs, F.col("run_date").eqNullSafe(F.col("_date")) & (F.col("epoch") == F.col("_epoch")), "left_semi")


def current_changes(spark: SparkSession, out: str, spec: RegisterSpec = REGISTER) -> DataFrame:
    """The change set of every run date as it stands; empty before the first change."""
    return current(spark, out, "changes", change_schema(spec)).select(*diff.change_columns(spec), "division")


def current_ledgers(spark: SparkSession, out: str) -> DataFrame:
    """The ledgers after the stream: the earlier ones, and the rows of every run as it stands."""
    return current(spark, out, "ledgers", T.StructType([*LEDGER_SCHEMA.fields, EPOCH])).select(*LEDGER_COLUMNS)


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals behind the report pages as they stand (see ``operators.totals``)."""
    return current(spark, out, "totals", T.StructType([*TOTALS.fields, EPOCH])).select(*TOTALS.names)


def run_monitor_stream(spark: SparkSession, manifest_path: str, rows: DataFrame, lookup_pairs: DataFrame, out: str,
                       checkpoint: str, spec: RegisterSpec = REGISTER, files_per_batch: int = 1,
                       start_ledgers: DataFrame | None = None) -> DataFrame:
    """Consume every available manifest file, then return the current change sets."""
    q = start(spark, manifest_path, rows, lookup_pairs, out, checkpoint, spec, files_per_batch, start_ledgers)
    q.awaitTermination()
    return current_changes(spark, out, spec)
