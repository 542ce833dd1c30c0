"""Session helpers: recommended settings and the shared work folder.

Jobs that write (archives, ledgers, staged batches, run logs) write below the
folder the cluster names in ``spark.checkpoint.dir``; it must be shared
storage that every executor and the driver can reach.  Only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: AQE re-plans joins at runtime (small shuffled
# sides become broadcasts, skewed partitions are split) and coalesces tiny
# shuffle partitions.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: See ``small_reads``.
READ_BYTES = "8m"


def build_session(master: str | None = None, app: str = "snaptrail", **conf: str) -> SparkSession:
    """A session with the recommended settings (for command-line use)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def small_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task of the jobs inside read at most ``READ_BYTES``, for jobs that sort what they read.

    Register rows take some thirty times their compressed size in memory.  Tasks
    this small sort them there; with larger ones sorts go to disk once tables grow.
    """
    return setting(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local tests only)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for snaptrail jobs")
        base = tempfile.mkdtemp(prefix="snaptrail-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one job's outputs."""
    return f"{checkpoint_root(spark)}/snaptrail/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Several readers then share one computation, and a lost executor costs one
    stage, not the whole job.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
