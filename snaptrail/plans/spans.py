"""Distinct programmes over spans of time, from one small sketch per run, kind and division.

Distinct counts of runs cannot be added up, but their sketches can be merged: any
span is answered from the sketches of its runs, without the changes themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.operators.clean import fill_defaults
from snaptrail.operators.joins import checked_broadcast
from snaptrail.plans.history import enriched_history, history_inputs
from snaptrail.plans.monitor import merge, start_ledgers
from snaptrail.plans.pair import SPEC, WATCHED
from snaptrail.session import stored, work_dir
from snaptrail.sources import ledger_store as store

#: Sketches keep up to 2^14 hashed codes: exact below, then within 2.5 % of the number in 99.7 % of cases.
SKETCH_BITS = 14
SKETCHES = T.StructType([T.StructField("kind", T.StringType()), T.StructField("division", T.StringType()), T.StructField("run_date", T.DateType()),
                         T.StructField("programmes", T.BinaryType())])


def add_runs(changes: DataFrame, path: str) -> None:
    """Store the sketches of the runs in ``changes`` (kind, run_date, division and key); a run that is there already is replaced."""
    known = fill_defaults(changes, {"division": SPEC.unclassified_label}).where("run_date IS NOT NULL")
    sketches = known.groupBy("kind", "division", "run_date").agg(F.theta_sketch_agg(SPEC.key, SKETCH_BITS).alias("programmes"))
    store.write_partitions(sketches.select(*SKETCHES.names), path)


def changed_in_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per kind, division and span of quarters: about how many programmes changed, from the stored sketches.

    Spans start and end in a quarter with changes of any kind.
    """
    quarter = F.trunc("run_date", "quarter").alias("quarter")
    sketches = stored(store.read_partitions(spark, path, SKETCHES).groupBy("kind", "division", quarter).agg(
        F.theta_union_agg("programmes", SKETCH_BITS).alias("programmes")), "quarters")
    quarters = sorted(r["quarter"] for r in sketches.select("quarter").distinct().collect())  # four a year
    spans = [(q, first, last) for i, first in enumerate(quarters) for j, last in enumerate(quarters[i:], i) for q in quarters[i:j + 1]]
    parts = spark.createDataFrame(spans, "quarter date, first_quarter date, last_quarter date")
    merged = sketches.join(checked_broadcast(parts), "quarter").groupBy("kind", "division", "first_quarter", "last_quarter").agg(
        F.theta_union_agg("programmes", SKETCH_BITS).alias("programmes"))
    return merged.select("kind", "division", "first_quarter", "last_quarter", F.theta_sketch_estimate("programmes").alias("programmes_estimate"))


def programmes_changed_in_span(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """About how many different programmes changed per kind and division in every span of quarters, all ledgers included."""
    path = f"{out or work_dir(spark, 'spans')}/sketches"
    land, snaps, pairs = history_inputs(spark, root, [*WATCHED, SPEC.lookup_field])
    columns = ["kind", "run_date", SPEC.key, "division"]
    runs = enriched_history(land, snaps, pairs).select(*columns, "file_path", "row_no", "lookup_row")
    add_runs(merge(start_ledgers(spark, root).select(*columns, "ledger_row"), runs), path)
    return changed_in_spans(spark, path)
