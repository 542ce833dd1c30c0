"""Declared schemas of the landed and ledger tables, and their readers.

Reading with a declared schema means no inference pass and stable types;
Parquet scans still prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

REGISTER_TEXT = [
    "institution_code", "institution_name", "sector", "department", "municipality",
    "programme_code", "programme_name", "modality", "credits", "duration_periods",
    "period_unit", "tuition", "admission_frequency", "registration_date",
    "field_broad", "field_narrow", "field_detailed", "knowledge_area", "degree_level",
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Every sheet row of every landed workbook: cells as text.
SNAPSHOT_ROWS = _struct([("file_path", S), ("row_no", L)] + [(c, S) for c in REGISTER_TEXT])

# Landing manifest: one entry per landed workbook.
SNAPSHOT_FILES = _struct([("file_path", S), ("landed_at", T.TimestampNTZType()), ("size_bytes", L), ("checksum", S)])

# Lookup sheet from detailed education field to academic division.
FIELD_DIVISIONS = _struct([("row_no", L), ("broad_field", S), ("detailed_field", S), ("division", S)])

_LEDGER_REGISTER = [
    ("programme_code", L), ("institution_code", L), ("institution_name", S), ("sector", S),
    ("department", S), ("municipality", S), ("programme_name", S), ("modality", S),
    ("credits", I), ("duration_periods", I), ("period_unit", S), ("tuition", D),
    ("admission_frequency", S), ("registration_date", T.DateType()), ("field_broad", S),
    ("field_narrow", S), ("field_detailed", S), ("knowledge_area", S), ("degree_level", S),
]

# Added and removed ledgers as stored by earlier runs.
LEDGER_ENTRIES = _struct(
    [("ledger_row", L), ("kind", S), ("run_date", S)] + _LEDGER_REGISTER + [("status", S), ("division", S)]
)

# Modified ledger as stored by earlier runs: current values, then previous ones.
LEDGER_CHANGES = _struct(
    [("ledger_row", L), ("run_date", S)]
    + _LEDGER_REGISTER
    + [(f"{n}_prev", t) for n, t in _LEDGER_REGISTER if n != "programme_code"]
    + [("description", S), ("status", S), ("division", S)]
)

SCHEMAS = {
    "snapshot_rows": SNAPSHOT_ROWS,
    "snapshot_files": SNAPSHOT_FILES,
    "field_divisions": FIELD_DIVISIONS,
    "ledger_entries": LEDGER_ENTRIES,
    "ledger_changes": LEDGER_CHANGES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
