"""Small landed-table sets built by tests (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from snaptrail.sources.tables import (
    FIELD_DIVISIONS, LEDGER_CHANGES, LEDGER_ENTRIES, REGISTER_TEXT, SNAPSHOT_FILES, SNAPSHOT_ROWS,
)

FOOTER = [
    {"institution_code": "Fuente: registro de programas (nota de pie)"},
    {"institution_code": "Total programas", "programme_code": "99"},
]


def landed_file(path: str, records: list[dict], footer: bool = True) -> list[tuple]:
    """Sheet rows of one workbook: records, then the two footer rows; row_no from 1."""
    out = []
    body = records + (FOOTER if footer else [])
    for i, rec in enumerate(body, start=1):
        out.append((path, i, *[None if rec.get(c) is None else str(rec[c]) for c in REGISTER_TEXT]))
    return out


def record(code, modality="A", credits="30", tuition="100", **kw) -> dict:
    base = {
        "institution_code": "1234", "institution_name": "Universidad de Prueba", "sector": "Privado",
        "department": "Depto", "municipality": "Villa", "programme_code": code, "programme_name": f"Programa {code}",
        "modality": modality, "credits": credits, "duration_periods": "4", "period_unit": "Semestral",
        "tuition": tuition, "admission_frequency": "Anual", "registration_date": "2020-01-15",
        "field_broad": "Campo", "field_narrow": "Campo estrecho", "field_detailed": "0100 Campo detallado",
        "knowledge_area": "Area", "degree_level": "Maestría",
    }
    base.update(kw)
    return base


def write_tables(spark: SparkSession, base: str, rows: list[tuple], files: list[tuple] | None = None,
                 lookup: list[tuple] | None = None, entries: list[tuple] | None = None,
                 changes: list[tuple] | None = None) -> str:
    """Write the five tables below a new folder and return it."""
    root = f"{base}/tables-{uuid.uuid4().hex[:8]}"
    if files is None:
        paths = sorted({r[0] for r in rows})
        files = [(p, dt.datetime(2025, 1, 1) + dt.timedelta(days=i), 1000, "00") for i, p in enumerate(paths)]
    lookup = lookup if lookup is not None else [(1, "Campo", "0100 Campo detallado", "División A")]
    for name, data, schema in [
        ("snapshot_rows", rows, SNAPSHOT_ROWS), ("snapshot_files", files, SNAPSHOT_FILES),
        ("field_divisions", lookup, FIELD_DIVISIONS), ("ledger_entries", entries or [], LEDGER_ENTRIES),
        ("ledger_changes", changes or [], LEDGER_CHANGES),
    ]:
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
