"""Landed spreadsheet workbooks (.xlsx) decoded into sheet rows on the executors.

Spark has no Excel source, so workbooks are read as whole binary files and
decoded inside ``mapInArrow``: each task opens its files as zip archives and
streams the sheet XML, emitting Arrow batches of rows.  Cells come out as the
text the sheet holds (shared strings, inline strings, numbers as written),
empty cells as null, with the file path and the 1-based data-row ordinal
(the header row is row 0).  A workbook is not splittable, so parallelism
comes from the number of files.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
MAIN = "{" + NS["m"] + "}"
BATCH_ROWS = 4096


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(elem) -> str:
    """The whole text of a cell, also if parts of it are formatted; reading aids (``rPh``) are no part of it."""
    parts = [t for child in elem if child.tag != MAIN + "rPh" for t in child.iter(MAIN + "t")]
    return "".join(t.text or "" for t in parts)


def _number(text: str) -> str:
    """A number in plain digits."""
    return format(Decimal(text), "f") if "e" in text.lower() else text


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall("m:sheets/m:sheet", NS)
    chosen = next((s for s in sheets if sheet in (None, s.get("name"))), None)
    if chosen is None:
        raise ValueError(f"no sheet {sheet!r} among {[s.get('name') for s in sheets]}")
    rid = chosen.get("{" + NS["r"] + "}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(REL_NS + "Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a serial number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    own = {f.get("numFmtId"): re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode", "")) for f in styles.iterfind("m:numFmts/m:numFmt", NS)}
    dated = {*map(str, range(14, 18)), "22", *(i for i, code in own.items() if re.search("[dy]", code.lower()))}
    return {str(i) for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", NS)) if xf.get("numFmtId") in dated}


def _date_text(serial: str) -> str:
    """The ISO date of a serial day number, with the time if it has one."""
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(serial) * 86400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


def decode_workbook(content: bytes, sheet: str | None = None):
    """Yield (header, [(row_no, cells), ...]) rows of one workbook, streaming the sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(MAIN + "si")]
    dated = _date_styles(z)
    with z.open(_sheet_path(z, sheet)) as f:
        for _, row in ET.iterparse(f):
            if row.tag != MAIN + "row":
                continue
            cells = {}
            for c in row.iter(MAIN + "c"):
                kind, v = c.get("t"), c.find("m:v", NS)
                if kind == "inlineStr":
                    val = _text(c.find("m:is", NS))
                elif v is None:
                    continue
                elif kind == "s":
                    val = shared[int(v.text)]
                elif c.get("s") in dated and kind in (None, "n"):
                    val = _date_text(v.text)
                else:
                    val = _number(v.text) if kind in (None, "n") else v.text
                cells[_col_index(c.get("r"))] = val
            yield int(row.get("r")), cells
            row.clear()


def sheet_batches(content: bytes, path: str, columns: list[str], sheet: str | None, required: tuple[str, ...], schema: pa.Schema) -> list[pa.RecordBatch]:
    """The rows of one workbook and, last, its report; a workbook that cannot be read completely has only a report."""
    batches: list[pa.RecordBatch] = []
    header, rows, problem, lacks = None, [], None, columns
    try:
        for sheet_row, cells in decode_workbook(content, sheet):
            if header is None:
                header = {cells[i]: i for i in cells}
                lacks = [c for c in columns if c not in header]
                missing = [c for c in required if c not in header]
                if missing:
                    raise ValueError(f"no column {missing[0]!r}")
                continue
            rows.append({"file_path": path, "row_no": sheet_row - 1, **{c: cells.get(header[c]) for c in columns if c in header}})
            if len(rows) >= BATCH_ROWS:
                batches.append(pa.RecordBatch.from_pylist(rows, schema=schema))
                rows = []
        if header is None and required:
            raise ValueError("no header row")
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, NotImplementedError, LookupError, ValueError, StopIteration) as e:
        problem, batches, rows = str(e) or type(e).__name__, [], []
    rows.append({"file_path": path, "problem": problem, "lacks": lacks})
    return [*batches, pa.RecordBatch.from_pylist(rows, schema=schema)]


def decode_sheets(files: DataFrame, columns: list[str], sheet: str | None = None, required: tuple[str, ...] = ()) -> DataFrame:
    """The sheet rows of every workbook in ``files`` (``path``, ``content``), and a report row for each workbook.

    Sheet rows have file_path, row_no and the columns as text.  A report row has
    no row_no; ``lacks`` lists the columns that the sheet does not have, and
    ``problem`` says why the workbook gives no rows: it cannot be read completely,
    or the sheet or one of the ``required`` columns is missing.  A sheet has at most
    1,048,576 rows by its format, so one workbook fits in a task.
    """
    text, texts = [("file_path", T.StringType()), ("row_no", T.LongType())], [(c, T.StringType()) for c in columns]
    report = [("problem", T.StringType()), ("lacks", T.ArrayType(T.StringType()))]
    schema = T.StructType([T.StructField(n, t) for n, t in [*text, *texts, *report]])
    # Typed batches: a column that is empty throughout is still text.
    arrow = pa.schema({"file_path": pa.string(), "row_no": pa.int64(), **dict.fromkeys(columns, pa.string()),
                       "problem": pa.string(), "lacks": pa.list_(pa.string())})

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield from sheet_batches(content, path, columns, sheet, required, arrow)

    return files.select("path", "content").mapInArrow(run, schema)


def decode_workbooks(files: DataFrame, columns: list[str], sheet: str | None = None) -> DataFrame:
    """file_path, row_no and the columns as text of every readable workbook in ``files`` (``path``, ``content``).

    A download that broke off gives no rows; its repetition lands as a file of its own.
    """
    return decode_sheets(files, columns, sheet).where("row_no IS NOT NULL").drop("problem", "lacks")


def read_workbooks(spark: SparkSession, root: str, columns: list[str], sheet: str | None = None,
                   glob: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook below ``root``: file_path (relative to root), row_no, columns as text."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(root))
    decoded = decode_workbooks(files, columns, sheet)
    # Listed paths are fully qualified URIs; keep the part below ``root``.
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    full = F.col("file_path")
    at = F.locate(base + "/", full)
    rel = F.when(at > 0, F.call_function("substr", full, at + len(base) + 1)).otherwise(full)
    return decoded.withColumn("file_path", rel)
