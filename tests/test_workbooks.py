"""Decoding workbooks (all made up for the tests) and the scheduled run over them."""

from __future__ import annotations

import io
import uuid
import zipfile
from xml.sax.saxutils import escape

import pytest
from snaptrail.plans.workbooks import monitor_workbooks
from snaptrail.sources.workbook import decode_sheets, decode_workbook, decode_workbooks

HEAD = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet_data: str, sheet: str = "Programas") -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook {HEAD} xmlns:r="{REL}"><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {HEAD}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {HEAD}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def table(columns: list[str], records: list[dict]) -> bytes:
    """A workbook with a header row; missing cells are left out."""
    lines = [dict(zip(columns, columns))] + records
    rows = []
    for n, line in enumerate(lines, start=1):
        cells = "".join(f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(str(line[c]))}</t></is></c>'
                        for i, c in enumerate(columns) if line.get(c) is not None)
        rows.append(f'<row r="{n}">{cells}</row>')
    return workbook("".join(rows))


def test_cells():
    cells = ('<row r="1"><c r="A1" s="1"><v>44772</v></c><c r="B1" s="0"><v>4.2E6</v></c><c r="C1" t="inlineStr"><is>'
             "<r><t>a </t></r><r><rPr><b/></rPr><t>b </t></r><rPh sb=\"0\" eb=\"1\"><t>hint</t></rPh></is></c></row>")
    assert list(decode_workbook(workbook(cells), "Programas")) == [(1, {0: "2022-07-30", 1: "4200000", 2: "a b "})]
    with pytest.raises(ValueError, match="Programas"):
        list(decode_workbook(workbook(cells, "Portada"), "Programas"))


def landed(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")


def test_columns_that_are_empty_absent_or_in_another_order(spark):
    files = landed(spark, {"a": table(["credits", "sector", "other"], [{"credits": "1"}] * 5_000), "b": table(["sector"], [{"sector": "x"}])})
    rows = decode_workbooks(files, ["sector", "credits"], "Programas")
    assert {tuple(r) for r in rows.collect()} == {("a", i, None, "1") for i in range(1, 5_001)} | {("b", 1, "x", None)}


def test_unreadable_workbooks_give_a_report_and_no_rows(spark):
    good = table(["credits"], [{"credits": "1"}])
    at = good.index(b"<sheetData>") + 30
    files = landed(spark, {"good": good, "broken off": good[:len(good) // 2], "damaged": good[:at] + b"####" + good[at + 4:], "empty": b"",
                           "other sheet": workbook("", "Portada"), "no rows": workbook(""), "no credits": table(["sector"], [{"sector": "x"}])})
    rows = decode_sheets(files, ["credits", "sector"], "Programas", ("credits",)).collect()
    assert [(r["file_path"], r["credits"]) for r in rows if r["row_no"]] == [("good", "1")]
    report = {r["file_path"]: r for r in rows if r["row_no"] is None}
    assert [p for p, r in report.items() if r["problem"] is None] == ["good"] and len(report) == 7
    assert report["good"]["lacks"] == ["sector"] and "credits" in report["no credits"]["problem"]
