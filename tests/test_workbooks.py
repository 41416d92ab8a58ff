"""Balance workbooks: shared and inline strings, numeric cells, sparse rows."""

from __future__ import annotations

import os
import tempfile
import zipfile

from tillsight.sources.workbooks import parse_workbook, read_balance_sheets

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _book(path: str) -> None:
    # A made-up workbook: two sheets, the first one referenced through a relationship
    # whose target is not the usual file name.
    shared = (f'<sst {NS}><si><t>NAME</t></si><si><t>Ana Cruz</t></si>'
              f'<si><r><t>P1,2</t></r><r><t>34.50</t></r></si></sst>')
    sheet = (f'<worksheet {NS}><sheetData>'
             '<row r="1"><c r="H1" t="s"><v>0</v></c><c r="AP1" t="inlineStr"><is><t>BALANCE</t></is></c></row>'
             '<row r="3"><c r="A3"><v>9</v></c><c r="H3" t="s"><v>1</v></c><c r="AP3" t="s"><v>2</v></c></row>'
             '<row r="4"><c r="H4" t="inlineStr"><is><t>Ben</t></is></c><c r="AP4"><v>0</v></c></row>'
             '<row r="5"><c r="AP5"><v>12.5</v></c></row>'
             '</sheetData></worksheet>')
    other = f'<worksheet {NS}><sheetData><row r="1"><c r="H1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    workbook = (f'<workbook {NS} xmlns:r="{DOC_REL}"><sheets>'
                '<sheet name="Balances" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
                '</sheets></workbook>')
    rels = (f'<Relationships xmlns="{RELS_NS}">'
            f'<Relationship Id="rId8" Type="{DOC_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId7" Type="{DOC_REL}/worksheet" Target="worksheets/balances.xml"/>'
            '</Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/balances.xml", sheet)
        z.writestr("xl/worksheets/sheet1.xml", other)


def test_first_sheet_cells_are_read(spark):
    folder = tempfile.mkdtemp(prefix="tillsight-books-")
    path = os.path.join(folder, "balances-1.xlsx")
    _book(path)
    with open(path, "rb") as f:
        rows = parse_workbook("balances-1.xlsx", f.read())
    assert rows == [
        ("balances-1.xlsx", 1, "NAME", "BALANCE", False),
        ("balances-1.xlsx", 3, "Ana Cruz", "P1,234.50", False),
        ("balances-1.xlsx", 4, "Ben", "0", True),
        ("balances-1.xlsx", 5, None, "12.5", True),
    ]
    read = sorted(tuple(r) for r in read_balance_sheets(spark, folder).collect())
    assert read == sorted(rows)
