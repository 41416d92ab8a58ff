"""Member-balance workbooks (.xlsx) as rows.

A folder of uploaded workbooks is read with Spark's ``binaryFile`` source, one
file per row, and each task parses its files with ``zipfile`` and
``xml.etree`` inside ``mapInPandas``: the first worksheet, no header, column H
as the name and column AP as the balance. Shared strings, inline strings and
sparse rows are handled. One workbook must fit in one task's memory; the
folder as a whole is spread over all tasks.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NAME_COLUMN = "H"
BALANCE_COLUMN = "AP"
SHEET_ROW_SCHEMA = "file string, row_no int, name string, balance string, balance_is_number boolean"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _cell_value(cell, shared: list[str]) -> tuple[str | None, bool]:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t")), False
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return shared[int(v.text)], False
    return v.text, kind == "n"


def parse_workbook(file: str, content: bytes) -> list[tuple]:
    """Rows of one workbook: (file, row_no, name, balance, balance_is_number)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        row_no = int(row.get("r"))
        name = balance = None
        is_number = False
        for cell in row.findall("m:c", _NS):
            ref = _CELL_REF.match(cell.get("r", ""))
            if not ref:
                continue
            column = ref.group(1)
            if column == NAME_COLUMN:
                name, _ = _cell_value(cell, shared)
            elif column == BALANCE_COLUMN:
                balance, is_number = _cell_value(cell, shared)
        rows.append((file, row_no, name, balance, is_number))
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            rows.extend(parse_workbook(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(rows, columns=["file", "row_no", "name", "balance",
                                          "balance_is_number"])


def read_balance_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.xlsx`` workbook under ``path`` as sheet rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_parse_batches, SHEET_ROW_SCHEMA)
