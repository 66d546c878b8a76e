"""Landed spreadsheet workbooks (.xlsx) decoded into treatment log rows on the executors.

Workbooks are read as binary files; each task decodes its files' first sheet with the
standard library (a workbook is a zip of XML parts): shared and inline strings, sparse
cells and serial dates. Header names map to log columns; the sheet row number minus the
header row is the line number.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Workbook column headers and the log columns they fill.
HEADER_COLUMNS = (
    ("Datum", "datum"),
    ("Anlage", "anlage"),
    ("Mittel", "mittel"),
    ("Grund", "grund"),
    ("Menge", "menge"),
    ("Einheit", "einheit"),
    ("Bemerkung", "bemerkung"),
)
DATE_HEADERS = ("Datum",)
ROW_SCHEMA = (
    "path string, row_no int, datum string, anlage string, mittel string, grund string, "
    "menge string, einheit string, bemerkung string"
)
# Day zero of spreadsheet serial dates (1900 date system).
SERIAL_EPOCH = dt.date(1899, 12, 30)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Python workers receive the decoder by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(_REL)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes) -> list[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) of the first sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for row in sheet.iter("{%s}row" % _NS["m"]):
        cells = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            kind = cell.get("t")
            if kind == "inlineStr":
                value = _text(cell)
            else:
                v = cell.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                value = shared[int(v.text)] if kind == "s" else v.text
            cells[col] = value
        rows.append((int(row.get("r")), cells))
    return rows


def _serial_date(text: str) -> str:
    try:
        day = SERIAL_EPOCH + dt.timedelta(days=int(float(text)))
    except ValueError:
        return text
    return day.strftime("%d/%m/%Y")


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    rows = sheet_rows(content)
    if not rows:
        return []
    _, header = rows[0]
    by_name = {name: idx for idx, name in header.items()}
    out = []
    for number, cells in rows[1:]:
        values = []
        for header_name, _ in HEADER_COLUMNS:
            idx = by_name.get(header_name)
            value = cells.get(idx) if idx is not None else None
            if value is not None and header_name in DATE_HEADERS and re.fullmatch(r"[0-9]+(\.0+)?", value):
                value = _serial_date(value)
            values.append(value)
        out.append((path, number - 1, *values))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "row_no"] + [c for _, c in HEADER_COLUMNS]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows.extend(decode_workbook(path, bytes(content)))
        yield pd.DataFrame(rows, columns=columns)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Decoded rows of every workbook under ``folder`` (recursively) whose name ends in .xlsx."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decode_batches, ROW_SCHEMA)
