"""Spreadsheet workbooks (``.xlsx``) to rows keyed by their header row.

Workbooks are read as binary files; each file's first sheet is parsed on an executor with
``zipfile`` and ``xml.etree`` inside ``mapInPandas``, so a folder of many workbooks is read
in parallel, one whole file per task. Cells are text: shared and inline strings as written,
numbers in their shortest form (a phone number stored as a number does not gain ``.0``),
booleans as ``TRUE``/``FALSE``. Gaps are placed by cell reference, blank header cells are
skipped, and rows with no value at all are left out.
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

WORKBOOK_ROWS = "path string, sheet string, row_number int, cells map<string,string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers without a fraction, others in shortest form."""
    if re.fullmatch(r"-?\d+", raw):
        return raw
    if re.fullmatch(r"-?\d+\.0+", raw):
        return raw.split(".")[0]
    value = float(raw)
    if value.is_integer() and abs(value) < 2**53:
        return str(int(value))
    return repr(value)


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, str]:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
            return sheet.get("name"), path
    raise ValueError("workbook has no first sheet")


def parse_first_sheet(content: bytes) -> tuple[str, list[tuple[int, dict[str, str]]]]:
    """Sheet name and (row number, header-to-text) pairs of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{_MAIN}si")]
        name, sheet_path = _first_sheet(book)
        sheet = ElementTree.fromstring(book.read(sheet_path))
    grid: list[tuple[int, dict[int, str]]] = []
    for row in sheet.iter(f"{_MAIN}row"):
        cells: dict[int, str] = {}
        for pos, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = cell.get("r")
            col = _column_index(ref) if ref else pos
            kind = cell.get("t")
            v = cell.find(f"{_MAIN}v")
            if kind == "inlineStr":
                text = _text_of(cell.find(f"{_MAIN}is"))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = v.text
            else:
                text = _number_text(v.text)
            cells[col] = text
        if cells:
            grid.append((int(row.get("r", len(grid) + 1)), cells))
    if not grid:
        return name, []
    _, header_cells = grid[0]
    header = {col: text for col, text in header_cells.items() if text != ""}
    rows = [
        (number, {header[col]: text for col, text in cells.items() if col in header})
        for number, cells in grid[1:]
    ]
    return name, [(n, c) for n, c in rows if c]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"], strict=True):
            sheet, rows = parse_first_sheet(bytes(content))
            out.extend((path, sheet, number, cells) for number, cells in rows)
        yield pd.DataFrame(out, columns=["path", "sheet", "row_number", "cells"])


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``: path, sheet, row number, cells."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_parse_batches, WORKBOOK_ROWS)
