"""Spreadsheet sources: ZIP archives of workbooks and ``.xlsx`` workbooks as cell grids.

Spark has no Excel reader, so workbooks are read as binary files and
decoded on the executors, one file per task, with ``zipfile`` and
``xml.etree`` inside ``mapInPandas``. The output is a grid table with one
row per spreadsheet row, ``(file_name, sheet_index, row_index, cells)``,
the shape the offense reports read. Sheets follow the workbook's sheet
order; missing rows and cells come out as nulls, so row and column
positions match the spreadsheet.

Executors import this module to decode, so ship the ``tally`` package to
the cluster (for example with ``--py-files``).
"""

from __future__ import annotations

import fnmatch
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.schemas import SHEET_ROWS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

MEMBER_SCHEMA = "file_name string, content binary"


def binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as ``(file_name, content)``; ``glob`` filters names."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(F.col("path").alias("file_name"), "content")


def _archive_members(pattern: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, contents = [], []
            for archive, blob in zip(batch["file_name"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for info in zf.infolist():
                        base = posixpath.basename(info.filename)
                        if info.is_dir() or not fnmatch.fnmatch(base, pattern):
                            continue
                        names.append(f"{archive}!{info.filename}")
                        contents.append(zf.read(info))
            if names:
                yield pd.DataFrame({"file_name": names, "content": contents})

    return unpack


def archive_scan(spark: SparkSession, path: str, glob: str = "*.xlsx", archives: str = "*.zip") -> DataFrame:
    """Members of every ZIP archive under ``path`` whose name matches ``glob``.

    Names are ``<archive path>!<member path>``. Raises if no member matches.
    """
    members = binary_files(spark, path, archives).mapInPandas(_archive_members(glob), MEMBER_SCHEMA)
    if members.limit(1).count() == 0:
        raise FileNotFoundError(f"no archive member under {path} matches {glob}")
    return members


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_paths(zf: zipfile.ZipFile) -> list[str]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    paths = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        paths.append(target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}"))
    return paths


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return _text(node) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text


def read_workbook(blob: bytes) -> list[tuple[int, int, list[str | None]]]:
    """Decode one ``.xlsx`` file into ``(sheet_index, row_index, cells)`` rows."""
    out = []
    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        shared = _shared_strings(zf)
        for sheet_index, path in enumerate(_sheet_paths(zf)):
            root = ET.fromstring(zf.read(path))
            grid: dict[int, dict[int, str | None]] = {}
            width = 0
            for row in root.iter(f"{_MAIN}row"):
                r = int(row.get("r")) - 1 if row.get("r") else (max(grid) + 1 if grid else 0)
                cells = grid.setdefault(r, {})
                next_col = 0
                for c in row.iter(f"{_MAIN}c"):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    value = _cell_value(c, shared)
                    if value is not None:
                        cells[col] = value
                        width = max(width, col + 1)
            if not grid:
                continue
            for r in range(max(grid) + 1):
                cells = grid.get(r, {})
                out.append((sheet_index, r, [cells.get(i) for i in range(width)]))
    return out


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, blob in zip(batch["file_name"], batch["content"]):
            for sheet_index, row_index, cells in read_workbook(blob):
                rows.append((name, sheet_index, row_index, cells))
        if rows:
            yield pd.DataFrame(rows, columns=["file_name", "sheet_index", "row_index", "cells"])


def workbook_scan(files: DataFrame, sheet: int | None = None) -> DataFrame:
    """Cell grids of ``(file_name, content)`` workbooks; one sheet or all of them."""
    grid = files.mapInPandas(_decode, SHEET_ROWS)
    if sheet is not None:
        grid = grid.where(F.col("sheet_index") == sheet)
    return grid
