"""Spreadsheet workbooks (.xlsx) read in bulk: one task per workbook.

``format("binaryFile")`` lists the workbooks and hands each one's bytes to an
executor; ``mapInPandas`` decodes the first sheet there with ``zipfile`` and
``xml.etree`` (shared strings, inline strings, numbers, skipped cells).  A
workbook is a zip archive and cannot be split, so parallelism is by file.
Each sheet row becomes one output row of cell texts, empty rows included
(rows the sheet omits between written rows are restored as empty rows), and
typing happens afterwards in Spark by header name.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.names import clean_name_column

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

CELL_SCHEMA = "path string, file string, row int, cells array<string>"

# The decoder runs in Python workers; ship this module's code with the tasks so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def decode_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """``(row number, cell texts)`` of every row of the first sheet, gaps filled."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
            shared.append(_text(si))
    rows: dict[int, dict[int, str | None]] = {}
    with z.open(_first_sheet_path(z)) as sheet:
        for _, el in ET.iterparse(sheet, events=("end",)):
            if el.tag != f"{_MAIN}row":
                continue
            r = int(el.get("r")) if el.get("r") else (max(rows) + 1 if rows else 1)
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(el.iter(f"{_MAIN}c")):
                ref = c.get("r")
                col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    cells[col] = shared[int(v.text)]
                elif kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    cells[col] = _text(node) if node is not None else None
                elif kind == "b" and v is not None:
                    cells[col] = "TRUE" if v.text == "1" else "FALSE"
                else:
                    cells[col] = v.text if v is not None else None
            rows[r] = cells
            el.clear()
    out = []
    last = max(rows) if rows else 0
    for r in range(1, last + 1):
        cells = rows.get(r, {})
        width = max(cells) + 1 if cells else 0
        out.append((r, [cells.get(i) for i in range(width)]))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = posixpath.basename(path)
            rows = decode_first_sheet(bytes(content))
            yield pd.DataFrame(
                {
                    "path": [path] * len(rows),
                    "file": [name] * len(rows),
                    "row": [r for r, _ in rows],
                    "cells": [c for _, c in rows],
                }
            )


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every row of the first sheet of every workbook under ``path``: ``path, file, row, cells``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(_decode_batches, CELL_SCHEMA)


def workbook_table(cells: DataFrame, header_row: int, columns: dict[str, str], aliases: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Typed rows below each workbook's header row, columns found by cleaned header name.

    ``columns`` maps output names to Spark types; ``aliases`` lists other header
    names a column may have in some files (the first present wins).  Cell text
    is cast with ``try_cast``; empty cells are null.
    """
    aliases = aliases or {}
    header = cells.where(F.col("row") == header_row).select("path", F.col("cells").alias("_header"))
    body = cells.where(F.col("row") > header_row).join(header, "path")
    names = F.transform("_header", lambda h: F.coalesce(h, F.lit("")))
    out = [F.col("file"), F.col("row")]
    for name, dtype in columns.items():
        candidates = [name, *aliases.get(name, ())]
        picks = [
            F.when(F.array_position(F.col("_clean"), F.lit(c)) > 0, F.get(F.col("cells"), (F.array_position(F.col("_clean"), F.lit(c)) - 1).cast("int")))
            for c in candidates
        ]
        value = F.coalesce(*picks) if len(picks) > 1 else picks[0]
        out.append(F.trim(value).try_cast(dtype).alias(name) if dtype != "string" else value.alias(name))
    return body.withColumn("_clean", clean_header_array(names)).select(*out)


def clean_header_array(names: F.Column) -> F.Column:
    """Clean every header name of an array (lower snake case)."""
    return F.transform(names, lambda h: clean_name_column(h))
