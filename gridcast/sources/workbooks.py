"""Folders of spreadsheet workbooks read into one table.

Each workbook, a file of a folder or a row of a stored table, is read on an
executor (``mapInPandas``): the first sheet's first row is the header, every later
row one record.  Cells come out as text; naming, typing and the union of
all files happen in Spark against the schema the caller gives.
"""

from __future__ import annotations

import io
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.functions import strip_key
from gridcast.session import ship_package

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
CELL_SCHEMA = "path string, row_no int, header array<string>, cells array<string>, problem string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell texts of the first sheet of a workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        sheet = workbook.find(f"{{{MAIN_NS}}}sheets/{{{MAIN_NS}}}sheet")
        rel_id = sheet.get(f"{{{REL_NS}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{MAIN_NS}}}si")]
        data = ElementTree.fromstring(book.read(path))
    rows: list[list[str | None]] = []
    for row in data.iter(f"{{{MAIN_NS}}}row"):
        values: dict[int, str | None] = {}
        for i, cell in enumerate(row.iter(f"{{{MAIN_NS}}}c")):
            ref = cell.get("r")
            col = _column_index(ref) if ref else i
            kind = cell.get("t")
            v = cell.find(f"{{{MAIN_NS}}}v")
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[col] = _text(cell)
            elif kind == "b" and v is not None:
                values[col] = "true" if v.text == "1" else "false"
            else:
                values[col] = v.text if v is not None else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(c) for c in range(width)])
    return rows


def unique_header(names: list[str | None]) -> list[str]:
    """Header names made unique: empty ones become 'Unnamed: <i>', repeats
    get '.1', '.2' appended."""
    seen: dict[str, int] = {}
    out = []
    for i, name in enumerate(names):
        name = name if name not in (None, "") else f"Unnamed: {i}"
        if name in seen:
            seen[name] += 1
            name = f"{name}.{seen[name]}"
        else:
            seen[name] = 0
        out.append(name)
    return out


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = first_sheet_rows(bytes(content)) if content is not None else []
                problem = None if rows else "empty"
            except Exception as error:  # A broken file can fail anywhere; it is reported, the others are read.
                rows, problem = [], f"unreadable: {type(error).__name__}"
            if problem:
                out.append((path, 0, [], [], problem))
                continue
            header = unique_header(rows[0])
            width = len(header)
            for r, cells in enumerate(rows[1:], start=1):
                out.append((path, r, header, (cells + [None] * width)[:width], None))
        yield pd.DataFrame.from_records(out, columns=["path", "row_no", "header", "cells", "problem"])


def parse_workbooks(files: DataFrame, schema: StructType | str) -> DataFrame:
    """One row per data row of every workbook: its ``path``, the ``row_no`` and
    the schema's columns, matched to header names, without outer white space
    and cast (null when a workbook lacks the column or a cell does not convert).

    ``files`` has a ``path`` and the ``content`` of each.  A file that is empty
    or can't be read gives one row, number 0, that names the ``problem``.
    """
    ship_package(files.sparkSession)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cells = files.select("path", "content").mapInPandas(_parse, CELL_SCHEMA)
    named = cells.select("path", "row_no", F.map_from_arrays("header", "cells").alias("m"), "problem")
    cols = [strip_key(F.element_at("m", F.lit(f.name))).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return named.select("path", "row_no", *cols, "problem")


def read_workbooks(spark: SparkSession, folder: str, schema: StructType | str,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook in ``folder``, as by ``parse_workbooks``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return parse_workbooks(files, schema)
