"""Extraction of stored web pages into flat cell rows.

Each page is parsed once on an executor (``mapInArrow``) into one row, which
Spark then turns into a row per table row plus marker rows for pages and
sections, so later steps are ordinary Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcast.functions import flatten_header
from gridcast.session import ship_package
from gridcast.sources import html as H

# Classes of the statistics table on a team-statistics page.
STAT_TABLE_CLASSES = ("statistics", "scrollable")
# Classes of a week section, its title and its games table on a schedule page.
SECTION_CLASS = "ltbluediv"
SECTION_TITLE_CLASS = "divheader"
GAMES_TABLE_CLASS = "statistics"
# Classes of the span holding a cell's full text.
FULL_TEXT_CLASSES = ("d-none", "d-xl-inline")

STAT_TABLE_SCHEMA = "page_id long, table_found boolean, header_paths array<array<string>>, lines array<array<string>>"
SCHEDULE_LINES_SCHEMA = (
    "page_id long, sections int, lines array<struct<section_no: int, header: string, table_found: boolean, "
    "row_no: int, span_texts: array<string>, cell_texts: array<string>, cell_htmls: array<string>>>"
)


def _stat_table(html: str) -> tuple:
    """Whether a page has a statistics table, its header paths and the texts of its body rows."""
    root = H.parse(html)
    table = root.find("table", *STAT_TABLE_CLASSES)
    if table is None:
        return False, None, []
    head, body = H.table_rows(table)
    head_grid = H.grid(head, lambda cell: cell.text(strip=True))
    body_grid = H.grid(body, lambda cell: cell.text())
    width = max((len(r) for r in head_grid + body_grid), default=0)
    paths = [[row[i] if i < len(row) else "" for row in head_grid] for i in range(width)]
    return True, paths, body_grid


def _schedule_lines(html: str, markup: bool = True) -> tuple:
    """Number of week sections of a page, and these with the rows of their tables."""
    root = H.parse(html)
    sections = []
    for div in root.iter("div"):
        if SECTION_CLASS in div.classes:
            title = div.find("span", SECTION_TITLE_CLASS)
            if title is not None:
                sections.append((div, title))
    out = [(None, None, None, None, None, None, None)]
    for s, (div, title) in enumerate(sections, start=1):
        table = next((t for t in div.next_siblings()
                      if t.tag == "table" and GAMES_TABLE_CLASS in t.classes), None)
        header = title.text()
        out.append((s, header, table is not None, None, None, None, None))
        if table is None:
            continue
        tbody = table.find("tbody")
        row_no = 0
        for row in (tbody or table).iter("tr"):
            cells = list(row.iter("td"))
            if not cells:
                continue
            row_no += 1
            spans = [cell.find("span", *FULL_TEXT_CLASSES) for cell in cells]
            out.append((s, header, True, row_no,
                        [sp.text(strip=True) if sp is not None else None for sp in spans],
                        [cell.text(strip=True) for cell in cells],
                        [H.markup(html, cell) for cell in cells] if markup else None))
    return len(sections), out


# Characters of html, about, whose rows a task holds at once.
PARSED_AT_ONCE = 1 << 20


def _map_pages(parse_one: Callable[[str], tuple], keep: list[str], schema: StructType):
    """One row for each page: the columns of ``keep``, its id and what ``parse_one`` finds in it."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, found = 0, 0, []
            for at, html in enumerate(batch["html"], start=1):
                text = html.as_py()
                found.append(parse_one(text))
                size += len(text)
                if size >= PARSED_AT_ONCE or at == batch.num_rows:
                    carried = batch.select([*keep, "page_id"]).slice(start, at - start).columns
                    new = [pa.array(list(values), types.field(len(carried) + i).type)
                           for i, values in enumerate(zip(*found, strict=True))]
                    yield pa.RecordBatch.from_arrays([*carried, *new], names=types.names)
                    start, size, found = at, 0, []
    return run


# Largest Arrow batch handed to one parsing call: pages are large strings,
# so batches are bounded in bytes, not only in rows.
ARROW_BATCH_BYTES = 8 * 1024 * 1024
ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark) -> None:
    """Cap the session's Arrow batch size in bytes unless it is already lower."""
    current = spark.conf.get(ARROW_BATCH_KEY, None)
    try:
        value = int(str(current)) if current else 0
    except ValueError:
        value = 0
    if value <= 0 or value > ARROW_BATCH_BYTES:
        spark.conf.set(ARROW_BATCH_KEY, str(ARROW_BATCH_BYTES))


def _run_extraction(pages: DataFrame, parse_one: Callable[[str], tuple], schema: str, keep: list[str],
                    once: bool) -> DataFrame:
    keep = [c for c in keep if c not in ("page_id", "html")]
    _bound_batches(pages.sparkSession)
    pages = pages.select(*keep, F.col("page_id").cast("long").alias("page_id"), "html").where(F.col("html").isNotNull())
    out = StructType([*(pages.schema[c] for c in keep), *StructType.fromDDL(schema)])
    ship_package(pages.sparkSession)
    parsed = pages.mapInArrow(_map_pages(parse_one, keep, out), out)
    return parsed.dropDuplicates(["page_id"]) if once else parsed


def extract_stat_rows(pages: DataFrame, keep: list[str] = (), once: bool = False) -> DataFrame:
    """Rows of the first table having classes ``statistics`` and
    ``scrollable`` on each page.

    Per page one marker row (``row_no`` 0) says whether the table was found
    and how many body rows it has; then one row per body row (rows holding
    a ``td``, numbered from 1) with the raw text of its cells.  Every row
    carries the header path of each column (one text per header row) and the
    column's flattened name.
    Cells spanning several columns or rows are repeated under each.  Pages
    without html give no rows.  With ``once``, pages stored more than once
    count once.
    """
    tables = _run_extraction(pages, _stat_table, STAT_TABLE_SCHEMA, list(keep), once)
    tables = tables.withColumn("names", F.transform("header_paths", lambda path: flatten_header(path)))
    marker = F.array(F.lit(None).cast("array<string>"))
    kept = [c for c in tables.columns if c not in ("header_paths", "names", "lines")]
    return tables.select(*kept, F.size("lines").alias("body_rows"), "header_paths", "names",
                         F.posexplode(F.concat(marker, "lines")).alias("row_no", "cells"))


def extract_schedule_rows(pages: DataFrame, keep: list[str] = (), once: bool = False, markup: bool = True) -> DataFrame:
    """Week sections of schedule pages and the rows of their games tables.

    A section is a ``div.ltbluediv`` holding a ``span.divheader``, numbered
    from 1 in page order; its games table is the first following sibling
    ``table.statistics``.  Rows: one page marker (``section_no`` null, with
    the section count), one marker per section (``row_no`` null, with the
    raw title and whether a table follows), and one row per table row
    holding a ``td`` (numbered from 1 within the section).  For each ``td``
    a row carries the text of its full-text span (null without one), the
    whole cell text (pieces stripped and joined) and, with ``markup``, the
    cell markup.  Columns named in ``keep`` are carried from each page to its
    rows.  With ``once``, pages stored more than once count once.
    """
    parsed = _run_extraction(pages, partial(_schedule_lines, markup=markup), SCHEDULE_LINES_SCHEMA, list(keep), once)
    return parsed.select(*[c for c in parsed.columns if c != "lines"], F.inline("lines"))
