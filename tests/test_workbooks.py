"""Workbook folders read back into one typed table."""

import os
import tempfile
import zipfile

from gridcast.plans.feed import ingest_workbooks
from gridcast.sources.workbooks import parse_workbooks, read_workbooks

SHEET = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
         '<sheetData>{rows}</sheetData></worksheet>')
PARTS = {
    "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
    "xl/workbook.xml": ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                        '<sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>'),
    "xl/_rels/workbook.xml.rels": ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/'
                                   'package/2006/relationships"><Relationship Id="rId7" Type="x" '
                                   'Target="worksheets/first.xml"/></Relationships>'),
    "xl/sharedStrings.xml": ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                             '<si><t>Team</t></si><si><t>Yds</t></si><si><t>Team 03</t></si></sst>'),
}


def _book(path, rows_xml):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in PARTS.items():
            z.writestr(name, text)
        z.writestr("xl/worksheets/first.xml", SHEET.format(rows=rows_xml))


def test_read_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="books-test-")
    _book(os.path.join(folder, "a.xlsx"),
          '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
          '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>1204</v></c></row>'
          '<row r="3"><c r="A3" t="inlineStr"><is><t>Team 11</t></is></c></row>')
    _book(os.path.join(folder, "b.xlsx"),
          '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>X</t></is></c>'
          '<c r="C2"><v>5</v></c></row>')
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    rows = sorted((os.path.basename(r["path"]), r["row_no"], r["Team"], r["Yds"])
                  for r in read_workbooks(spark, folder, "Team string, Yds int").collect())
    assert rows == [("a.xlsx", 1, "Team 03", 1204), ("a.xlsx", 2, "Team 11", None), ("b.xlsx", 1, "X", None)]


def test_broken_files_are_reported(spark):
    folder = tempfile.mkdtemp(prefix="books-test-")
    _book(os.path.join(folder, "a.xlsx"), '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                                          '<row r="2"><c r="A2" t="inlineStr"><is><t> X </t></is></c></row>')
    with open(os.path.join(folder, "a.xlsx"), "rb") as fh:
        whole = fh.read()
    files = spark.createDataFrame([("whole", whole), ("half", whole[:len(whole) // 2]), ("none", None)],
                                  "path string, content binary")
    rows = sorted(tuple(r) for r in parse_workbooks(files, "Team string").collect())
    assert rows == [("half", 0, None, "unreadable: BadZipFile"), ("none", 0, None, "empty"), ("whole", 1, "X", None)]


def test_stored_workbooks_hold_the_games_of_the_feed(spark, sf_dir):
    games = ingest_workbooks(spark, sf_dir).toPandas()
    assert not games.duplicated(["path", "row_no"]).any()
    read = games[games["problem"].isna()]
    files = spark.read.parquet(f"{sf_dir}/workbooks.parquet").select("path").distinct().count()
    assert read["path"].nunique() + (~games["problem"].isna()).sum() == files
    assert read["Week"].between(1, 14).all() and (read["Home"] == read["Home"].str.strip()).all()
    assert read["Home_pts"].notna().mean() > 0.9
