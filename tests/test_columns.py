"""Wide-table column operators and the table-family scan."""

import os
import tempfile

from gridcast.operators import columns as C
from gridcast.sources.tables import scan_tables


def test_select_drop_suffix(spark):
    df = spark.createDataFrame([(1, "A", 3, 4, 5)], "Week int, Team string, Gms int, `Passing Yds` int, OT int")
    assert C.select_rename(df, {"Team": "team", "Week": "week"}).columns == ["team", "week"]
    assert C.drop_columns(df, names=["OT", "Absent"], contains=["Gms"]).columns == ["Week", "Team", "Passing Yds"]
    assert C.suffix_columns(df, "Team", "_x").columns == ["Week_x", "Team", "Gms_x", "Passing Yds_x", "OT_x"]


def test_pair_diffs(spark):
    df = spark.createDataFrame([("g", "10", "4", "30:15", "4", "7")],
                               "Game string, a_home string, a_visitor string, b_home string, b_visitor string, "
                               "c_home string")
    out = C.pair_diffs(df)
    assert out.columns == ["Game", "a_diff", "b_diff"]
    r = out.first()
    assert (r["a_diff"], r["b_diff"]) == (6.0, None)


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "week int, home string")
    b = spark.createDataFrame([(1, "x", 3)], "week int, home string, home_pts int")
    rows = sorted((tuple(r) for r in C.union_batches([a, b, a]).collect()), key=str)
    assert rows == sorted([(1, "x", None), (1, "x", None), (1, "x", 3)], key=str)


def test_scan_tables_reads_names(spark):
    folder = tempfile.mkdtemp(prefix="family-test-")
    for season, cat, side, v in [(2025, "kickoff-returns", "offense", 1), (2024, "totals", "defense", 2)]:
        with open(os.path.join(folder, f"{season}_{cat}_{side}.csv"), "w") as fh:
            fh.write(f"Team,Yds\nTeam 03,{v}\n")
    rows = sorted((r["season"], r["category"], r["side"], r["Team"], r["Yds"])
                  for r in scan_tables(spark, folder, "csv").collect())
    assert rows == [(2024, "totals", "defense", "Team 03", 2), (2025, "kickoff-returns", "offense", "Team 03", 1)]
