"""Page jobs on small made-up pages whose expected rows the test states."""

import datetime
import os
import tempfile

import pytest

from gridcast.plans import pages as P

LEAGUE = "L1"
# made-up team dictionary; "North Team 11" contains "Team 11"
TEAMS = [(1, LEAGUE, "Test League", "Team 03", "T03", 1, ["T03"]),
         (2, LEAGUE, "Test League", "Team 11", "T11", 2, None),
         (3, LEAGUE, "Test League", "North Team 11", None, 3, None)]

STAT_TOTALS = """<html><body><p>intro<br>text</p>
<table class="statistics scrollable"><thead>
<tr><th></th><th></th><th colspan="2">Returns</th></tr>
<tr><th>Team</th><th>Gms</th><th>Yds</th><th>Lg</th></tr></thead>
<tbody>
<tr><td><span class="d-none d-xl-inline">Team 03</span><span>T03</span></td><td>14</td><td>1,204</td><td>99t</td></tr>
<tr><td>North Team 11 (7-3)</td><td>14</td><td>--</td><td>12</td></tr>
<tr><td>League Total</td><td>28</td><td>2,000</td><td>99</td></tr>
</tbody></table></body></html>"""

STAT_SCORING = """<table class="statistics scrollable"><thead>
<tr><th></th><th colspan="2">Kicking</th></tr>
<tr><th>Team</th><th>FG</th><th>PAT</th></tr></thead>
<tbody><tr><td> Team 11 </td><td>3/4</td><td>2/0</td></tr>
<tr><td>Team 03</td><td></td><td>1/2/3</td></tr></tbody></table>"""

SCHEDULE = """<html><body>
<div class="ltbluediv"><span class="divheader">Week 1</span></div>
<table class="statistics"><tbody>
<tr class="day"><th colspan="5">Sunday</th></tr>
<tr><td><span class="d-none d-xl-inline">09/04/2025</span><span>9/4</span></td>
<td><span class="d-none d-xl-inline">Team 03</span><span>T03</span></td><td>20</td><td>Team 11<br></td><td>24</td></tr>
<tr><td>TBD</td><td>Team 11</td><td></td><td>Team 03</td><td></td></tr>
</tbody></table>
<div class="ltbluediv">advert</div><table class="statistics"><tbody><tr><td>x</td></tr></tbody></table>
<div class="ltbluediv"><span class="divheader">Week 2</span></div>
<table class="statistics"><tbody>
<tr><td>9/11/2025</td><td>Team 03</td><td>7</td></tr>
<tr><td>9/11/2025</td><td>north team 11</td><td>10</td><td>Team 03</td><td>10</td></tr>
</tbody></table>
<div class="ltbluediv"><span class="divheader">Week 1</span></div>
<table class="statistics"><tbody>
<tr><td>09/05/2025</td><td>Team 11</td><td>3</td><td>Team 03</td><td>17</td></tr>
</tbody></table>
<div class="ltbluediv"><span class="divheader">Week 15</span></div>
<table class="statistics"><tbody>
<tr><td>12/14/2025</td><td>Team 03</td><td>1</td><td>Team 11</td><td>2</td></tr>
<tr><td>12/15/2025</td><td>Team 11</td><td></td><td>Team 03</td><td></td></tr>
</tbody></table></body></html>"""


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="pages-test-")
    ts = datetime.datetime(2025, 12, 20, 10, 0)
    spark.createDataFrame(TEAMS, "team_id long, league_code string, league_name string, name string, "
                                 "short_code string, priority int, aliases array<string>").write.parquet(
        os.path.join(folder, "teams.parquet"))
    stat_rows = [
        (1, LEAGUE, 2025, "totals", "offense", "u1", ts, 200, STAT_TOTALS),
        (1, LEAGUE, 2025, "totals", "offense", "u1", ts, 200, STAT_TOTALS),
        (2, LEAGUE, 2025, "scoring", "offense", "u2", ts, 200, STAT_SCORING),
        (3, LEAGUE, 2025, "passing", "offense", "u3", ts, 503, None),
        (4, LEAGUE, 2025, "rushing", "offense", "u4", ts, 200, "<table class='statistics'><tr><td>x</td></tr></table>"),
        (5, LEAGUE, 2025, "totals", "offense", "u1", ts - datetime.timedelta(days=30), 200,
         STAT_TOTALS.replace("1,204", "1,000")),
    ]
    spark.createDataFrame(stat_rows, "page_id long, league_code string, season int, category string, side string, "
                                     "url string, fetched_at timestamp_ntz, http_status int, html string").write.parquet(
        os.path.join(folder, "stat_pages.parquet"))
    sched = [(10, LEAGUE, 2025, "s", ts, 200, SCHEDULE), (11, LEAGUE, 2025, "s", ts + datetime.timedelta(days=1), 404, None),
             (12, LEAGUE, 2025, "s", ts - datetime.timedelta(days=5), 200, SCHEDULE.replace("Week 15", "Week 16"))]
    spark.createDataFrame(sched, "page_id long, league_code string, season int, url string, "
                                 "fetched_at timestamp_ntz, http_status int, html string").write.parquet(
        os.path.join(folder, "schedule_pages.parquet"))
    return folder


def test_ingest_stat_pages(spark, data_dir):
    rows = {(r["page_id"], r["row_no"], r["team"], r["metric"]): r["value"]
            for r in P.ingest_stat_pages(spark, data_dir).collect()}
    assert rows == {
        (1, 1, "Team 03", "Gms"): 14.0, (1, 1, "Team 03", "Returns Yds"): 1204.0, (1, 1, "Team 03", "Returns Lg"): None,
        (1, 2, "Team 11", "Gms"): 14.0, (1, 2, "Team 11", "Returns Yds"): None, (1, 2, "Team 11", "Returns Lg"): 12.0,
        (1, 3, "League Total", "Gms"): 28.0, (1, 3, "League Total", "Returns Yds"): 2000.0,
        (1, 3, "League Total", "Returns Lg"): 99.0,
        (5, 1, "Team 03", "Gms"): 14.0, (5, 1, "Team 03", "Returns Yds"): 1000.0, (5, 1, "Team 03", "Returns Lg"): None,
        (5, 2, "Team 11", "Gms"): 14.0, (5, 2, "Team 11", "Returns Yds"): None, (5, 2, "Team 11", "Returns Lg"): 12.0,
        (5, 3, "League Total", "Gms"): 28.0, (5, 3, "League Total", "Returns Yds"): 2000.0,
        (5, 3, "League Total", "Returns Lg"): 99.0,
        (2, 1, "Team 11", "Kicking FG"): 0.75, (2, 1, "Team 11", "Kicking PAT"): 0.0,
        (2, 2, "Team 03", "Kicking FG"): None, (2, 2, "Team 03", "Kicking PAT"): 0.0,
    }


def test_stat_ingest_audit(spark, data_dir):
    audit = {(r["category"], r["side"]): (r["outcome"], r["rows"]) for r in P.stat_ingest_audit(spark, data_dir).collect()}
    assert len(audit) == 16
    assert audit[("totals", "offense")] == ("saved", 3)
    assert audit[("scoring", "offense")] == ("saved", 2)
    assert audit[("passing", "offense")] == ("failed", 0)
    assert audit[("rushing", "offense")] == ("no_table", 0)
    assert audit[("downs", "defense")] == ("missing", 0)


def test_flatten_headers(spark, data_dir):
    got = {(r["category"], tuple(r["path"])): (r["name"], r["collides"]) for r in P.flatten_headers(spark, data_dir).collect()}
    assert got[("totals", ("Returns", "Lg"))] == ("Returns Lg", False)
    assert got[("totals", ("", "Team"))] == ("Team", False)


def test_ingest_schedule_pages(spark, data_dir):
    rows = sorted((r["section_no"], r["row_no"], r["week"], r["date_text"], r["game_date"], r["visitor"],
                   r["visitor_pts"], r["home"], r["home_pts"])
                  for r in P.ingest_schedule_pages(spark, data_dir).collect())
    d = datetime.date
    assert rows == [
        (2, 2, 2, "9/11/2025", d(2025, 9, 11), "north team 11", 10, "Team 03", 10),
        (3, 1, 1, "09/05/2025", d(2025, 9, 5), "Team 11", 3, "Team 03", 17),
        (4, 1, 15, "12/14/2025", d(2025, 12, 14), "Team 03", 1, "Team 11", 2),
        (4, 2, 15, "12/15/2025", d(2025, 12, 15), "Team 11", None, "Team 03", None),
    ]


def test_last_section_wins(spark, data_dir):
    rows = {(r["page_id"], r["week"]): (r["sections"], r["kept_section"], r["dropped_rows"])
            for r in P.last_section_wins(spark, data_dir).collect()}
    assert rows == {(10, 1): (2, 3, 2), (12, 1): (2, 3, 2)}


def test_played_upcoming_scores(spark, data_dir):
    rows = [(r["week"], r["game_date"]) for r in P.played_upcoming_scores(spark, data_dir, as_of="2025-12-15").collect()]
    assert rows == [(15, datetime.date(2025, 12, 14))]


def test_matchups_are_antisymmetric(spark, data_dir):
    games = P.build_matchups(spark, data_dir).collect()
    by_pair = {(g["home"], g["visitor"]): g["features"] for g in games}
    f = by_pair[("Team 03", "Team 11")]
    assert f["Returns Lg_overall_offense"] is None
    assert f["Returns Yds_overall_offense"] is None
    assert "Gms_overall_offense" not in f
    assert f["Kicking FG_scoring_offense"] is None
    assert f["Kicking PAT_scoring_offense"] == 0.0


def test_parse_week_headers(spark, data_dir):
    got = {r["header"]: r["week"] for r in P.parse_week_headers(spark, data_dir).collect()}
    assert got == {"Week 1": 1, "Week 2": 2, "Week 15": 15, "Week 16": 16}


def test_preferred_cell_text(spark, data_dir):
    got = {r["cell_html"]: r["text"] for r in P.preferred_cell_text(spark, data_dir).collect()}
    date_cell = '<td><span class="d-none d-xl-inline">09/04/2025</span><span>9/4</span></td>'
    assert got[date_cell] == "09/04/2025"
    assert got["<td>Team 11<br></td>"] == "Team 11"
    assert "<td>Team 03</td>" in got


def test_cell_parsers_on_page_cells(spark, data_dir):
    ratios = {r["raw"]: r["value"] for r in P.parse_ratio_cells(spark, data_dir).collect()}
    assert ratios == {"3/4": 0.75, "2/0": 0.0, "": None, "1/2/3": 0.0}
    numbers = {r["raw"]: r["value"] for r in P.parse_numbers(spark, data_dir).collect()}
    assert numbers["1,204"] == 1204.0 and numbers["--"] is None and numbers["99t"] is None


def test_stat_snapshot_changes(spark, data_dir):
    rows = {(r["team"], r["metric"]): (r["previous"], r["current"], r["change"])
            for r in P.stat_snapshot_changes(spark, data_dir).collect()}
    assert rows[("Team 03", "Returns Yds")] == (1000.0, 1204.0, 204.0)
    assert rows[("Team 11", "Returns Yds")] == (None, None, None)
