"""Training jobs end to end on a made-up league in which better teams win."""

import datetime
import os

import pytest
from gridcast.operators import stats as st
from gridcast.plans import evaluation, wide

TEAMS = [f"Team {c}" for c in "ABCDEFGH"]
SEASON = 2025


def strength(team, week=0):
    return 10 * TEAMS.index(team) + week


def games():
    """(week, date, visitor, home) of every game; each week pairs all teams anew."""
    out = []
    for week in range(1, 16):
        ring = TEAMS[1:][week % 7:] + TEAMS[1:][:week % 7]
        line = [TEAMS[0], *ring]
        for i in range(4):
            pair = (line[i], line[7 - i]) if (week + i) % 2 else (line[7 - i], line[i])
            out.append((week, datetime.date(SEASON, 8, 31) + datetime.timedelta(days=7 * week), *pair))
    return out


def points(visitor, home):
    """The better team wins, at home by more."""
    return strength(visitor), strength(home) + 4


def stat_page(column, week):
    rows = "".join(f"<tr><td>{t}</td><td>{strength(t, week)}</td><td>{7 + TEAMS.index(t) % 3}</td></tr>" for t in TEAMS)
    return (f'<table class="statistics scrollable"><thead><tr><th>Team</th><th>{column}</th><th>Att</th></tr></thead>'
            f"<tbody>{rows}</tbody></table>")


def schedule_page():
    parts = []
    for week in range(1, 16):
        parts.append(f'<div class="ltbluediv"><span class="divheader">Week {week}</span></div><table class="statistics"><tbody>')
        for w, day, visitor, home in games():
            if w == week:
                away_pts, home_pts = points(visitor, home) if week < 15 else ("", "")
                parts.append(f"<tr><td>{day:%m/%d/%Y}</td><td>{visitor}</td><td>{away_pts}</td><td>{home}</td>"
                             f"<td>{home_pts}</td></tr>")
        parts.append("</tbody></table>")
    return "".join(parts)


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("league"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    write("teams", [(i, "L1", t, i) for i, t in enumerate(TEAMS)], "team_id long, league_code string, name string, priority int")
    page = ("page_id long, league_code string, season int, category string, side string, url string, "
            "fetched_at timestamp_ntz, http_status int, html string")
    season_end = datetime.datetime(SEASON + 1, 1, 10)
    write("stat_pages", [(1, "L1", SEASON, "totals", "offense", "u", season_end, 200, stat_page("Yds", 18)),
                         (2, "L1", SEASON, "downs", "defense", "u", season_end, 200, stat_page("First", 18))], page)
    midnight = datetime.datetime.combine(games()[8][1], datetime.time())  # of the third week's games
    write("stat_archive", [(11, "L1", SEASON, "totals", "offense", "u", datetime.datetime(SEASON, 9, 1), 200, stat_page("Yds", 0)),
                           (12, "L1", SEASON, "totals", "offense", "u", midnight, 200, stat_page("Yds", 1000))], page)
    write("schedule_pages", [(21, "L1", SEASON, "u", season_end, 200, schedule_page())],
          "page_id long, league_code string, season int, url string, fetched_at timestamp_ntz, http_status int, html string")
    feed = [(i, i, "L1", SEASON, w, f"{d:%m/%d/%Y}", v, h, *((5, 5) if i % 9 == 0 else points(v, h)), "final",
             datetime.datetime.combine(d, datetime.time(20)), datetime.datetime.combine(d, datetime.time(21)))
            for i, (w, d, v, h) in enumerate(games()) if w < 15]
    write("game_results", feed, "update_id long, game_id long, league_code string, season int, week int, game_date string, "
                                "visitor string, home string, visitor_pts int, home_pts int, status string, "
                                "updated_at timestamp_ntz, received_at timestamp_ntz")
    return folder


def probabilities(rows):
    return {(r.section_no, r.row_no): r.home_win_probability for r in rows}


def test_wide_matchups_hold_the_same_differences(spark, league, tmp_path):
    rows = wide.wide_matchups(spark, league, out_dir=str(tmp_path)).collect()
    assert sorted(r.batch for r in rows) == ["training"] * 56 + ["upcoming"] * 4
    for r in rows:
        assert r["Yds_overall_offense"] == strength(r.home) - strength(r.visitor)
        assert set(r.asDict()) == {*wide.GAME_COLUMNS, "batch", *(f"{m}_{s}" for m, s in (
            ("Yds", "overall_offense"), ("Att", "overall_offense"), ("First", "downs_defense"), ("Att", "downs_defense")))}


def test_pages_of_a_large_table_are_parsed_where_they_are_read(spark):
    pages = spark.range(100).selectExpr("id as page_id", "'x' as html")
    many = pages.repartition(spark.sparkContext.defaultParallelism)
    assert st.spread(many) is many
    assert st.spread(pages.coalesce(1)).rdd.getNumPartitions() > 1


def test_accuracy_reads_few_columns(spark, sf_dir):
    plan = evaluation.accuracy_by_split(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "class_scores" not in plan and "received_at" not in plan
