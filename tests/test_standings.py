"""Standings, reconciliation and gap filling on made-up games, against plain versions."""

import itertools
from datetime import date

import pytest
from gridcast.operators.names import combined_name_map, team_map
from gridcast.operators.reconcile import reconcile_games
from gridcast.operators.standings import forecast_standings

TEAMS = [("L1", "Ants", "ANT", 1), ("L1", "ANTS", "AN2", 2), ("L1", "Bees", None, 3), ("L1", "Cats", "bees", 4), ("L2", "Dogs", "ANT", 1)]


def test_team_lookup(spark):
    teams = spark.createDataFrame(TEAMS, "league_code string, name string, short_code string, priority int")
    want = {("L1", "ANTS"): "ANTS", ("L1", " ants "): "Ants", ("L1", "ANT"): "Ants", ("L1", "bees"): "Bees", ("L2", "ANT"): "Dogs",
            ("L1", "Old Bees"): None, ("L2", "Ants"): None}
    names = spark.createDataFrame(list(want) * 2, "league_code string, raw string")
    assert {(r.league_code, r.raw): r.canonical for r in team_map(names, teams).collect()} == want
    both = {(r.league_code, r.raw): r.canonical for r in combined_name_map(names, teams).collect()}
    assert both == want | {("L1", "Old Bees"): "Bees", ("L2", "Ants"): "Ants"}


GAMES = [  # game, league, home, visitor, home points, visitor points, played
    (1, "L1", "A", "B", 3, 1, True), (2, "L1", "C", "A", 2, 2, True), (3, "L1", "B", "C", None, 2, True),
    (4, "L1", "A", "B", None, None, False), (5, "L1", "B", "C", None, None, False), (6, "L1", "C", "A", None, None, False),
    (7, "L1", "B", "C", None, None, False), (8, "L2", "A", "Z", 0, 1, True)]
CHANCES = {4: 0.3, 5: 0.8, 6: 0.45}


def test_forecast_equals_all_outcomes(spark):
    games = spark.createDataFrame(GAMES, "game_id long, league_code string, home string, visitor string, home_pts int, "
                                         "visitor_pts int, played boolean")
    chances = spark.createDataFrame(list(CHANCES.items()), "game_id long, chance double")
    found = {(r.league_code, r.team): r for r in forecast_standings(games, chances).collect()}
    assert {k: (r.wins, r.ties, r.losses, r.open_games) for k, r in found.items()} == {
        ("L1", "A"): (1, 1, 0, 2), ("L1", "B"): (0, 0, 1, 3), ("L1", "C"): (0, 1, 0, 3), ("L2", "A"): (0, 0, 1, 0), ("L2", "Z"): (1, 0, 0, 0)}
    first, expected = dict.fromkeys("ABC", 0.0), dict.fromkeys("ABC", 0.0)
    still_open = [g for g in GAMES if not g[-1]]
    for results in itertools.product((True, False), repeat=len(still_open)):
        wins, chance = {"A": 1, "B": 0, "C": 0}, 1.0
        for game, home_won in zip(still_open, results):
            p = CHANCES.get(game[0], 0.5)
            chance *= p if home_won else 1 - p
            wins[game[2] if home_won else game[3]] += 1
        for team, n in wins.items():
            expected[team] += chance * n
            first[team] += chance * (n == max(wins.values()))
    for team in "ABC":
        assert found["L1", team].expected_wins == pytest.approx(expected[team])
        assert found["L1", team].first_chance == pytest.approx(first[team], abs=0.02)
    assert (found["L2", "A"].first_chance, found["L2", "Z"].first_chance) == (0, 1)
    again = forecast_standings(games.repartition(3), chances).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found.values()))


def test_reconciliation(spark):
    day, later = date(2025, 9, 6), date(2025, 9, 7)
    listed = {"A": [(day, 1, 2)], "B": [(day, 1, 2)], "C": [(day, 1, 2)], "D": [(None, None, None)], "E": [(day, 1, None)],
              "F": [(day, 1, 2)] * 2, "G": [(day, 1, 2)], None: [(day, 1, 2)], "I": [(None, 1, 2)]}
    fed = {"A": [(day, 1, 2)], "B": [(later, 3, 2)], "C": [(day, 3, 2)], "D": [(day, 1, 2)], "E": [(day, None, 2)], "F": [(day, 1, 2)],
           "H": [(day, 1, 2)] * 2, "I": [(day, 1, 2)]}
    want = {"A": "agree", "B": "date", "C": "points", "D": "unscored", "E": "agree", "F": "repeated", "G": "schedule_only",
            "H": "feed_only", None: "schedule_only", "I": "agree"}
    schema = ("league_code string, season int, week int, home string, visitor string, game_date date, home_pts int, visitor_pts int")
    schedule, feed = (spark.createDataFrame([("L", 2025, 1, home, "V", *r) for home, rows in games.items() for r in rows], schema)
                      for games in (listed, fed))
    found = {r.home: r for r in reconcile_games(schedule, feed).collect()}
    assert {home: r.outcome for home, r in found.items()} == want
    assert {home: (r.schedule_rows, r.feed_games) for home, r in found.items()} == {
        home: (len(listed.get(home, [])), len(fed.get(home, []))) for home in want}
