"""Final standings of a running season, forecast from results and chances.

Each league's open games are played out many times.  A league's season is
handed to several tasks, each with its share of the rounds; a task holds the
wins of every team in its rounds, not the rounds of every game.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package, stored

# 20,000 rounds keep a chance within 0.02 of its true value by more than five standard errors.
TASKS_PER_LEAGUE = 8
ROUNDS_PER_TASK = 2500
# What a home team can expect of a game that no model has scored.
EVEN_CHANCE = 0.5


def newest_chances(predictions: DataFrame, model: str) -> DataFrame:
    """Newest valid home-win probability of every upcoming game by one model."""
    valid = predictions.where((F.col("model") == model) & (F.col("split") == "upcoming") & F.col("game_id").isNotNull() &
                              F.col("home_win_probability").between(0, 1))
    return valid.groupBy("game_id").agg(
        F.max_by("home_win_probability", F.struct("scored_at", "prediction_id")).alias("chance"))


def play_out(teams: pd.DataFrame, games: pd.DataFrame, seed: list[int]) -> np.ndarray:
    """In how many rounds each team has no team of its league above it."""
    random = np.random.default_rng(seed)
    place = {team: i for i, team in enumerate(teams["team"])}
    wins = np.repeat(teams["wins"].to_numpy("int64")[:, None], ROUNDS_PER_TASK, axis=1)
    for home, visitor, chance in games[["home", "visitor", "chance"]].itertuples(index=False):
        won = random.random(ROUNDS_PER_TASK) < chance
        wins[place[home]] += won
        wins[place[visitor]] += ~won
    return (wins == wins.max(axis=0)).sum(axis=1)


def forecast_standings(games: DataFrame, chances: DataFrame) -> DataFrame:
    """One row per team with a game: results so far, expected wins, and the
    chance that no team of its league ends with more wins.

    ``games`` are those of one season.  Played ones need both points; in open
    ones the home team wins with its chance, else the visitor.  The same rows
    give the same forecast.
    """
    ship_package(games.sparkSession)
    complete = games.where(~F.col("played") | (F.col("home_pts").isNotNull() & F.col("visitor_pts").isNotNull()))
    games = stored(complete.join(chances, "game_id", "left").select(
        "game_id", "league_code", "home", "visitor", "played", (F.col("home_pts") - F.col("visitor_pts")).alias("margin"),
        F.coalesce("chance", F.lit(EVEN_CHANCE)).alias("chance")), "season-games")
    sides = games.select("league_code", "played", F.inline(F.array(
        F.struct(F.col("home").alias("team"), F.col("margin").alias("margin"), F.col("chance").alias("chance")),
        F.struct(F.col("visitor").alias("team"), (-F.col("margin")).alias("margin"), (1 - F.col("chance")).alias("chance")))))
    played = F.col("played")
    table = stored(sides.groupBy("league_code", "team").agg(
        F.count_if(played & (F.col("margin") > 0)).alias("wins"), F.count_if(played & (F.col("margin") == 0)).alias("ties"),
        F.count_if(played & (F.col("margin") < 0)).alias("losses"), F.count_if(~played).alias("open_games"),
        # Decimals add up to the same sum in any order of the rows.
        F.coalesce(F.sum(F.when(~played, F.col("chance").cast("decimal(20,18)"))).cast("double"), F.lit(0.0))
        .alias("chances")), "standings")

    def share(key: tuple, teams: pd.DataFrame, games: pd.DataFrame) -> pd.DataFrame:
        league, task = key
        teams = teams.sort_values("team")
        first = play_out(teams, games.sort_values("game_id"), [zlib.crc32(league.encode()), int(task)])
        return pd.DataFrame({"league_code": league, "team": teams["team"], "first": first})

    tasks = F.explode(F.sequence(F.lit(1), F.lit(TASKS_PER_LEAGUE))).alias("task")
    rounds = table.select("league_code", "team", "wins", tasks).groupBy("league_code", "task").cogroup(
        games.where("not played").select("game_id", "league_code", "home", "visitor", "chance", tasks)
        .groupBy("league_code", "task")).applyInPandas(share, "league_code string, team string, first long")
    first = rounds.groupBy("league_code", "team").agg(
        (F.sum("first") / (TASKS_PER_LEAGUE * ROUNDS_PER_TASK)).alias("first_chance"))
    return table.join(first, ["league_code", "team"]).select(
        "league_code", "team", "wins", "ties", "losses", "open_games",
        (F.col("wins") + F.col("chances")).alias("expected_wins"), "first_chance")
