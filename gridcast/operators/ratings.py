"""Team ratings from point margins."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package

RATING = "league_code string, season int, team string, games long, rating double, home_edge double"


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings and home edge of one league-season.

    ``pairs`` has one row per (home, visitor) with its number of games ``n``
    and their total ``margin``.  Of several solutions the one with the
    smallest squares is taken.
    """
    teams = sorted({*pairs["home"], *pairs["visitor"]})
    place = {t: i for i, t in enumerate(teams)}
    home, visitor = pairs["home"].map(place).to_numpy(), pairs["visitor"].map(place).to_numpy()
    n, row = pairs["n"].to_numpy(float), np.arange(len(pairs))
    terms = np.zeros((len(pairs), len(teams) + 1))
    terms[row, home] += 1
    terms[row, visitor] -= 1
    terms[:, -1] = 1
    weight = np.sqrt(n)
    found = np.linalg.lstsq(terms * weight[:, None], pairs["margin"].to_numpy(float) / weight, rcond=None)[0]
    games = np.bincount(home, n, len(teams)) + np.bincount(visitor, n, len(teams))
    return pd.DataFrame({"league_code": pairs["league_code"].iloc[0], "season": pairs["season"].iloc[0], "team": teams,
                         "games": games.astype(int), "rating": found[:-1], "home_edge": found[-1]})


def team_ratings(games: DataFrame) -> DataFrame:
    """Ratings per league-season.  Games are first added up per pair of
    teams, so a group never holds more rows than a league has pairs."""
    ship_package(games.sparkSession)
    pairs = games.groupBy("league_code", "season", "home", "visitor").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("home_pts") - F.col("visitor_pts")).alias("margin"))
    return pairs.groupBy("league_code", "season").applyInPandas(solve_ratings, RATING)
