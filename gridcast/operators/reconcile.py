"""Games of two sources matched by league-season, week and team pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME = ["league_code", "season", "week", "home", "visitor"]


def reconcile_games(schedule: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per game of either source, with how often each has it and the
    first way in which they disagree.

    Both have the columns of ``GAME``, ``game_date`` (a date), ``home_pts`` and
    ``visitor_pts``.  Rows are counted per game and source before they meet.
    """
    details = ["game_date", "home_pts", "visitor_pts"]
    rows = schedule.select(*GAME, *details, F.lit(True).alias("listed")).unionByName(
        feed.select(*GAME, *details, F.lit(False).alias("listed")))

    def only(listed: bool) -> F.Column:
        """Details of a source's game; they matter only where it has one."""
        return F.max(F.when(F.col("listed") == listed, F.struct(*details)))

    games = rows.groupBy(*GAME).agg(
        F.count_if("listed").alias("schedule_rows"), F.count_if(~F.col("listed")).alias("feed_games"),
        only(True).alias("s"), only(False).alias("f"))
    scored = {side: F.col(f"{side}.home_pts").isNotNull() & F.col(f"{side}.visitor_pts").isNotNull() for side in "sf"}
    other_points = (F.col("s.home_pts") != F.col("f.home_pts")) | (F.col("s.visitor_pts") != F.col("f.visitor_pts"))
    outcome = (F.when(F.col("feed_games") == 0, "schedule_only")
               .when(F.col("schedule_rows") == 0, "feed_only")
               .when((F.col("schedule_rows") > 1) | (F.col("feed_games") > 1), "repeated")
               .when(F.col("s.game_date") != F.col("f.game_date"), "date")
               .when(scored["s"] & scored["f"] & other_points, "points")
               .when(scored["s"] != scored["f"], "unscored")
               .otherwise("agree"))
    return games.select(*GAME, "schedule_rows", "feed_games", outcome.alias("outcome"))
