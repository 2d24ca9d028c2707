"""Jobs over the results feed and the workbooks of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import parse_date, strip_key
from gridcast.operators import results as res
from gridcast.operators import standings
from gridcast.operators.names import canonicalize, combined_name_map, name_map, team_map
from gridcast.operators.ratings import team_ratings
from gridcast.operators.reconcile import reconcile_games
from gridcast.plans.pages import listed_games
from gridcast.plans.stages import merge_games_table, run_results_load
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import read_table, written
from gridcast.sources.workbooks import parse_workbooks

# Columns of a scores workbook.
SCORES = "Week int, Date string, Visitor string, Visitor_pts int, Home string, Home_pts int"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_results")


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams").select("league_code", "name", "priority")


def _raw_names(feed: DataFrame) -> DataFrame:
    return feed.select("league_code", F.explode(F.array("home", "visitor")).alias("raw"))


def upsert_game_results(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the feed into the keyed games table at ``table_path`` (by default
    a new one) and return the current state of every game."""
    return merge_games_table(spark, _feed(spark, data_dir), table_path or scratch_path(spark, "games"))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games of the stored scores workbooks, the latest version of each file.

    A workbook that can't be read gives one row that names the problem.
    """
    files = read_table(spark, data_dir, "workbooks")
    latest = files.groupBy("path").agg(F.max_by("workbook_id", F.struct("modified_at", "workbook_id")).alias("workbook_id"))
    games = parse_workbooks(files.join(latest, ["path", "workbook_id"], "left_semi"), SCORES)
    return games.dropDuplicates(["path", "row_no"])  # Files stored more than once count once.


def late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows received more than a day after their source time."""
    return res.late_arrivals(_feed(spark, data_dir))


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest week with a final result per league-season."""
    return res.latest_week(_feed(spark, data_dir))


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose result changed after the first final."""
    return res.corrections(_feed(spark, data_dir))


def parse_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed date of every distinct date text of the feed."""
    raw = _feed(spark, data_dir).select(F.col("game_date").alias("raw")).distinct()
    return raw.select("raw", parse_date("raw").alias("parsed"))


def strip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct team text of the feed with outer white space removed."""
    raw = _raw_names(_feed(spark, data_dir)).select("raw").distinct()
    stripped = strip_key("raw")
    return raw.select("raw", stripped.alias("stripped"), (stripped != F.col("raw")).alias("changed"))


def canonicalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical name of every distinct (league, team text) of the feed."""
    return name_map(_raw_names(_feed(spark, data_dir)), _teams(spark, data_dir))


def quarantine_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows that fail validation, with the first failed check.

    Writes them to a quarantine table and the passing rows to the loaded
    results.
    """
    paths = run_results_load(spark, data_dir, out_dir or scratch_path(spark, "results-load"))
    return spark.read.parquet(paths["quarantine"]).select("update_id", "game_id", "reason")


def rate_teams(spark: SparkSession, data_dir: str, final_week: int = 14) -> DataFrame:
    """Team ratings of every league-season from the point margins of its valid games."""
    valid = res.validate(_feed(spark, data_dir), _teams(spark, data_dir)).where(F.col("reason").isNull())
    games = res.latest_final_results(valid, ["league_code", "season", "week", "home", "visitor", "home_pts", "visitor_pts"])
    return team_ratings(games.where(F.col("week").between(1, final_week)))


def approx_distinct_pairings(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordered (home, visitor) pairings per league.

    A HyperLogLog++ sketch per league with relative standard deviation
    ``rsd``; sketches merge map-side, so no pair list is ever shuffled.
    """
    feed = _feed(spark, data_dir).select("league_code", "home", "visitor")
    named = canonicalize(feed, _teams(spark, data_dir), ["home", "visitor"])
    return named.groupBy("league_code").agg(
        F.approx_count_distinct(F.xxhash64("home", "visitor"), rsd).alias("pairings"))


def reconcile_schedule(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Games of the schedule pages matched with those of the feed, league-seasons
    without a usable schedule page left out.

    Writes the games on which the two disagree.
    """
    teams = read_table(spark, data_dir, "teams")
    listed = materialize(listed_games(spark, data_dir).where(F.col("week") >= 1))
    feed = res.upsert_games(_feed(spark, data_dir)).join(
        listed.select("league_code", "season").distinct(), ["league_code", "season"], "left_semi")
    feed = materialize(feed.withColumn("game_date", parse_date("game_date")))
    schedule, results = (canonicalize(games, teams, ["home", "visitor"], rule=combined_name_map) for games in (listed, feed))
    games = materialize(reconcile_games(schedule, results))
    written(games.where(F.col("outcome") != "agree"), out_dir, "schedule_disagreements")
    return games


def forecast_standings(spark: SparkSession, data_dir: str, season: int = 2026, model: str = "classical") -> DataFrame:
    """Standings of a running season so far and how they are likely to end.

    Games with an unknown team, or one team on both sides, are left out.
    """
    games = materialize(res.upsert_games(_feed(spark, data_dir)).where(F.col("season") == season))
    games = canonicalize(games, read_table(spark, data_dir, "teams"), ["home", "visitor"], rule=team_map)
    chances = standings.newest_chances(read_table(spark, data_dir, "predictions"), model)
    return standings.forecast_standings(games.where(F.col("home") != F.col("visitor")), chances)
