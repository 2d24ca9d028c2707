"""Matchups as a wide table, one column per statistic.

Spreadsheet users and column-based models read games this way.  The
statistics pass through a folder of tables named by season, category and
side, the form in which they are handed to others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import columns as C
from gridcast.operators import schedule as sch
from gridcast.operators import stats as st
from gridcast.plans.pages import GAME_KEY, latest_cells, listed_games
from gridcast.session import materialize, scratch_path
from gridcast.sources.tables import scan_tables, write_table

GAME_COLUMNS = [*GAME_KEY, "week", "date_text", "home", "visitor"]


def write_statistics_family(cells: DataFrame, folder: str) -> None:
    """Write one table ``<season>_<category>_<side>`` per statistics source."""
    name = F.concat_ws("_", "season", "category", "side")
    write_table(cells.select("league_code", "team", "row_no", "metric", "value", name.alias("table")), folder,
                partition_by=["table"])


def team_columns(stats: DataFrame) -> DataFrame:
    """One row per team of a league-season (``team_key``), one column per
    statistic.  The names are bounded by the width of the statistics tables."""
    named = stats.select(team_key("team"), "row_no", "value", st.feature_name("metric", "category", "side").alias("feature"))
    named = materialize(named)
    names = sorted(r.feature for r in named.select("feature").distinct().collect())
    wide = named.groupBy("team_key").pivot("feature", names).agg(F.min_by("value", "row_no"))
    return C.drop_columns(wide, contains=[st.GAME_COUNT_MARKER])


def team_key(team: str) -> F.Column:
    return F.concat_ws("|", "league_code", "season", team).alias("team_key")


def wide_matchups(spark: SparkSession, data_dir: str, final_week: int = 14, first_week: int = 15,
                  out_dir: str | None = None) -> DataFrame:
    """Played training games and upcoming games with the home-minus-visitor
    difference of every statistic in a column of its own."""
    folder = os.path.join(out_dir or scratch_path(spark, "wide"), "statistics_by_name")
    write_statistics_family(latest_cells(spark, data_dir), folder)
    teams = materialize(team_columns(scan_tables(spark, folder)))
    games = materialize(listed_games(spark, data_dir))
    batches = C.union_batches([
        sch.training_games(games, final_week).withColumn("batch", F.lit("training")),
        sch.upcoming_games(games, first_week).withColumn("batch", F.lit("upcoming"))])
    for side in ("home", "visitor"):
        columns = C.suffix_columns(teams, "team_key", f"_{side}").withColumnRenamed("team_key", f"key_{side}_team")
        batches = batches.join(columns, team_key(side) == F.col(f"key_{side}_team"), "left")
    diffs = C.pair_diffs(batches)
    features = [c for c in diffs.columns if c.endswith("_diff")]
    return C.select_rename(diffs, {c: c for c in [*GAME_COLUMNS, "batch"]} | {c: c.removesuffix("_diff") for c in features})
