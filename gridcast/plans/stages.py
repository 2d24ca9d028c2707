"""Stage writers: the tables each step of the pipeline leaves behind.

``run_ingest`` writes the statistics tables (one partition per league,
season, category and side), the source audit, the games table (one
partition per league and season), the short-row report and the three game
lists; ``run_features`` the profiles and the training and scoring features;
``run_results_load`` the quarantine table and the rows fit to load.
``merge_games_table`` keeps a keyed current-state games table up to date
from feed rows, idempotently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import results as res
from gridcast.operators import schedule as sch
from gridcast.operators import stats as st
from gridcast.operators.matchups import build_features
from gridcast.plans.pages import GAME_KEY, _teams
from gridcast.session import materialize, scratch_tables
from gridcast.sources.tables import read_table, write_table


@scratch_tables()
def run_ingest(spark: SparkSession, data_dir: str, out_dir: str, final_week: int = 14,
               first_week: int = 15, as_of: str | None = None) -> dict[str, str]:
    """Parse the stored pages once and write every ingest table."""
    paths = {name: os.path.join(out_dir, name) for name in (
        "statistics", "stat_ingest_audit", "games", "short_rows", "training_scores", "upcoming_games",
        "played_upcoming_scores")}
    stat_pages = read_table(spark, data_dir, "stat_pages")
    parsed = st.parsed_stat_pages(stat_pages)
    cells = st.stat_cells(parsed, _teams(spark, data_dir))
    write_table(cells.drop("col_no", "raw"), paths["statistics"],
                partition_by=["league_code", "season", "category", "side"])
    write_table(st.ingest_audit(stat_pages, parsed), paths["stat_ingest_audit"])
    parsed = sch.parsed_schedule_pages(read_table(spark, data_dir, "schedule_pages"))
    games = materialize(sch.schedule_games(parsed, _teams(spark, data_dir)))
    write_table(games, paths["games"], partition_by=["league_code", "season"])
    write_table(sch.short_rows(parsed), paths["short_rows"])
    write_table(sch.training_games(games, final_week), paths["training_scores"])
    write_table(sch.upcoming_games(games, first_week), paths["upcoming_games"])
    if as_of is not None:
        write_table(sch.played_later_games(games, as_of, first_week), paths["played_upcoming_scores"])
    else:
        del paths["played_upcoming_scores"]
    return paths


@scratch_tables()
def run_features(spark: SparkSession, data_dir: str, out_dir: str, final_week: int = 14,
                 first_week: int = 15) -> dict[str, str]:
    """Write the long profile table and the training and scoring features."""
    paths = {name: os.path.join(out_dir, name) for name in ("profiles", "training_features", "scoring_features")}
    cells = st.latest_fetch_cells(materialize(st.stat_cells(
        st.parsed_stat_pages(read_table(spark, data_dir, "stat_pages")), _teams(spark, data_dir))))
    profiles = materialize(st.team_profiles(cells))
    write_table(profiles.select("league_code", "season", "team", "feature", "value"), paths["profiles"],
                partition_by=["league_code", "season"])
    maps = st.profile_maps(profiles)
    games = materialize(sch.schedule_games(sch.parsed_schedule_pages(read_table(spark, data_dir, "schedule_pages")),
                                           _teams(spark, data_dir)))
    out = GAME_KEY + ["week", "date_text", "home", "visitor"]
    write_table(build_features(sch.training_games(games, final_week), maps, ["league_code", "season"], out, True),
                paths["training_features"])
    write_table(build_features(sch.upcoming_games(games, first_week), maps, ["league_code", "season"], out, False),
                paths["scoring_features"])
    return paths


@scratch_tables()
def run_results_load(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Split the feed into quarantined rows (with reason) and rows fit to load."""
    paths = {"quarantine": os.path.join(out_dir, "quarantine"), "loaded": os.path.join(out_dir, "results_loaded")}
    checked = materialize(res.validate(read_table(spark, data_dir, "game_results"), _teams(spark, data_dir)))
    write_table(checked.where(F.col("reason").isNotNull()), paths["quarantine"])
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), paths["loaded"])
    return paths


GAME_STATE_COLS = ["league_code", "season", "week", "game_date", "visitor", "home", "status", "updated_at"]


def _game_states(feed: DataFrame) -> DataFrame:
    """Per game: latest row, latest final points with their recency, and the
    set of update ids seen."""
    recency = F.struct("updated_at", "update_id")
    return feed.groupBy("game_id").agg(
        F.max_by(F.struct(*GAME_STATE_COLS, "update_id"), recency).alias("r"),
        F.max_by(F.struct(recency.alias("at"), "visitor_pts", "home_pts"),
                 F.when(res.is_final(), recency)).alias("p"),
        F.array_sort(F.collect_set("update_id")).alias("update_ids"))


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_games_state(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Newest complete version of a merged games table, or None."""
    versions = _versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_path, f"version={versions[-1]}"))


def merge_games_table(spark: SparkSession, feed: DataFrame, table_path: str) -> DataFrame:
    """Merge feed rows into the keyed games table at ``table_path``.

    Each game keeps its latest row by (updated_at, update_id), the points of
    its latest final or corrected row and the set of update ids applied, so
    merging the same rows again changes nothing and keys never repeat.  The
    result is written as a new version folder (a table being read cannot be
    overwritten in place); readers take the newest complete version.
    """
    new = _game_states(feed)
    current = read_games_state(spark, table_path)
    if current is not None:
        new = new.unionByName(current.select("game_id", "r", "p", "update_ids"))
    merged = new.groupBy("game_id").agg(
        F.max_by("r", F.struct("r.updated_at", "r.update_id")).alias("r"),
        F.max_by("p", "p.at").alias("p"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("update_ids")))).alias("update_ids"))
    versions = _versions(spark, table_path)
    target = os.path.join(table_path, f"version={(versions[-1] + 1) if versions else 1}")
    merged.write.mode("overwrite").parquet(target)
    return games_view(spark.read.parquet(target))


def games_view(state: DataFrame) -> DataFrame:
    """The games table columns of a merged state."""
    return state.select(
        "game_id", "r.league_code", "r.season", "r.week", "r.game_date", "r.visitor", "r.home",
        "p.visitor_pts", "p.home_pts", "r.status", res.is_final("r.status").alias("played"),
        "r.updated_at", F.size("update_ids").cast("long").alias("updates"))
