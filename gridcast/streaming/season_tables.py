"""Season tables kept up to date as new pages arrive.

Statistics and schedule pages arrive as one stream.  Its state remembers the
pages seen, so each micro-batch parses only new ones and stores what they say.
Games, profiles and features are then built anew from stored tables, only for
the league-seasons that the batch touches.

Every table is a folder with one part per micro-batch, ``batch_id=N``.  A
retried batch overwrites its own parts, but keeps pages that it has parsed.
Statistics are the rows of all parts.  Of the other tables, the part of the
last batch that touched a league-season counts.  ``compact_season_tables``
merges the parts of past batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import schedule as sch
from gridcast.operators import stats as st
from gridcast.operators.matchups import build_features
from gridcast.session import scratch_tables
from gridcast.sources.tables import table_exists

SEASON = ["league_code", "season"]
GAME_COLUMNS = [*SEASON, "section_no", "row_no", "week", "date_text", "home", "visitor"]
PAGE_SCHEMA = "page_id long, league_code string, season int, fetched_at timestamp_ntz, http_status int, html string"
#: Tables whose rows of a league-season are replaced as a whole.
REPLACED = ("games", "profiles", "training_features", "scoring_features")
#: Tables to which each batch adds rows.  Parsed statistics pages are not read again by later batches.
ADDED = ("schedule_rows", "statistics", "touched")
#: Part that holds the rows of all batches merged by a compaction.
MERGED = -1


def read_page_stream(spark: SparkSession, stat_folder: str, schedule_folder: str) -> DataFrame:
    """Pages landing as Parquet files in two folders; schedule pages have no category."""
    stats = spark.readStream.schema(f"{PAGE_SCHEMA}, category string, side string").parquet(stat_folder)
    schedules = spark.readStream.schema(PAGE_SCHEMA).parquet(schedule_folder)
    return stats.unionByName(schedules, allowMissingColumns=True)


def _current_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current rows of a table with the batch that wrote them."""
    rows = spark.read.parquet(os.path.join(root, name))
    if name in REPLACED:
        last = spark.read.parquet(os.path.join(root, "touched")).groupBy(*SEASON).agg(F.max("batch_id").alias("batch_id"))
        rows = rows.join(last, [*SEASON, "batch_id"], "left_semi")
    return rows


def read_season_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current rows of one of the stored tables."""
    return _current_rows(spark, root, name).drop("batch_id")


def compact_season_tables(spark: SparkSession, root: str, target: str) -> None:
    """Write the current rows of all tables to the new folder ``target``, past
    batches merged into one part.

    Run it while the stream is stopped, then go on with ``target`` in place of
    ``root`` and the same checkpoint.  The last batch keeps its own part, as
    the stream may still repeat it.  ``root`` is left as it is.
    """
    last = spark.read.parquet(os.path.join(root, "touched")).agg(F.max("batch_id")).first()[0]
    for name in (*ADDED, *REPLACED):
        rows = _current_rows(spark, root, name)
        for part, of_part in ((MERGED, F.col("batch_id") < last), (last, F.col("batch_id") == last)):
            kept = rows.where(of_part).drop("batch_id").hint("rebalance")
            (kept.distinct() if name == "touched" else kept).write.parquet(os.path.join(target, name, f"batch_id={part}"))


def run_season_tables(pages: DataFrame, teams: DataFrame, root: str, checkpoint: str, final_week: int = 14,
                      first_week: int = 15) -> None:
    """Run the stream until the available pages are consumed.

    Failed fetches and pages that arrive again change nothing.
    """
    spark = pages.sparkSession

    @scratch_tables()
    def refresh(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(root, name, f"batch_id={batch_id}"))

        def parse(arrived: DataFrame, name: str, parser: Callable[[DataFrame], DataFrame]) -> None:
            if not table_exists(spark, os.path.join(root, name, f"batch_id={batch_id}")):
                put(parser(arrived), name)

        def touched(name: str) -> DataFrame:
            """Rows of the touched league-seasons; files without their years are skipped."""
            return read_season_table(spark, root, name).where(F.col("season").isin(years)).join(seasons, SEASON, "left_semi")

        batch.persist(StorageLevel.DISK_ONLY)  # Both kinds of pages come from one pass over the stream's state.
        parse(batch.where("not is_schedule"), "stat_rows", st.parse_stat_pages)
        parse(batch.where("is_schedule"), "schedule_rows", sch.parse_schedule_pages)
        batch.unpersist()
        parsed = [spark.read.parquet(os.path.join(root, name, f"batch_id={batch_id}")).select(*SEASON)
                  for name in ("stat_rows", "schedule_rows")]
        put(parsed[0].unionByName(parsed[1]).distinct(), "touched")
        seasons = spark.read.parquet(os.path.join(root, "touched", f"batch_id={batch_id}"))
        years = [r.season for r in seasons.select("season").distinct().collect()]

        new = spark.read.parquet(os.path.join(root, "stat_rows", f"batch_id={batch_id}"))
        put(st.stat_cells(new, teams).drop("col_no", "raw"), "statistics")
        put(sch.schedule_games(touched("schedule_rows"), teams), "games")
        put(st.team_profiles(st.latest_fetch_cells(touched("statistics"))), "profiles")
        games, profiles = touched("games"), st.profile_maps(touched("profiles"))
        put(build_features(sch.training_games(games, final_week), profiles, SEASON, GAME_COLUMNS, True), "training_features")
        put(build_features(sch.upcoming_games(games, first_week), profiles, SEASON, GAME_COLUMNS, False), "scoring_features")

    usable = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    new = usable.withColumn("is_schedule", F.col("category").isNull()).dropDuplicates(["is_schedule", "page_id"])
    query = (new.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def season_table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing values of each stored table and league-season."""
    value = F.col("value").isNull().cast("int")
    entries = F.size(F.filter(F.map_values("features"), lambda v: v.isNull()))
    missing = {"statistics": value, "profiles": value, "training_features": entries, "scoring_features": entries,
               "games": F.col("visitor_pts").isNull().cast("int") + F.col("home_pts").isNull().cast("int")}
    parts = [read_season_table(spark, root, name).groupBy(F.lit(name).alias("table_name"), *SEASON).agg(
        F.count("*").alias("rows"), F.sum(nulls).alias("missing")) for name, nulls in missing.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
