"""The results feed: one row per update of a game, in arrival order.

Rows repeat (same ``update_id``), arrive late, and are corrected.  The
current state of a game is its row with the latest source time
(``updated_at``, then ``update_id``); its points are those of its latest
final or corrected row.  Both are ``max_by`` aggregations keyed by game,
which Spark combines map-side before the shuffle, so repeats and hot
games cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import home_win_label, parse_date
from gridcast.operators.names import canonicalize

# Statuses of a row that carries a played game's points.
FINAL_STATUSES = ("final", "corrected")
# Hours after the source time beyond which a row counts as late.
LATE_AFTER_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000


def is_final(status="status") -> F.Column:
    return F.col(status).isin(*FINAL_STATUSES)


def unique_updates(results: DataFrame) -> DataFrame:
    """Feed rows with repeated updates counted once."""
    return results.dropDuplicates(["update_id"])


def _recency() -> F.Column:
    return F.struct("updated_at", "update_id")


def latest_rows(results: DataFrame, cols: list[str]) -> DataFrame:
    """Per game_id, the row with the latest ``updated_at`` then ``update_id``."""
    return (results.groupBy("game_id")
            .agg(F.max_by(F.struct(*cols), _recency()).alias("r"))
            .select("game_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


FINAL_RESULT_COLS = ["league_code", "season", "week", "game_date", "visitor", "home", "visitor_pts", "home_pts"]


def latest_final_results(results: DataFrame, cols: list[str] = FINAL_RESULT_COLS) -> DataFrame:
    """Per played game, its latest final or corrected row, with the label.

    ``cols`` must include both points, which the label needs.
    """
    latest = latest_rows(results.where(is_final()), cols)
    return latest.withColumn("actual", home_win_label("home_pts", "visitor_pts"))


def upsert_games(results: DataFrame) -> DataFrame:
    """Current-state games table: one row per game_id.

    Status, date and names come from the latest row; points from the latest
    final or corrected row (null if none); ``updates`` counts distinct
    update ids.  Applying it to the feed twice, or to the feed plus its own
    repeats, gives the same table.
    """
    final_recency = F.when(is_final(), _recency())
    agg = results.groupBy("game_id").agg(
        F.max_by(F.struct("league_code", "season", "week", "game_date", "visitor", "home",
                          "status", "updated_at"), _recency()).alias("r"),
        F.max_by(F.struct("visitor_pts", "home_pts"), final_recency).alias("p"),
        F.count_distinct("update_id").alias("updates"))
    return agg.select(
        "game_id", "r.league_code", "r.season", "r.week", "r.game_date", "r.visitor", "r.home",
        "p.visitor_pts", "p.home_pts", "r.status", is_final("r.status").alias("played"),
        "r.updated_at", "updates")


def late_arrivals(results: DataFrame) -> DataFrame:
    """Per league and status: rows, rows received more than a day after
    their source time, and the largest delay in hours."""
    rows = unique_updates(results.select("update_id", "league_code", "status", "updated_at", "received_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("received_at"))
    return rows.groupBy("league_code", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(LATE_AFTER_HOURS * MICROS_PER_HOUR)).alias("late"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


def latest_week(results: DataFrame) -> DataFrame:
    """Largest week with a final result per league-season, 0 when none."""
    return results.groupBy("league_code", "season").agg(
        F.coalesce(F.max(F.when(is_final(), F.col("week"))), F.lit(0)).cast("int").alias("latest_week"))


def corrections(results: DataFrame) -> DataFrame:
    """Games whose points changed between the first and the last final or
    corrected row, and whether the winner flipped."""
    finals = results.where(is_final())
    agg = finals.groupBy("game_id").agg(
        F.min_by(F.struct("home_pts", "visitor_pts"), _recency()).alias("f"),
        F.max_by(F.struct("home_pts", "visitor_pts"), _recency()).alias("l"),
        F.count_if(F.col("status") == "final").alias("n_final"),
        F.count_if(F.col("status") == "corrected").alias("n_corrected"))
    changed = (agg.where((F.col("n_final") > 0) & (F.col("n_corrected") > 0))
               .where(~(F.col("f.home_pts").eqNullSafe(F.col("l.home_pts")) &
                        F.col("f.visitor_pts").eqNullSafe(F.col("l.visitor_pts")))))
    first_win = F.coalesce(F.col("f.home_pts") > F.col("f.visitor_pts"), F.lit(False))
    last_win = F.coalesce(F.col("l.home_pts") > F.col("l.visitor_pts"), F.lit(False))
    return changed.select(
        "game_id", F.col("f.home_pts").alias("first_home_pts"), F.col("f.visitor_pts").alias("first_visitor_pts"),
        F.col("l.home_pts").alias("last_home_pts"), F.col("l.visitor_pts").alias("last_visitor_pts"),
        (first_win != last_win).alias("flipped"))


def validate(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed rows (repeats once) with the first failed check as ``reason``,
    null for rows fit to load."""
    rows = canonicalize(unique_updates(results), teams, ["home", "visitor"], keep_matched=True)
    final = is_final()
    reason = (F.when(~F.col("home_matched") | ~F.col("visitor_matched"), "unknown_team")
              .when(F.col("home") == F.col("visitor"), "same_team")
              .when(final & parse_date("game_date").isNull(), "bad_date")
              .when(final & (F.col("home_pts").isNull() | F.col("visitor_pts").isNull()), "missing_points")
              .when((F.col("home_pts") < 0) | (F.col("visitor_pts") < 0), "negative_points"))
    return rows.withColumn("reason", reason).drop("home_matched", "visitor_matched")
