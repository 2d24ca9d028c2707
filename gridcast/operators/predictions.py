"""Stored predictions and their match to results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.results import latest_final_results

# Columns that the binary measures of stored predictions need.
PREDICTION_COLS = ["prediction_id", "model", "league_code", "season", "predicted_home_win",
                   "home_win_probability"]


def latest_per_run(predictions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a game_id; when a run wrote a game twice in a split, only the
    latest ``scored_at`` (then largest ``prediction_id``) counts."""
    cols = cols or PREDICTION_COLS
    keys = ["run_id", "game_id", "split"]
    rest = [c for c in cols if c not in keys]
    agg = (predictions.where(F.col("game_id").isNotNull())
           .groupBy(*keys)
           .agg(F.max_by(F.struct(*rest), F.struct("scored_at", "prediction_id")).alias("r")))
    return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest])


def labelled(predictions: DataFrame, results: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Deduplicated predictions inner-joined on game_id to the game's latest
    final result; ``label`` is 1 when the home side won."""
    finals = latest_final_results(results, ["visitor_pts", "home_pts"]).select(
        "game_id", F.col("actual").alias("label"),
        F.col("home_pts").alias("result_home_pts"), F.col("visitor_pts").alias("result_visitor_pts"))
    return latest_per_run(predictions, cols).join(finals, "game_id")


def repeated_writes(predictions: DataFrame) -> DataFrame:
    """(run, split, game) written more than once: copies, the kept row and
    whether the copies disagree on the class."""
    agg = (predictions.where(F.col("game_id").isNotNull())
           .groupBy("run_id", "split", "game_id").agg(
               F.count(F.lit(1)).alias("copies"),
               F.max_by("prediction_id", F.struct("scored_at", "prediction_id")).alias("kept_prediction_id"),
               (F.min("predicted_home_win") != F.max("predicted_home_win")).alias("disagree")))
    return agg.where(F.col("copies") >= 2)
