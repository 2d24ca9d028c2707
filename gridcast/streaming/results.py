"""The results feed as a stream: a current games table and live model accuracy.

Both jobs keep their progress in a checkpoint folder, so stopping and
restarting at any point resumes without losing or double-counting rows.
Each micro-batch writes its output under a folder named by the batch id;
a retried batch overwrites exactly what it wrote before, so writes are
idempotent.  Readers combine the batch folders: the latest row per game and
the latest verdict per prediction.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import home_win_label
from gridcast.operators.predictions import latest_per_run
from gridcast.operators.results import FINAL_STATUSES, is_final
from gridcast.session import materialize

FEED_SCHEMA = (
    "update_id long, game_id long, league_code string, season int, week int, game_date string, "
    "visitor string, home string, visitor_pts int, home_pts int, status string, "
    "updated_at timestamp_ntz, received_at timestamp_ntz"
)


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` read as a stream, oldest first."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def current_games(feed: DataFrame) -> DataFrame:
    """Streaming current state per game: the latest row by (updated_at,
    update_id) and the points of the latest final or corrected row.

    The state is one row per game; ``max_by`` ignores repeats and never
    lets a late row with an older source time win.
    """
    recency = F.struct("updated_at", "update_id")
    return feed.groupBy("game_id").agg(
        F.max_by(F.struct("status", "updated_at"), recency).alias("r"),
        F.max_by(F.struct("visitor_pts", "home_pts"), F.when(is_final(), recency)).alias("p"),
    ).select("game_id", "r.status", "p.visitor_pts", "p.home_pts", "r.updated_at")


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def run_games_table(feed: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run the games stream until the available input is consumed.

    Every micro-batch writes the changed games to ``table_path/batch_id=N``.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(table_path, batch_id))

    query = (current_games(feed).writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_games_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The games table: per game the row of its newest batch."""
    changes = spark.read.parquet(table_path)
    latest = changes.groupBy("game_id").agg(
        F.max_by(F.struct("status", "visitor_pts", "home_pts", "updated_at"), "batch_id").alias("g"))
    return latest.select("game_id", "g.status", "g.visitor_pts", "g.home_pts", "g.updated_at")


def outcomes(feed: DataFrame) -> DataFrame:
    """Stream of each changed game's outcome by its latest final row."""
    finals = feed.where(F.col("status").isin(*FINAL_STATUSES))
    latest = F.max_by(F.struct("home_pts", "visitor_pts"), F.struct("updated_at", "update_id"))
    return finals.groupBy("game_id").agg(latest.alias("r")).select(
        "game_id", home_win_label("r.home_pts", "r.visitor_pts").alias("actual"))


def upcoming_predictions(predictions: DataFrame) -> DataFrame:
    """Upcoming predictions counted by the scoreboard (latest per run and game)."""
    return latest_per_run(predictions.where(F.col("split") == "upcoming"),
                          ["prediction_id", "model", "predicted_home_win", "scored_at"])


def run_model_accuracy(feed: DataFrame, predictions: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run the accuracy stream until the available input is consumed.

    Each batch writes, for every prediction of a game whose outcome is new
    or corrected, whether it was right, to ``out_path/batch_id=N``; a later
    batch replaces an earlier verdict.  The predictions are reduced to one
    row per run and game once, before the stream starts.
    """
    preds = materialize(upcoming_predictions(predictions).select("prediction_id", "game_id", "model", "predicted_home_win"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        right = F.coalesce(F.col("predicted_home_win") == F.col("actual"), F.lit(False))
        (batch.join(preds, "game_id").select("prediction_id", "model", right.alias("right"))
         .write.mode("overwrite").parquet(_batch_folder(out_path, batch_id)))

    query = (outcomes(feed).writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_model_accuracy(spark: SparkSession, out_path: str, predictions: DataFrame) -> DataFrame:
    """Per model of the upcoming predictions: matched, correct and accuracy."""
    models = upcoming_predictions(predictions).select("model").distinct()
    try:
        verdicts = spark.read.parquet(out_path)
    except AnalysisException:
        verdicts = spark.createDataFrame([], "prediction_id long, model string, right boolean, batch_id int")
    latest = verdicts.groupBy("prediction_id", "model").agg(F.max_by("right", "batch_id").alias("right"))
    sums = latest.groupBy("model").agg(F.count(F.lit(1)).alias("matched"), F.count_if("right").alias("correct"))
    j = models.join(sums, "model", "left")
    matched = F.coalesce(F.col("matched"), F.lit(0))
    correct = F.coalesce(F.col("correct"), F.lit(0))
    return j.select("model", matched.alias("matched"), correct.alias("correct"),
                    F.when(matched > 0, correct / matched).alias("accuracy"))
