"""Jobs that measure stored predictions against the results feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import argmax, outcome_class, score_to_probability, threshold
from gridcast.operators import metrics as M
from gridcast.operators import predictions as PR
from gridcast.operators.calibration import calibrated, calibration_curve
from gridcast.operators.names import canonicalize
from gridcast.operators.results import latest_final_results, latest_rows
from gridcast.sources.tables import read_table, written

# Quantiles reported for the home-win probabilities of each model.
PROBABILITY_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_results")


def _labelled(spark: SparkSession, data_dir: str, split: str | None = None,
              cols: list[str] | None = None) -> DataFrame:
    preds = _predictions(spark, data_dir)
    if split is not None:
        preds = preds.where(F.col("split") == split)
    return PR.labelled(preds, _feed(spark, data_dir), cols)


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model and split."""
    return M.accuracy(_labelled(spark, data_dir), ["model", "split"])


def binary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP per model and split."""
    return M.binary_counts(_labelled(spark, data_dir), ["model", "split"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split confusion counts per model, zero cells included."""
    counts = M.binary_counts(_labelled(spark, data_dir, "test"), ["model"])
    return M.confusion_cells(counts, ["model"])


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and model on test rows."""
    counts = M.binary_counts(_labelled(spark, data_dir, "test"), ["model"])
    return M.class_report(counts, ["model"])


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro and weighted averages of the class report per model."""
    return M.report_averages(class_report(spark, data_dir), ["model"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the probabilities per model and split."""
    return M.log_loss(_labelled(spark, data_dir), ["model", "split"])


def multiclass_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of three-class scores against the outcome.

    Predictions without three scores are left out before repeats are, so a
    game keeps its latest prediction that has them.
    """
    scored = _predictions(spark, data_dir).where(
        (F.size("class_scores") == 3) & F.forall("class_scores", lambda x: x.isNotNull()))
    rows = PR.labelled(scored, _feed(spark, data_dir), ["model", "class_scores"]).where(
        F.col("result_home_pts").isNotNull() & F.col("result_visitor_pts").isNotNull())
    rows = rows.withColumn("outcome", outcome_class("result_home_pts", "result_visitor_pts"))
    return M.cross_entropy(rows, ["model", "split"], "outcome", "class_scores")


def majority_baseline_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of each model against always picking the common outcome."""
    return M.majority_gap(_labelled(spark, data_dir, "test"), ["model"])


def best_model_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by upcoming-game accuracy within each league-season."""
    acc = M.accuracy(_labelled(spark, data_dir, "upcoming"), ["league_code", "season", "model"])
    acc = acc.select("league_code", "season", "model", F.col("rows").alias("matched"), "accuracy")
    return M.ranked(acc, ["league_code", "season"])


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model beats another on the upcoming games both predicted.

    A model's latest prediction of a game counts.
    """
    rows = _labelled(spark, data_dir, "upcoming", ["prediction_id", "model", "predicted_home_win", "scored_at"])
    right = F.coalesce(F.col("predicted_home_win") == F.col("label"), F.lit(False))
    latest = rows.groupBy("model", "game_id").agg(
        F.max_by(right, F.struct("scored_at", "prediction_id")).alias("right"))
    return M.compare_pairs(latest)


def calibrate_probabilities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upcoming home-win probabilities corrected by how often test predictions
    of their size came true; each model's fitted curve is written."""
    p = F.col("home_win_probability")
    fitting = _labelled(spark, data_dir, "test", ["model", "home_win_probability"]).where(p.between(0, 1) & ~F.isnan(p))
    curve = written(calibration_curve(fitting, "model", "home_win_probability", "label"), out_dir, "calibration_curves")
    rows = _predictions(spark, data_dir).where(F.col("split") == "upcoming").select(
        "prediction_id", "model", "home_win_probability")
    return calibrated(rows, curve, "model", "home_win_probability").select(
        "prediction_id", "model", "home_win_probability", "calibrated")


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: upcoming predictions matched to final results, correct, accuracy."""
    preds = PR.latest_per_run(_predictions(spark, data_dir).where(F.col("split") == "upcoming"),
                              ["prediction_id", "model", "predicted_home_win", "scored_at"])
    return M.scoreboard(preds, latest_final_results(_feed(spark, data_dir), ["visitor_pts", "home_pts"]))


def pair_scoreboard(spark: SparkSession, data_dir: str, first_week: int = 15) -> DataFrame:
    """Accuracy per model when predictions meet played later games on the team pair."""
    teams = read_table(spark, data_dir, "teams").select("league_code", "name", "priority")
    finals = latest_final_results(_feed(spark, data_dir)).where(F.col("week") >= first_week)
    games = canonicalize(finals.select("league_code", "season", "home", "visitor", "actual"),
                         teams, ["home", "visitor"])
    preds = _predictions(spark, data_dir).where(F.col("split") == "upcoming")
    return M.pair_scoreboard(preds, games, ["league_code", "season", "home", "visitor"])


def duplicate_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games a run wrote more than once in a split."""
    return PR.repeated_writes(_predictions(spark, data_dir))


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions without a known game or whose teams or league disagree with it."""
    teams = read_table(spark, data_dir, "teams").select("league_code", "name", "priority")
    games = latest_rows(_feed(spark, data_dir), ["league_code", "season", "home", "visitor"])
    games = canonicalize(games, teams, ["home", "visitor"]).select(
        "game_id", F.col("league_code").alias("g_league"), F.col("season").alias("g_season"),
        F.col("home").alias("g_home"), F.col("visitor").alias("g_visitor"), F.lit(True).alias("known"))
    preds = _predictions(spark, data_dir).select(
        "prediction_id", "model", "game_id", "league_code", "season", "home", "visitor")
    # Rows without a game id need no partner and would all meet in one task.
    j = preds.where("game_id is not null").join(games, "game_id", "left").unionByName(
        preds.where("game_id is null"), allowMissingColumns=True)
    problem = (F.when(F.col("game_id").isNull(), "no_game_id")
               .when(F.col("known").isNull(), "unknown_game")
               .when((F.col("home") != F.col("g_home")) | (F.col("visitor") != F.col("g_visitor")), "team_mismatch")
               .when((F.col("league_code") != F.col("g_league")) | (F.col("season") != F.col("g_season")),
                     "league_mismatch"))
    return j.select("prediction_id", "model", problem.alias("problem")).where(F.col("problem").isNotNull())


def prediction_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions written after their game's final result had arrived."""
    finals = (_feed(spark, data_dir).where(F.col("status") == "final")
              .groupBy("game_id").agg(F.min_by("received_at", F.struct("received_at", "update_id"))
                                      .alias("result_received_at")))
    preds = _predictions(spark, data_dir).where(F.col("game_id").isNotNull()).select(
        "prediction_id", "model", "game_id", "split", "scored_at")
    j = preds.join(finals, "game_id")
    return j.where(F.col("scored_at") >= F.col("result_received_at")).select(
        "prediction_id", "model", "game_id", "split", "scored_at", "result_received_at")


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes under the strict and inclusive cut against the stored class."""
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "framework")
    preds = _predictions(spark, data_dir).where(F.col("home_win_probability").isNotNull()).select(
        "prediction_id", "run_id", "model", "home_win_probability", "predicted_home_win")
    j = preds.join(runs, "run_id", "left")
    strict = threshold("home_win_probability", 0.5, inclusive=False)
    inclusive = threshold("home_win_probability", 0.5, inclusive=True)
    expected = F.when(F.col("framework") == "keras", strict).when(F.col("framework").isNotNull(), inclusive)
    return j.select("prediction_id", "model", strict.alias("strict"), inclusive.alias("inclusive"),
                    expected.alias("expected"),
                    F.coalesce(expected != F.col("predicted_home_win"), F.lit(False)).alias("mismatch"))


def argmax_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the largest class score of three-class predictions."""
    preds = _predictions(spark, data_dir).where(F.col("class_scores").isNotNull())
    idx = argmax("class_scores")
    return preds.select("prediction_id", idx.alias("argmax"),
                        F.coalesce((idx == 2).cast("int"), F.lit(0)).alias("home_pick"))


def score_to_probability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readout scores in [-1, 1] mapped to home-win probabilities.

    The stored probabilities of each prediction are turned back into the
    readout score ``2p - 1`` that circuit models emit and mapped forward
    again; ``round_trip`` tells whether the mapping reproduces the stored
    probability.
    """
    preds = _predictions(spark, data_dir).where(F.col("home_win_probability").isNotNull())
    score = F.col("home_win_probability") * 2.0 - 1.0
    prob = score_to_probability(score)
    return preds.select("prediction_id", "model", score.alias("score"), prob.alias("probability"),
                        (F.abs(prob - F.col("home_win_probability")) < 1e-12).alias("round_trip"))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of the probabilities per model."""
    return M.quantiles(_predictions(spark, data_dir), ["model"], "home_win_probability",
                       PROBABILITY_QUANTILES)
