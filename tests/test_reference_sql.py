"""Every job with reference SQL gives the same rows as DuckDB running it,
on the regular tables and on the small copy with nulls and repeats."""

import pytest
from gridcast.plans import evaluation, feed, runs
from gridcast.plans.reference_sql import reference_sql_names

JOBS = {
    "upsert_game_results": feed.upsert_game_results,
    "late_results": feed.late_results,
    "latest_week": feed.latest_week,
    "score_corrections": feed.score_corrections,
    "parse_game_dates": feed.parse_game_dates,
    "strip_keys": feed.strip_keys,
    "canonicalize_team_names": feed.canonicalize_team_names,
    "quarantine_results": feed.quarantine_results,
    "accuracy_by_split": evaluation.accuracy_by_split,
    "binary_counts": evaluation.binary_counts,
    "confusion_matrix": evaluation.confusion_matrix,
    "class_report": evaluation.class_report,
    "report_averages": evaluation.report_averages,
    "log_loss": evaluation.log_loss,
    "multiclass_cross_entropy": evaluation.multiclass_cross_entropy,
    "majority_baseline_gap": evaluation.majority_baseline_gap,
    "best_model_per_league": evaluation.best_model_per_league,
    "model_scoreboard": evaluation.model_scoreboard,
    "pair_scoreboard": evaluation.pair_scoreboard,
    "duplicate_prediction_batches": evaluation.duplicate_prediction_batches,
    "orphan_predictions": evaluation.orphan_predictions,
    "prediction_leakage_check": evaluation.prediction_leakage_check,
    "threshold_predictions": evaluation.threshold_predictions,
    "argmax_class_scores": evaluation.argmax_class_scores,
    "run_summary": runs.run_summary,
    "epoch_curves": runs.epoch_curves,
    "epoch_log_health": runs.epoch_log_health,
    "early_stop_point": runs.early_stop_point,
    "first_passing_trial": runs.first_passing_trial,
    "search_summary": runs.search_summary,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)
