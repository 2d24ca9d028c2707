"""Jobs over a few made-up games, predictions and runs, with results worked out by hand."""

import math
from datetime import datetime, timedelta

import pytest
from gridcast.plans import evaluation, feed, runs

EARLY, LATE = datetime(2025, 9, 5), datetime(2025, 9, 20)
FINAL_2 = datetime(2025, 9, 13, 20)
HOUR = timedelta(hours=1)


def update(update_id, game, week, date, visitor, home, points, status, at, delay=HOUR):
    return update_id, game, "L1", 2025, week, date, visitor, home, *points, status, at, at + delay


FEED = [
    update(1, 1, 1, "09/06/2025", "Ants", "Bees", (None, None), "scheduled", datetime(2025, 9, 1)),
    update(2, 1, 1, "09/06/2025", "Ants", "Bees", (10, 20), "final", datetime(2025, 9, 6, 20)),
    update(3, 1, 1, "09/06/2025", "Ants", "Bees", (24, 20), "corrected", datetime(2025, 9, 8), 48 * HOUR),
    update(4, 2, 2, "09/13/2025", "Bees", "Cats", (7, 14), "final", FINAL_2),
    update(4, 2, 2, "09/13/2025", "Bees", "Cats", (7, 14), "final", FINAL_2),
    update(5, 3, 2, "09/13/2025", "Cats", "Ants", (3, None), "final", FINAL_2),
    update(6, 4, 3, "09/20/2025", "Dogs", "Ants", (1, 2), "final", datetime(2025, 9, 20, 20)),
    update(7, 5, 3, "09/20/2025", "Ants", "Ants ", (None, None), "scheduled", datetime(2025, 9, 1)),
    update(8, 6, 4, "TBD", "Ants", "Cats", (5, 5), "final", datetime(2025, 9, 27, 20)),
]

PREDICTIONS = [  # prediction, run, model, league, game, home, visitor, split, class, scores, time
    (1, 1, "m1", "L1", 1, "Bees", "Ants", "test", 1, None, EARLY),
    (2, 1, "m1", "L1", 2, "Cats", "Bees", "test", 1, None, EARLY),
    (3, 1, "m1", "L1", 2, "Cats", "Bees", "test", 0, None, LATE),
    (4, 1, "m1", "L1", 6, "Cats", "Ants", "test", 0, None, EARLY),
    (5, 1, "m1", "L1", 4, "Ants", "Dogs", "upcoming", 1, None, EARLY),
    (6, 2, "m2", "L1", 4, "Ants", "Dogs", "upcoming", 0, [0.0, 0.0, 0.0], EARLY),
    (7, 2, "m2", "L1", None, "Ants", "Dogs", "upcoming", 0, None, EARLY),
    (8, 2, "m2", "L1", 99, "Ants", "Dogs", "upcoming", 0, None, EARLY),
    (9, 2, "m2", "L1", 2, "Bees", "Ants", "upcoming", 1, None, EARLY),
    (10, 2, "m2", "L2", 6, "Cats", "Ants", "upcoming", 0, None, EARLY),
]

RUNS = [(run, f"m{run}", "keras", "L1", 2025, 7, [8, 4], None, None, 10, 3, 0.0, None, None, None, None, EARLY, LATE)
        for run in (1, 2)]

EPOCHS = [(1, 1, 0.9, 0.8, 0.5, 0.6, 1.0, 0.5, EARLY), (1, 2, 0.7, 0.6, 0.6, 0.7, 1.0, None, EARLY + HOUR),
          (1, 2, 0.65, 0.55, 0.6, 0.75, 2.0, 0.25, LATE)]

WANT = {
    feed.late_results: [("L1", "scheduled", 2, 0, 1.0), ("L1", "final", 5, 0, 1.0), ("L1", "corrected", 1, 1, 48.0)],
    feed.latest_week: [("L1", 2025, 4)],
    feed.score_corrections: [(1, 20, 10, 20, 24, True)],
    feed.quarantine_results: [(5, 3, "missing_points"), (6, 4, "unknown_team"), (7, 5, "same_team"), (8, 6, "bad_date")],
    evaluation.duplicate_prediction_batches: [(1, "test", 2, 2, 3, True)],
    evaluation.orphan_predictions: [(7, "m2", "no_game_id"), (8, "m2", "unknown_game"), (9, "m2", "team_mismatch"),
                                    (10, "m2", "league_mismatch")],
    evaluation.prediction_leakage_check: [(3, "m1", 2, "test", LATE, FINAL_2 + HOUR)],
    # The home side won games 2 and 4; the latest prediction of a run counts.
    evaluation.majority_baseline_gap: [("m1", 3, 1 / 3, 2 / 3, -1 / 3)],
    evaluation.best_model_per_league: [("L1", 2025, "m1", 1, 1.0, 1), ("L1", 2025, "m2", 2, 0.5, 2), ("L2", 2025, "m2", 1, 1.0, 1)],
    evaluation.multiclass_cross_entropy: [("m2", "upcoming", 1, math.log(3), 0.0)],
    runs.run_summary: [(1, "m1", 7, None, [8, 4], 2, 3.75, 2, 0.65, 0.55, 0.75)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("stated")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path / f"{name}.parquet"))

    write("teams", [(i, "L1", name, i) for i, name in enumerate(("Ants", "Bees", "Cats"))],
          "team_id long, league_code string, name string, priority int")
    write("game_results", FEED, "update_id long, game_id long, league_code string, season int, week int, game_date string, "
                                "visitor string, home string, visitor_pts int, home_pts int, status string, "
                                "updated_at timestamp_ntz, received_at timestamp_ntz")
    write("predictions", [(p, run, model, league, 2025, 1, game, home, visitor, split, pick, float(pick), scores, at)
                          for p, run, model, league, game, home, visitor, split, pick, scores, at in PREDICTIONS],
          "prediction_id long, run_id long, model string, league_code string, season int, week int, game_id long, home string, "
          "visitor string, split string, predicted_home_win int, home_win_probability double, class_scores array<double>, "
          "scored_at timestamp_ntz")
    write("model_runs", RUNS, "run_id long, model string, framework string, league_code string, season int, seed long, "
                              "hidden_layers array<int>, pca_components int, circuit_depth int, max_epochs int, patience int, "
                              "min_delta double, search_id string, attempt int, target_accuracy double, trial_accuracy double, "
                              "started_at timestamp_ntz, finished_at timestamp_ntz")
    write("epoch_log", EPOCHS, "run_id long, epoch int, train_loss double, val_loss double, train_acc double, val_acc double, "
                               "train_time double, val_time double, logged_at timestamp_ntz")
    return str(path)


@pytest.mark.parametrize("job", WANT, ids=lambda job: job.__name__)
def test_results_worked_out_by_hand(spark, folder, job):
    found = sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
    want = sorted(WANT[job], key=str)
    assert len(found) == len(want)
    for row, expected in zip(found, want, strict=True):
        assert [pytest.approx(v) if isinstance(v, float) else v for v in expected] == list(row)
