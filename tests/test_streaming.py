"""Streaming jobs agree with their batch counterparts across a restart."""

import datetime
import os
import tempfile

from gridcast.operators.results import latest_final_results, upsert_games
from gridcast.operators.metrics import scoreboard
from gridcast.operators.predictions import latest_per_run
from gridcast.streaming import results as S

T0 = datetime.datetime(2025, 9, 1, 12, 0)


def _feed(spark):
    h = datetime.timedelta(hours=1)
    rows = [
        # game 1: scheduled, final, repeated final, corrected (flips the winner)
        (1, 1, "L", 2025, 15, "9/1/2025", "A", "B", None, None, "scheduled", T0, T0),
        (2, 1, "L", 2025, 15, "9/1/2025", "A", "B", 10, 7, "final", T0 + h, T0 + h),
        (2, 1, "L", 2025, 15, "9/1/2025", "A", "B", 10, 7, "final", T0 + h, T0 + h),
        (3, 1, "L", 2025, 15, "9/1/2025", "A", "B", 3, 7, "corrected", T0 + 3 * h, T0 + 3 * h),
        # game 2: a late row with an older source time arrives last
        (4, 2, "L", 2025, 15, "9/2/2025", "C", "D", 21, 20, "final", T0 + 5 * h, T0 + 5 * h),
        (5, 2, "L", 2025, 15, "9/2/2025", "C", "D", 0, 30, "final", T0 + 2 * h, T0 + 90 * h),
        # game 3: never played
        (6, 3, "L", 2025, 16, "TBD", "E", "F", None, None, "scheduled", T0, T0),
    ]
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def _land(feed, folder, ids):
    feed.where(feed.update_id.isin(ids)).coalesce(1).write.mode("append").parquet(folder)


def test_games_table_survives_restart(spark):
    feed = _feed(spark)
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    _land(feed, landing, [1, 2])
    S.run_games_table(S.read_feed_stream(spark, landing), out, ckpt)
    _land(feed, landing, [2, 3, 4, 6])
    S.run_games_table(S.read_feed_stream(spark, landing), out, ckpt)
    _land(feed, landing, [5])
    S.run_games_table(S.read_feed_stream(spark, landing), out, ckpt)
    got = {r["game_id"]: (r["status"], r["visitor_pts"], r["home_pts"]) for r in S.read_games_table(spark, out).collect()}
    want = {r["game_id"]: (r["status"], r["visitor_pts"], r["home_pts"]) for r in upsert_games(feed).collect()}
    assert got == want == {1: ("corrected", 3, 7), 2: ("final", 21, 20), 3: ("scheduled", None, None)}


def test_model_accuracy_survives_restart(spark):
    feed = _feed(spark)
    preds = spark.createDataFrame(
        [(1, 9, "m1", 1, "upcoming", 0, T0), (2, 9, "m1", 2, "upcoming", 0, T0), (3, 8, "m2", 1, "upcoming", 1, T0),
         (4, 8, "m2", 1, "upcoming", 1, T0 - datetime.timedelta(hours=1)), (5, 8, "m2", 3, "upcoming", 1, T0)],
        "prediction_id long, run_id long, model string, game_id long, split string, predicted_home_win int, "
        "scored_at timestamp_ntz")
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    _land(feed, landing, [1, 2])
    S.run_model_accuracy(S.read_feed_stream(spark, landing), preds, out, ckpt)
    _land(feed, landing, [3, 4, 5, 6])
    S.run_model_accuracy(S.read_feed_stream(spark, landing), preds, out, ckpt)
    got = {r["model"]: (r["matched"], r["correct"]) for r in S.read_model_accuracy(spark, out, preds).collect()}
    deduped = latest_per_run(preds, ["prediction_id", "model", "predicted_home_win", "scored_at"])
    want = {r["model"]: (r["matched"], r["correct"]) for r in scoreboard(deduped, latest_final_results(feed)).collect()}
    assert got == want == {"m1": (2, 1), "m2": (1, 1)}
