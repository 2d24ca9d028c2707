"""Operators on small hand-made tables, checked against brute force."""

import datetime

import pytest
from pyspark.sql import functions as F

from gridcast.operators import metrics as M
from gridcast.operators import runs as R
from gridcast.operators.names import name_map

T0 = datetime.datetime(2025, 1, 1)


def test_name_map_dictionary_rule(spark):
    # made-up dictionary: "North Harbor Otters" contains "Harbor Otters"
    teams = spark.createDataFrame([("L", "Harbor Otters", 1), ("L", "North Harbor Otters", 2), ("M", "Elk", 1)],
                                  "league_code string, name string, priority int")
    raw = spark.createDataFrame([("L", "North Harbor Otters (7-3)"), ("L", "harbor otters"), ("L", " Elk "),
                                 ("M", "ElkELK"), ("L", "Harbor OttersHAO")], "league_code string, raw string")
    got = {(r["league_code"], r["raw"]): (r["canonical"], r["matched"]) for r in name_map(raw, teams).collect()}
    assert got == {
        ("L", "North Harbor Otters (7-3)"): ("Harbor Otters", True),
        ("L", "harbor otters"): ("harbor otters", False),
        ("L", " Elk "): ("Elk", False),
        ("M", "ElkELK"): ("Elk", True),
        ("L", "Harbor OttersHAO"): ("Harbor Otters", True),
    }


def _log(spark, losses, run=1, relog=()):
    rows = [(run, e + 1, 0.5, v, 0.5, 0.5, 0.1, None, T0 + datetime.timedelta(minutes=e)) for e, v in enumerate(losses)]
    rows += [(run, e, 0.5, v, 0.5, 0.5, 0.1, 0.2, T0 + datetime.timedelta(hours=1)) for e, v in relog]
    return spark.createDataFrame(rows, "run_id long, epoch int, train_loss double, val_loss double, train_acc double, "
                                       "val_acc double, train_time double, val_time double, logged_at timestamp_ntz")


def _runs(spark, patience=3, min_delta=0.0, max_epochs=5, finished=True):
    return spark.createDataFrame(
        [(1, "m", patience, min_delta, max_epochs, T0 if finished else None)],
        "run_id long, model string, patience int, min_delta double, max_epochs int, finished_at timestamp_ntz")


def test_early_stop_walk(spark):
    r = R.stop_points(_runs(spark), _log(spark, [0.70, 0.60, 0.65, 0.60, 0.61, 0.50])).first()
    assert (r["best_epoch"], r["best_val_loss"], r["stop_epoch"], r["epochs_logged"]) == (2, 0.60, 5, 6)


def test_early_stop_min_delta_and_relog(spark):
    # epoch 2 is logged again later with a better loss; min_delta 0.05 rejects small gains
    log = _log(spark, [0.70, 0.68, 0.66, 0.60, 0.59], relog=[(2, 0.50)])
    r = R.stop_points(_runs(spark, patience=2, min_delta=0.05), log).first()
    assert (r["best_epoch"], r["stop_epoch"]) == (2, 4)


def test_early_stop_keeps_the_latest_loss(spark):
    log = _log(spark, [0.70, 0.60, 0.65], relog=[(2, None), (3, 0.50)])  # epoch 2 was logged again without a loss
    r = R.stop_points(_runs(spark), log).first()
    assert (r["best_epoch"], r["best_val_loss"], r["epochs_logged"]) == (3, 0.50, 3)
    assert R.stop_points(_runs(spark), log.where("epoch < 3")).first()["best_val_loss"] == 0.60


def test_log_health_and_curves(spark):
    log = _log(spark, [0.7, 0.6, None, 0.5, 0.4, 0.3, 0.2], relog=[(2, 0.55)]).where("epoch != 4")
    h = R.log_health(_runs(spark, max_epochs=5, finished=False), log).first()
    assert (h["relogged"], h["gaps"], h["over_limit"], h["null_losses"], h["died"]) == (1, 1, True, 1, True)
    curves = {r["epoch"]: r for r in R.curves(log).collect()}
    assert curves[2]["val_loss"] == 0.55 and curves[2]["epoch_seconds"] == pytest.approx(0.3)
    assert curves[7]["cumulative_seconds"] == pytest.approx(0.1 * 5 + 0.3)


def test_first_passing_and_search_summary(spark):
    rows = [(i + 1, "s", i + 1, 42 + i + 1, acc, 0.75, T0 + datetime.timedelta(minutes=i))
            for i, acc in enumerate([0.70, 0.75, 0.78, 0.90])]
    runs = spark.createDataFrame(rows, "run_id long, search_id string, attempt int, seed long, trial_accuracy double, "
                                       "target_accuracy double, started_at timestamp_ntz").withColumn(
        "hidden_layers", F.array(F.lit(16))).withColumn("pca_components", F.lit(None).cast("int"))
    assert R.first_passing(runs).first()["attempt"] == 3
    s = R.search_overview(runs).first()
    assert (s["attempts"], s["best_accuracy"], s["best_attempt"], s["first_pass"], s["reached"]) == (4, 0.9, 4, 3, True)


def test_quantiles_within_rank_error(spark):
    values = [((i * 7919) % 1000) / 1000.0 for i in range(5000)] + [0.5] * 300
    df = spark.createDataFrame([("m", v) for v in values], "model string, p double")
    got = {r["q"]: r["value"] for r in M.quantiles(df, ["model"], "p", (0.1, 0.25, 0.5, 0.75, 0.9)).collect()}
    ordered = sorted(values)
    n = len(values)
    for q, v in got.items():
        lo = sum(x < v for x in ordered)
        hi = sum(x <= v for x in ordered)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approximate_pairings_within_five_percent(spark):
    rows = [("L", f"T{i % 97}", f"T{(i * 31) % 89}") for i in range(20000)]
    df = spark.createDataFrame(rows, "league_code string, home string, visitor string")
    est = df.groupBy("league_code").agg(F.approx_count_distinct(F.xxhash64("home", "visitor"), 0.01).alias("n")).first()["n"]
    exact = len({(h, v) for _, h, v in rows})
    assert abs(est - exact) <= 0.05 * exact
