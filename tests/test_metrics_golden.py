"""Metric operators reproduce five published classification reports.

Each report is rebuilt from its confusion counts as rows of (model, label,
prediction); every printed value must come back to four digits.
"""

import pytest

from gridcast.operators import metrics as M

# (model, TN, FP, FN, TP, accuracy, macro F1, weighted F1, class 0 P/R/F1, class 1 P/R/F1)
REPORTS = [
    ("classical", 13, 7, 2, 23, 0.8000, 0.7896, 0.7948, (0.8667, 0.6500, 0.7429), (0.7667, 0.9200, 0.8364)),
    ("classical_pca", 18, 2, 7, 18, 0.8000, 0.8000, 0.8000, (0.7200, 0.9000, 0.8000), (0.9000, 0.7200, 0.8000)),
    ("hybrid", 6, 4, 2, 11, 0.7391, 0.7262, 0.7340, (0.7500, 0.6000, 0.6667), (0.7333, 0.8462, 0.7857)),
    ("hybrid_pca", 8, 2, 2, 11, 0.8261, 0.8231, 0.8261, (0.8000, 0.8000, 0.8000), (0.8462, 0.8462, 0.8462)),
    ("quantum", 6, 4, 3, 10, 0.6957, 0.6862, 0.6933, (0.6667, 0.6000, 0.6316), (0.7143, 0.7692, 0.7407)),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = []
    for model, tn, fp, fn, tp, *_ in REPORTS:
        rows += [(model, 0, 0)] * tn + [(model, 0, 1)] * fp + [(model, 1, 0)] * fn + [(model, 1, 1)] * tp
    return spark.createDataFrame(rows, "model string, label int, predicted_home_win int")


def test_class_reports(scored):
    counts = M.binary_counts(scored, ["model"])
    report = {(r["model"], r["class"]): r for r in M.class_report(counts, ["model"]).collect()}
    for model, tn, fp, fn, tp, _, _, _, c0, c1 in REPORTS:
        for cls, want, support in ((0, c0, tn + fp), (1, c1, fn + tp)):
            r = report[(model, cls)]
            assert (round(r["precision"], 4), round(r["recall"], 4), round(r["f1"], 4)) == want
            assert r["support"] == support


def test_report_averages(scored):
    counts = M.binary_counts(scored, ["model"])
    avg = {r["model"]: r for r in M.report_averages(M.class_report(counts, ["model"]), ["model"]).collect()}
    for model, *_, acc, macro, weighted, _, _ in [(r[0], *r[1:5], r[5], r[6], r[7], r[8], r[9]) for r in REPORTS]:
        assert round(avg[model]["accuracy"], 4) == acc
        assert round(avg[model]["macro_f1"], 4) == macro
        assert round(avg[model]["weighted_f1"], 4) == weighted


def test_confusion_cells_include_zero_cells(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 1)], "model string, label int, predicted_home_win int")
    cells = M.confusion_cells(M.binary_counts(df, ["model"]), ["model"]).collect()
    assert sorted((r["label"], r["predicted"], r["count"]) for r in cells) == [
        (0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 2)]


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([("m", 1, 1)], "model string, label int, predicted_home_win int")
    report = {r["class"]: r for r in M.class_report(M.binary_counts(df, ["model"]), ["model"]).collect()}
    assert (report[0]["precision"], report[0]["recall"], report[0]["f1"], report[0]["support"]) == (0.0, 0.0, 0.0, 0)


def test_log_loss_floors_logs(spark):
    df = spark.createDataFrame([("m", 1, 0.0), ("m", 0, 0.0), ("m", 1, None)],
                               "model string, label int, home_win_probability double")
    r = M.log_loss(df, ["model"]).first()
    assert r["rows"] == 2 and r["log_loss"] == pytest.approx(50.0)


def test_pair_scoreboard_counts_all_pairs(spark):
    preds = spark.createDataFrame([("A", "B", "m", 1), ("A", "B", "m", 0), ("C", "D", "m", 1)],
                                  "home string, visitor string, model string, predicted_home_win int")
    games = spark.createDataFrame([("A", "B", 1), ("A", "B", 1), ("A", "B", 0), ("X", "Y", 1)],
                                  "home string, visitor string, actual int")
    r = M.pair_scoreboard(preds, games, ["home", "visitor"]).first()
    # brute force: 2 predictions x 3 games of the pair (A, B)
    pairs = [(p, a) for p in (1, 0) for a in (1, 1, 0)]
    assert (r["matched"], r["correct"]) == (len(pairs), sum(p == a for p, a in pairs))
