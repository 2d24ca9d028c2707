"""Pair comparison, calibration and ratings on small made-up rows with stated results."""

import math

import pytest
from gridcast.operators import calibration
from gridcast.operators import metrics as M
from gridcast.operators.calibration import calibrated, calibration_curve
from gridcast.operators.ratings import team_ratings


@pytest.mark.parametrize(("a", "b", "p"), [(1, 5, 0.21875), (0, 0, 1.0), (3, 3, 1.0), (0, 10, 2 / 1024), (4000, 4100, None)])
def test_sign_test(spark, a, b, p):
    found = spark.createDataFrame([(a, b)], "a long, b long").select(M.sign_test("a", "b")).first()[0]
    exact = min(1.0, 2 * sum(math.comb(a + b, k) for k in range(min(a, b) + 1)) / 2 ** (a + b)) if a + b else 1.0
    assert found == pytest.approx(exact, rel=1e-9) and (p is None or found == pytest.approx(p))


def test_sign_test_with_a_billion_wins():
    """The normal distribution tells the chance to a few digits."""
    for below in (0, 50_000, 200_000):
        n, m = 2 * 10**9, 10**9 - below
        near = math.erfc((n / 2 - m - 0.5) / math.sqrt(n / 2)) / 2
        assert M.fewer_heads(m, n) == pytest.approx(near, rel=1e-6)


def test_model_pairs_meet_on_common_games(spark):
    rows = [("b", 1, True), ("b", 2, False), ("b", 3, True), ("a", 2, True), ("a", 3, True), ("a", 4, True), ("B", 9, True)]
    found = M.compare_pairs(spark.createDataFrame(rows, "model string, game_id long, right boolean")).collect()
    assert [tuple(r)[:7] for r in found] == [("a", "b", 2, 1, 1, 0, 0)]


def test_calibration_never_falls(spark):
    fit = spark.createDataFrame([("m", 0.2, 0), ("m", 0.4, 1), ("m", 0.6, 0), ("n", 0.5, 1)], "model string, p double, label int")
    curve = calibration_curve(fit, "model", "p", "label")
    asked = [("m", 0.5), ("m", 0.1), ("m", 0.6), ("m", None), ("m", 1.5), ("m", float("nan")), ("n", 0.1), ("other", 0.5)]
    rows = calibrated(spark.createDataFrame(asked, "model string, p double"), curve, "model", "p").collect()
    found = {(r.model, str(r.p)): r.calibrated for r in rows}
    assert [found[m, str(p)] for m, p in asked] == [0.5, 0.0, 0.5, None, None, None, 1.0, None]


@pytest.mark.parametrize("most", [50_000, 150])
def test_calibration_in_ranges_equals_one_pass(spark, most, monkeypatch):
    monkeypatch.setattr(calibration, "TASK_BLOCKS", most)
    rows = [("m", (i * 37 % 1000) / 1000, int((i * 7919) % 1000 < i * 37 % 1000)) for i in range(1500)]
    curve = calibration_curve(spark.createDataFrame(rows, "model string, p double, label int"), "model", "p", "label")
    blocks = []
    for p in sorted({r[1] for r in rows}):
        hits = [r[2] for r in rows if r[1] == p]
        blocks.append([p, len(hits), sum(hits)])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, n, hit = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += hit
    assert sorted((r.start, r.value) for r in curve.collect()) == [(p, hit / n) for p, n, hit in blocks]


def test_ratings(spark):
    games = [("L", 2024, "A", "B", 20, 10), ("L", 2024, "B", "A", 14, 10)]
    rows = team_ratings(spark.createDataFrame(games, "league_code string, season int, home string, visitor string, "
                                                     "home_pts int, visitor_pts int")).collect()
    assert {r.team: (r.games, round(r.rating, 9), round(r.home_edge, 9)) for r in rows} == {"A": (2, 1.5, 7), "B": (2, -1.5, 7)}
