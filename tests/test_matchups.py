"""Games that hold every feature."""

from gridcast.operators.matchups import complete_rows


def test_complete_rows_look_no_feature_up(spark):
    games = spark.createDataFrame([(1, {"a": 1.0, "b": 2.0}), (2, {"a": 1.0, "b": None}), (3, {"b": 2.0}), (4, {}), (5, None),
                                   (6, {"b": 1.0, "a": float("nan"), "c": None})], "game_id long, features map<string, double>")
    found = complete_rows(games, names=["a", "b"])
    assert sorted(r.game_id for r in found.collect()) == [1, 6]
    assert complete_rows(games, names=[]).count() == 6
    # A search for each feature would take time that grows with the square of their number.
    assert "element_at" not in found._jdf.queryExecution().optimizedPlan().toString()
