"""Jobs over a folder of tables with nulls and repeats, against plain versions in pandas."""

import pandas as pd
import pytest
from gridcast.plans import feed, pages


def test_own_values_stay_and_more_games_are_complete(spark, odd_dir, tmp_path):
    filled = pages.fill_profile_gaps(spark, odd_dir, out_dir=str(tmp_path)).toPandas()
    key = ["league_code", "season", "team", "feature"]
    assert not filled.duplicated(key).any()
    assert filled.groupby(key[:3])["feature"].nunique().nunique() == 1
    teams = spark.read.parquet(f"{odd_dir}/teams.parquet").toPandas().rename(columns={"name": "team"})[["league_code", "team"]]
    own = pages.build_team_profiles(spark, odd_dir).toPandas().dropna().merge(teams.drop_duplicates())
    both = own.merge(filled, on=key, how="left")
    assert len(both) and (both["source"] == "own").all() and (both["value_x"] == both["value_y"]).all()
    values = filled[filled["source"] == "own"]
    league = values.groupby(["league_code", "season", "feature"])["value"].median().rename("league")
    gaps = filled[filled["source"] != "own"].join(league, on=["league_code", "season", "feature"])
    gaps = gaps.join(values.groupby("feature")["value"].median().rename("all"), on="feature")
    pd.testing.assert_series_equal(gaps["value"], gaps["league"].fillna(gaps["all"]), check_names=False)
    complete = {r.profiles: r.complete_games for r in spark.read.parquet(f"{tmp_path}/complete_games").collect()}
    assert complete["filled"] > complete["own"]


def test_every_game_of_the_feed_is_reconciled(spark, odd_dir, tmp_path):
    found = feed.reconcile_schedule(spark, odd_dir, out_dir=str(tmp_path)).toPandas()
    listed = pages.listed_games(spark, odd_dir).where("week >= 1").toPandas()
    games = feed.upsert_game_results(spark, odd_dir).toPandas().merge(listed[["league_code", "season"]].drop_duplicates())
    assert found["feed_games"].sum() == len(games) and found["schedule_rows"].sum() == len(listed)
    assert not found.duplicated(["league_code", "season", "week", "home", "visitor"]).any()
    assert spark.read.parquet(f"{tmp_path}/schedule_disagreements").count() == (found["outcome"] != "agree").sum()


def test_standings_add_up(spark, odd_dir):
    table = feed.forecast_standings(spark, odd_dir).toPandas()
    sums = table.groupby("league_code")[["wins", "losses", "open_games", "expected_wins", "first_chance"]].sum()
    assert (sums["wins"] == sums["losses"]).all() and (sums["first_chance"] > 0.999).all()
    assert (sums["expected_wins"] - sums["wins"] - sums["open_games"] / 2).abs().max() < 1e-6
