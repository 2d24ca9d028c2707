"""Statistics kept one row per team."""

from gridcast.operators import stats as st


def test_first_row_of_a_team_counts(spark):
    schema = ("page_id long, league_code string, season int, category string, side string, row_no int, team string, "
              "stats array<struct<metric: string, value: double>>")
    rows = spark.createDataFrame([
        (1, "L", 2020, "totals", "offense", 2, "A", [("Yds", 5.0), ("TD", 1.0)]),
        (1, "L", 2020, "totals", "offense", 1, "A", [("Yds", None), ("Gms", 3.0)]),
        (2, "L", 2020, "downs", "defense", 1, "A", [("Yds", 7.0)]),
        (1, "L", 2020, "totals", "offense", 3, "B", [("Yds", 9.0)])], schema)
    found = {r.team: r.profile for r in st.row_profiles(rows).collect()}
    assert found == {"A": {"Yds_overall_offense": None, "TD_overall_offense": 1.0, "Yds_downs_defense": 7.0},
                     "B": {"Yds_overall_offense": 9.0}}


def test_cells_are_cleaned_once(spark):
    schema = ("page_id long, league_code string, season int, category string, side string, fetched_at timestamp_ntz, row_no int, "
              "names array<string>, cells array<string>")
    parsed = spark.createDataFrame([
        (1, "L", 2020, "totals", "offense", None, 1, ["Team", "Yds", "Yds", "TD"], ["A", "1,200", "7", "x"]),
        (1, "L", 2020, "totals", "offense", None, 2, ["Team", "Yds", "Yds", "TD"], ["B"])], schema)
    rows = st.team_rows(parsed, spark.createDataFrame([("L", "A", 1)], "league_code string, name string, priority int"))
    assert [(r.team, [tuple(s) for s in r.stats]) for r in rows.collect()] == [("A", [("Yds", 1200.0), ("TD", None)])]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "try_cast" in line.lower() for line in plan.splitlines()), plan
