"""Exact splits: sizes, reproducibility under repartitioning, quotas, order."""

import math

from pyspark.sql import functions as F

from gridcast.operators import splits as sp


def _rows(spark, n_groups=3, per_group=(224, 7, 1)):
    rows = []
    k = 0
    for g in range(n_groups):
        for _ in range(per_group[g]):
            rows.append((k, f"L{g}", 2025, k % 3 == 0))
            k += 1
    return spark.createDataFrame(rows, "game_id long, league_code string, season int, odd boolean")


def test_random_split_exact_sizes_and_stable(spark):
    df = _rows(spark)
    a = sp.random_split(df, "game_id", ["league_code", "season"], seed=54)
    counts = {r["league_code"]: r["n"] for r in a.where(F.col("part") == "test").groupBy("league_code")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"L0": 45, "L1": 2, "L2": 1}
    b = sp.random_split(df.repartition(7, "odd").orderBy(F.rand(3)), "game_id", ["league_code", "season"], seed=54)
    pa = {r["game_id"]: r["part"] for r in a.collect()}
    pb = {r["game_id"]: r["part"] for r in b.collect()}
    assert pa == pb and len(pa) == df.count()
    c = {r["game_id"]: r["part"] for r in sp.random_split(df, "game_id", ["league_code", "season"], seed=55).collect()}
    assert c != pa


def test_random_split_matches_brute_force_ranking(spark):
    df = _rows(spark)
    got = {r["game_id"]: r["part"] for r in sp.random_split(df, "game_id", ["league_code"], seed=9).collect()}
    hashed = df.select("game_id", "league_code", sp.seeded_hash(9, "game_id").alias("h")).collect()
    want = {}
    for league in {r["league_code"] for r in hashed}:
        members = sorted((r["h"], r["game_id"]) for r in hashed if r["league_code"] == league)
        k = math.ceil(len(members) * 2 / 10)
        for i, (_, g) in enumerate(members):
            want[g] = "test" if i < k else "train"
    assert got == want


def test_stratified_split_quotas(spark):
    rows = [(i, 1 if i < 130 else 0) for i in range(224)]
    df = spark.createDataFrame(rows, "game_id long, home_win int")
    out = sp.stratified_split(df, "game_id", "home_win", seed=1234)
    counts = {(r["home_win"], r["part"]): r["n"] for r in out.groupBy("home_win", "part")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    hold = sp.largest_remainder(45, {1: 130, 0: 94})
    test = sp.largest_remainder(23, hold)
    assert sum(hold.values()) == 45 and sum(test.values()) == 23
    for c in (0, 1):
        assert counts[(c, "test")] == test[c]
        assert counts[(c, "validation")] == hold[c] - test[c]
        assert counts[(c, "train")] == {1: 130, 0: 94}[c] - hold[c]


def test_largest_remainder_ties_go_to_lower_label():
    assert sp.largest_remainder(1, {0: 5, 1: 5}) == {0: 1, 1: 0}


def test_tail_holdout_in_time_order(spark):
    import datetime
    base = datetime.date(2025, 9, 1)
    rows = [(i, "L", 2025, base + datetime.timedelta(days=(i * 7) % 40)) for i in range(23)]
    df = spark.createDataFrame(rows, "game_id long, league_code string, season int, game_date date")
    out = sp.tail_holdout(df.repartition(5), ["league_code", "season"], "game_date", "game_id").collect()
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    want = {r[0]: ("train" if i < 18 else "validation", i + 1) for i, r in enumerate(order)}
    assert {r["game_id"]: (r["part"], r["position"]) for r in out} == want


def test_tail_holdout_one_date_across_key_blocks(spark):
    import datetime
    day = datetime.date(2025, 9, 7)
    ids = [(i * 7919 % 50) * (1 << 19) + i for i in range(50)]
    rows = [(g, "L", 2025, day if g % 3 else day - datetime.timedelta(days=1)) for g in ids]
    df = spark.createDataFrame(rows, "game_id long, league_code string, season int, game_date date")
    out = {r["game_id"]: (r["part"], r["position"])
           for r in sp.tail_holdout(df.repartition(4), ["league_code", "season"], "game_date", "game_id").collect()}
    order = sorted(rows, key=lambda r: (r[3], r[0]))
    assert out == {r[0]: ("train" if i < 40 else "validation", i + 1) for i, r in enumerate(order)}
