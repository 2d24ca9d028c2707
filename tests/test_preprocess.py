"""Scaling and projection fitted on training rows only."""

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators import preprocess as pp


def _long(spark, n=60, d=4, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, d)) @ rng.normal(size=(d, d))
    rows = []
    for i in range(n):
        part = "test" if i % 5 == 0 else "train"
        for j in range(d):
            rows.append((i, part, f"f{j}", float(base[i, j])))
    return spark.createDataFrame(rows, "game_id long, part string, feature string, value double"), base


def test_standard_scale_uses_train_rows_only(spark):
    long, base = _long(spark)
    got = {(r["game_id"], r["feature"]): r["scaled"] for r in pp.standard_scale(long).collect()}
    train = np.array([i % 5 != 0 for i in range(len(base))])
    mean, sd = base[train].mean(axis=0), base[train].std(axis=0)
    for (i, f), v in got.items():
        j = int(f[1:])
        assert abs(v - (base[i, j] - mean[j]) / sd[j]) < 1e-9
    # changing a test row does not move the statistics
    changed = long.withColumn("value", F.when(F.col("part") == "test", F.col("value") * 100).otherwise(F.col("value")))
    again = {(r["game_id"], r["feature"]): r["scaled"] for r in pp.standard_scale(changed).where("part='train'").collect()}
    assert all(abs(again[k] - got[k]) < 1e-12 for k in again)


def test_maxabs_clip(spark):
    long = spark.createDataFrame([(1, "train", "a", -4.0), (2, "train", "a", 2.0), (3, "test", "a", 9.0),
                                  (4, "train", "b", 0.0), (5, "test", "b", 3.0)],
                                 "game_id long, part string, feature string, value double")
    got = {r["game_id"]: r["scaled"] for r in pp.maxabs_scale_clip(long).collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 1.0, 4: 0.0, 5: 1.0}


def test_vectors_are_packed_without_a_map(spark):
    long = spark.createDataFrame([(1, "b", 2.0), (1, "a", 1.0), (1, "x", 9.0)],
                                 "game_id long, feature string, scaled double")
    vectors = pp.to_vectors(long, ["game_id"], ["b", "a"])
    assert vectors.where("game_id = 1").first()["vec"].toArray().tolist() == [2.0, 1.0]
    # A map would be built again for every feature that is looked up in it.
    assert "map_from_entries" not in vectors._jdf.queryExecution().optimizedPlan().toString()


def test_pca_centred_uncorrelated_and_signed(spark):
    long, _ = _long(spark, n=200, d=5)
    vectors = pp.to_vectors(long.withColumnRenamed("value", "scaled"), ["game_id", "part"],
                            [f"f{j}" for j in range(5)])
    projected, comps = pp.pca_project(vectors, 3)
    train = np.array([r["proj"] for r in projected.where("part='train'").collect()])
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9)
    corr = np.corrcoef(train.T)
    assert np.allclose(corr - np.diag(np.diag(corr)), 0, atol=1e-6)
    for c in comps:
        c = np.array(c)
        assert c[np.abs(c).argmax()] > 0
    var = train.var(axis=0)
    assert var[0] >= var[1] >= var[2]
