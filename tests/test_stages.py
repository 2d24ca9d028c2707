"""Stage writers and the keyed games-table merge."""

import os
import tempfile

from pyspark.sql import functions as F

from gridcast.operators.results import upsert_games
from gridcast.plans import stages
from gridcast.session import checkpoint_dir, scratch_tables, stored
from gridcast.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_in_two_parts_equals_batch_and_is_idempotent(spark, sf_dir):
    feed = read_table(spark, sf_dir, "game_results")
    path = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "games")
    first = feed.where(F.col("update_id") % 2 == 0)
    second = feed.where(F.col("update_id") % 2 == 1)
    stages.merge_games_table(spark, first, path)
    merged = stages.merge_games_table(spark, second, path)
    assert _rows(merged) == _rows(upsert_games(feed))
    again = stages.merge_games_table(spark, second, path)
    assert _rows(again) == _rows(merged)
    assert again.groupBy("game_id").count().where("count > 1").count() == 0


def test_scratch_tables_go_and_others_stay(spark):
    kept = stored(spark.range(3), "kept")
    before = set(os.listdir(checkpoint_dir(spark)))
    with scratch_tables():
        assert stored(spark.range(5), "gone").count() == 5
        assert set(os.listdir(checkpoint_dir(spark))) > before
    assert set(os.listdir(checkpoint_dir(spark))) == before and kept.count() == 3


def test_stage_writers(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="stages-test-")
    before = set(os.listdir(checkpoint_dir(spark)))
    paths = stages.run_ingest(spark, odd_dir, out, as_of="2026-12-22")
    stats = spark.read.parquet(paths["statistics"])
    assert set(stats.columns) >= {"league_code", "season", "category", "side", "team", "metric", "value"}
    assert spark.read.parquet(paths["games"]).count() > 0
    assert spark.read.parquet(paths["training_scores"]).count() >= 0
    feats = stages.run_features(spark, odd_dir, out)
    assert spark.read.parquet(feats["training_features"]).count() == spark.read.parquet(paths["training_scores"]).count()
    loaded = stages.run_results_load(spark, odd_dir, out)
    q = spark.read.parquet(loaded["quarantine"]).count()
    ok = spark.read.parquet(loaded["loaded"]).count()
    assert q + ok == read_table(spark, odd_dir, "game_results").select("update_id").distinct().count()
    assert set(os.listdir(checkpoint_dir(spark))) == before  # the jobs leave only their outputs
