"""Season tables refreshed page by page hold the rows that the batch jobs give."""

import os
from collections import Counter

import pytest
from gridcast.plans import pages
from gridcast.session import ship_package
from gridcast.sources.tables import read_table
from gridcast.streaming import season_tables as S
from pyspark.sql import functions as F

BATCH_JOBS = {"statistics": pages.ingest_stat_pages, "games": pages.ingest_schedule_pages,
              "profiles": pages.build_team_profiles, "training_features": pages.build_matchups,
              "scoring_features": pages.build_scoring_features}


def rows(df, columns):
    return Counter(df.select(F.to_json(F.struct(*[
        F.array_sort(F.map_entries(c)).alias(c) if c == "features" else F.col(c) for c in columns]))).toPandas().iloc[:, 0])


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("season-tables"))
    teams = read_table(spark, odd_dir, "teams").select("league_code", "name", "priority")

    def land(condition, tables="tables"):
        for name in ("stat_pages", "schedule_pages"):
            read_table(spark, odd_dir, name).where(condition).write.mode("append").parquet(f"{root}/{name}")
        run(tables)

    def run(tables):
        S.run_season_tables(S.read_page_stream(spark, f"{root}/stat_pages", f"{root}/schedule_pages"), teams,
                            f"{root}/{tables}", f"{root}/checkpoint")

    land("fetched_at < '2026-11-20'")
    # Pages of the past season arrive once more with the new ones.
    land("fetched_at >= '2026-11-20' and fetched_at < '2026-12-10' or season = 2025")
    S.compact_season_tables(spark, f"{root}/tables", f"{root}/compacted")
    land("fetched_at >= '2026-12-10'", "compacted")
    run("compacted")
    return f"{root}/compacted"


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_tables_equal_batch_jobs(spark, odd_dir, refreshed, name):
    want = BATCH_JOBS[name](spark, odd_dir)
    assert rows(S.read_season_table(spark, refreshed, name), want.columns) == rows(want, want.columns)


def test_pages_are_parsed_once(spark, refreshed):
    before = refreshed.replace("compacted", "tables")
    for folder, name in ((before, "stat_rows"), (before, "schedule_rows"), (refreshed, "schedule_rows")):
        batches = spark.read.parquet(f"{folder}/{name}").groupBy("page_id").agg(F.count_distinct("batch_id").alias("n"))
        assert batches.where("n > 1").count() == 0 < batches.count()


def test_past_batches_are_merged(spark, refreshed):
    for name in (*S.ADDED, *S.REPLACED):
        assert {int(f.split("=")[1]) for f in os.listdir(f"{refreshed}/{name}") if "=" in f} == {S.MERGED, 1, 2}


def test_sizes(spark, refreshed):
    sizes = {(r.table_name, r.league_code, r.season): (r["rows"], r.missing) for r in S.season_table_sizes(spark, refreshed).collect()}
    games = Counter()
    for r in S.read_season_table(spark, refreshed, "games").collect():
        games["games", r.league_code, r.season] += 1
    assert {k: n for k, (n, _) in sizes.items() if k[0] == "games"} == games and {k[0] for k in sizes} == set(BATCH_JOBS)


def test_package_is_sent_once_to_an_application(spark):
    """A cluster refuses a second file of the same name, so sessions of streams must not send it again."""
    for session in (spark, spark.newSession(), spark.newSession()):
        ship_package(session)
    assert [os.path.basename(path) for path in spark.sparkContext.listFiles].count("gridcast.zip") == 1
