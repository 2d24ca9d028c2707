"""Scaling leaves the long table of features where it is."""

import pytest
from gridcast.operators import preprocess as pp


@pytest.mark.parametrize("scale", [pp.standard_scale, pp.maxabs_scale_clip])
def test_feature_statistics_go_to_the_rows(spark, scale):
    rows = spark.range(9).selectExpr("id as game_id", "'train' as part", "string(id % 2) as feature", "double(id) as value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = scale(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
