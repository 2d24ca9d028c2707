"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import stored


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable ``id`` of every id that has an edge.

    ``edges`` has columns ``a`` and ``b``; loops and nulls are ignored.  Each
    round hangs the neighbours of an id under the smallest one among them,
    first the larger neighbours, then the smaller, until only stars are
    left.  Every round is an aggregation and a join on the id, written to
    the shared folder; no group of neighbours is ever gathered.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "component-edges")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = tidy(edges)
    then, known = None, state(now)
    while known != then:
        both = now.union(now.select("b", "a"))
        low = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(low, F.col("a") == F.col("id"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        low = large.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("id"))
        now = tidy(small.select("b", "low").toDF("a", "b").union(small.select("a", "low")))
        then, known = known, state(now)
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
