"""Calibration of stored probabilities by monotone least squares.

Neighbouring probabilities are pooled while their observed shares fall.
Pooling gives the same result when it is done in parts first.  So the sorted
probabilities are cut into ranges of about equal row counts, each pooled by a
task; the blocks that remain are cut into fewer ranges, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ship_package, stored

# Blocks, about, that one task pools.
TASK_BLOCKS = 50_000
BLOCK = "start double, n double, hits double"


def pooled(blocks: pd.DataFrame) -> list[tuple[float, float, float]]:
    """Merge blocks (start, n, hits), ordered by start, until hits / n never falls."""
    out: list[tuple[float, float, float]] = []
    for start, n, hits in blocks.sort_values("start")[["start", "n", "hits"]].itertuples(index=False):
        while out and out[-1][2] * n >= hits * out[-1][1]:
            start, more, also = out.pop()
            n, hits = n + more, hits + also
        out.append((start, n, hits))
    return out


def calibration_curve(rows: DataFrame, key: str, probability: str, label: str) -> DataFrame:
    """Per ``key`` the fitted steps: ``start`` (smallest probability of a step) and ``value``."""
    ship_package(rows.sparkSession)

    def pool(group: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(pooled(group), columns=["start", "n", "hits"])
        out.insert(0, key, group[key].iloc[0])
        return out

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = [batch for batch in batches if len(batch)]
        if blocks:
            for _, group in pd.concat(blocks).groupby(key, dropna=False):
                yield pool(group)

    steps = stored(rows.groupBy(key, F.col(probability).alias("start")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(label).cast("double").alias("hits")), "calibration-points")
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, {BLOCK}"
    before, left = float("inf"), steps.count()
    while left > TASK_BLOCKS and left < before / 2:
        ranges = steps.repartitionByRange(-(-left // TASK_BLOCKS), key, "start")
        steps = stored(ranges.mapInPandas(pool_range, schema), "calibration-steps")
        before, left = left, steps.count()
    # What is left are the steps of each curve, but for those that still fall at the ends of ranges.
    return steps.groupBy(key).applyInPandas(pool, schema).select(key, "start", (F.col("hits") / F.col("n")).alias("value"))


def calibrated(rows: DataFrame, curve: DataFrame, key: str, probability: str) -> DataFrame:
    """Add ``calibrated``: the last step that starts at or below the row's
    probability, else the first; null for values outside [0, 1] or without a curve."""
    steps = curve.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("steps"))
    p = F.col(probability)
    below = F.filter("steps", lambda s: s["start"] <= p)
    step = F.when(F.size(below) > 0, F.element_at(below, -1)).otherwise(F.get("steps", 0))
    return (rows.join(steps, key, "left")
            .withColumn("calibrated", F.when(p.between(0, 1) & ~F.isnan(p) & F.col("steps").isNotNull(), step["value"]))
            .drop("steps"))
