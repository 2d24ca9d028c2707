"""Scaling and projection of feature differences, fitted on training rows.

Features are kept long (one row per row key and feature) while statistics
are computed: per-feature aggregates are partial aggregations, and the
per-feature results (one row per feature, bounded by the width of the
statistics tables) are broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_features(df: DataFrame, keys: list[str], features: str = "features") -> DataFrame:
    """One row per (keys, feature) with its value."""
    return df.select(*keys, F.explode(features).alias("feature", "value"))


def standard_scale(long: DataFrame, part: str = "part", train: str = "train") -> DataFrame:
    """(value - mean) / population deviation, both over training rows only;
    a zero deviation divides by 1."""
    stats = long.where(F.col(part) == train).groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    return (long.join(F.broadcast(stats), "feature", "left")
            .withColumn("scaled", (F.col("value") - F.col("_mean")) / sd)
            .drop("_mean", "_sd"))


def maxabs_scale_clip(long: DataFrame, part: str = "part", train: str = "train") -> DataFrame:
    """value / largest absolute training value (0 divides by 1), clipped to [0, 1]."""
    stats = long.where(F.col(part) == train).groupBy("feature").agg(
        F.max(F.abs("value")).alias("_m"))
    m = F.when(F.col("_m") == 0, F.lit(1.0)).otherwise(F.col("_m"))
    return (long.join(F.broadcast(stats), "feature", "left")
            .withColumn("scaled", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("value") / m)))
            .drop("_m"))


def to_vectors(long: DataFrame, keys: list[str], names: list[str], value: str = "scaled") -> DataFrame:
    """Pack each row's values into a vector in the fixed order ``names``."""
    place = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature"))
    packed = long.select(*keys, F.struct(place.alias("place"), F.col(value).alias("value")).alias("_v")).where("_v.place > 0")
    packed = packed.groupBy(*keys).agg(F.array_sort(F.collect_list("_v")).alias("_v"))
    whole = F.col("_v.place") == F.sequence(F.lit(1).cast("long"), F.lit(len(names)).cast("long"))
    missing = F.raise_error(F.lit("a row lacks a feature or has it twice"))
    return packed.select(*keys, array_to_vector(F.when(whole, F.col("_v.value")).otherwise(missing)).alias("vec"))


def pca_project(vectors: DataFrame, k: int, part: str = "part", train: str = "train") -> tuple[DataFrame, list]:
    """Project onto the top ``k`` principal components of the training rows.

    Rows are centred by the training mean; each component is signed so that
    its largest absolute loading is positive.  Returns the projected rows
    (``proj`` array) and the components (for inspection).
    """
    train_rows = vectors.where(F.col(part) == train)
    dim = len(train_rows.select("vec").first()["vec"])
    k = min(k, dim)
    mean = train_rows.select(Summarizer.mean(F.col("vec")).alias("m")).first()["m"]
    centred = vectors.withColumn("cvec", array_to_vector(F.zip_with(
        vector_to_array("vec"), F.array(*[F.lit(float(x)) for x in mean]), lambda a, b: a - b)))
    model = PCA(k=k, inputCol="cvec", outputCol="pcs").fit(centred.where(F.col(part) == train))
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        signs.append(1.0 if col[abs(col).argmax()] >= 0 else -1.0)
    projected = model.transform(centred).withColumn(
        "proj", F.zip_with(vector_to_array("pcs"), F.array(*[F.lit(s) for s in signs]), lambda a, b: a * b))
    components = [[float(pc[i, j] * signs[j]) for i in range(dim)] for j in range(k)]
    return projected.drop("cvec", "pcs"), components
