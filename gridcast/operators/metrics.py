"""Classification metrics as grouped aggregations.

Every metric takes the grouping columns ``by`` so that many models and
splits are measured in one pass; all are partial aggregations that Spark
combines before the shuffle.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import argmax, bounded_log
from gridcast.session import ship_package


def accuracy(df: DataFrame, by: list[str], label: str = "label",
             pred: str = "predicted_home_win") -> DataFrame:
    """Rows, correct rows and their share per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pred) == F.col(label)).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows"))


def binary_counts(df: DataFrame, by: list[str], label: str = "label",
                  pred: str = "predicted_home_win") -> DataFrame:
    """TN, FP, FN and TP per group, all four always present."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_cells(counts: DataFrame, by: list[str]) -> DataFrame:
    """One row per group and (label, predicted) cell of a binary matrix."""
    return counts.select(*by, F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, predicted, count)")).select(
        *by, F.col("label").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long"))


def _ratio(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den)), F.lit(0.0))


def class_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support of classes 0 and 1; any zero
    denominator gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = []
    for cls, hit, predicted, support in ((0, tn, tn + fn, tn + fp), (1, tp, tp + fp, tp + fn)):
        p = _ratio(hit, predicted)
        r = _ratio(hit, support)
        rows.append(F.struct(F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"),
                             F.coalesce(F.try_divide(2 * p * r, F.when(p + r != 0, p + r)), F.lit(0.0)).alias("f1"),
                             support.cast("long").alias("support")))
    return counts.select(*by, F.inline(F.array(*rows)))


def report_averages(report: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy and macro and support-weighted means of a class report."""
    total = F.sum("support")

    def weighted(c):
        return _ratio(F.sum(F.col(c) * F.col("support")), total)

    return report.groupBy(*by).agg(
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"))


def log_loss(df: DataFrame, by: list[str], label: str = "label",
             prob: str = "home_win_probability") -> DataFrame:
    """Mean binary cross-entropy; each log is floored so p = 0 or 1 stays finite."""
    y, p = F.col(label).cast("double"), F.col(prob)
    term = -(y * bounded_log(p) + (F.lit(1.0) - y) * bounded_log(F.lit(1.0) - p))
    return (df.where(p.isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("log_loss")))


def cross_entropy(df: DataFrame, by: list[str], label: str, scores: str) -> DataFrame:
    """Mean of log-sum-exp(z) - z[y] and the share of rows whose largest
    score (first on ties) is at the label's index."""
    z = F.col(scores)
    zmax = F.array_max(z)
    lse = zmax + F.ln(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - zmax)))
    term = lse - F.get(z, F.col(label))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(term).alias("cross_entropy"),
        F.avg((argmax(z) == F.col(label)).cast("double")).alias("accuracy"))


def majority_gap(df: DataFrame, by: list[str], label: str = "label",
                 pred: str = "predicted_home_win") -> DataFrame:
    """Accuracy against the share of the more common label on the same rows."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pred) == F.col(label)).alias("correct"),
        F.count_if(F.col(label) == 1).alias("ones"))
    acc = F.col("correct") / F.col("rows")
    base = F.greatest(F.col("ones"), F.col("rows") - F.col("ones")) / F.col("rows")
    return agg.select(*by, "rows", acc.alias("accuracy"), base.alias("baseline"), (acc - base).alias("gap"))


def ranked(scores: DataFrame, partition: list[str], metric: str = "accuracy") -> DataFrame:
    """Dense rank by a metric, descending, within each partition (ties share)."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc_nulls_last())
    return scores.withColumn("rank", F.dense_rank().over(w).cast("int"))


def scoreboard(predictions: DataFrame, finals: DataFrame, key: str = "game_id") -> DataFrame:
    """Per model: matched rows, correct rows and accuracy (null when none matched)."""
    joined = predictions.join(finals.select(key, "actual"), key, "left")
    agg = joined.groupBy("model").agg(
        F.count("actual").alias("matched"),
        F.count_if(F.col("predicted_home_win") == F.col("actual")).alias("correct"))
    return agg.select("model", "matched", "correct",
                      F.try_divide(F.col("correct").cast("double"), F.when(F.col("matched") > 0, F.col("matched"))).alias("accuracy"))


def pair_scoreboard(predictions: DataFrame, games: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy when predictions and games are matched on a non-unique key.

    Every prediction matches every game of its key, as an inner join does,
    but the pairs are counted, not built: each side is first reduced to
    class counts per key, so a key repeated many times costs one row.
    """
    pred = predictions.groupBy(*keys, "model").agg(
        F.count_if(F.col("predicted_home_win") == 1).alias("p1"),
        F.count_if(F.col("predicted_home_win") != 1).alias("p0"))
    act = games.groupBy(*keys).agg(
        F.count_if(F.col("actual") == 1).alias("a1"),
        F.count_if(F.col("actual") != 1).alias("a0"))
    j = pred.join(act, keys)
    agg = j.groupBy("model").agg(
        F.sum((F.col("p1") + F.col("p0")) * (F.col("a1") + F.col("a0"))).alias("matched"),
        F.sum(F.col("p1") * F.col("a1") + F.col("p0") * F.col("a0")).alias("correct"))
    agg = agg.where(F.col("matched") > 0)
    return agg.select("model", F.col("matched").cast("long"), F.col("correct").cast("long"),
                      (F.col("correct") / F.col("matched")).alias("accuracy"))


def quantiles(df: DataFrame, by: list[str], value: str, qs: tuple[float, ...],
              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (rank error at
    most n / accuracy)."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("values"))
    return agg.select(*by, F.posexplode("values").alias("i", "value")).select(
        *by, F.get(F.array(*[F.lit(q) for q in qs]), F.col("i")).alias("q"), "value")


def _chance_of(m: int, n: int) -> float:
    """Chance of exactly ``m`` heads in ``n`` tosses, with factorials by Stirling's series where they are large."""

    def rest(k: int) -> float:  # ln k! less its main term
        if k < 16:
            return math.lgamma(k + 1) - ((k + 0.5) * math.log(k) - k + 0.5 * math.log(2 * math.pi)) if k else 0.0
        return (1 / 12 - (1 / 360 - 1 / (1260 * k * k)) / (k * k)) / k

    if m == 0:
        return math.exp(-n * math.log(2))
    off = (n - 2 * m) / n
    far = n / 2 * ((1 - off) * math.log1p(-off) + (1 + off) * math.log1p(off))
    return math.exp(rest(n) - rest(m) - rest(n - m) - far) * math.sqrt(n / (2 * math.pi * m * (n - m)))


def fewer_heads(m: int, n: int) -> float:
    """Chance of at most ``m`` heads in ``n`` tosses, where ``m`` is at most half of ``n``.

    This is an incomplete beta function.  Its continued fraction needs about
    as many steps as the standard deviation of the number of heads.
    """
    a, b = n - m, m + 1  # the chance is I(1/2; a, b)
    c, d = 1.0, 1 / (1 - (a + b) / (2 * (a + 1)))
    fraction, step = d, 0
    while True:
        step += 1
        for term in (step * (b - step) / (2 * (a + 2 * step - 1) * (a + 2 * step)),
                     -(a + step) * (a + b + step) / (2 * (a + 2 * step) * (a + 2 * step + 1))):
            c, d = 1 + term / c, 1 / (1 + term * d)
            fraction *= c * d
        if abs(c * d - 1) < 1e-15:
            return _chance_of(m, n) * fraction / 2


def sign_test(one: str, other: str) -> F.Column:
    """Two-sided exact sign test of two win counts."""

    @F.pandas_udf("double")
    def chance(m: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([min(1.0, 2 * fewer_heads(int(k), int(total))) if total else 1.0 for k, total in zip(m, n, strict=True)],
                         dtype=float)

    return chance(F.least(one, other), F.col(one) + F.col(other))


def compare_pairs(rows: DataFrame) -> DataFrame:
    """Compare each two models on the games that both have in ``rows``
    (``model``, ``game_id``, ``right``; one row per model and game)."""
    ship_package(rows.sparkSession)
    a = rows.select("game_id", F.col("model").alias("model_a"), F.col("right").alias("a"))
    b = rows.select("game_id", F.col("model").alias("model_b"), F.col("right").alias("b"))
    counts = a.join(b, "game_id").where("model_a < model_b").groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.expr("a and b")).alias("both_right"),
        F.count_if(F.expr("a and not b")).alias("only_a_right"), F.count_if(F.expr("b and not a")).alias("only_b_right"),
        F.count_if(F.expr("not a and not b")).alias("both_wrong"))
    return counts.withColumn("p_value", sign_test("only_a_right", "only_b_right"))
