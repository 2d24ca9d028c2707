"""Training runs, their epoch logs and architecture searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH_VALUES = ["train_loss", "val_loss", "train_acc", "val_acc", "train_time", "val_time"]


def latest_epochs(log: DataFrame) -> DataFrame:
    """One row per (run, epoch): an epoch logged several times keeps its
    latest ``logged_at`` row."""
    agg = log.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*EPOCH_VALUES, "logged_at"), "logged_at").alias("r"))
    return agg.select("run_id", "epoch", *[F.col(f"r.{c}").alias(c) for c in EPOCH_VALUES + ["logged_at"]])


def epoch_seconds() -> F.Column:
    return F.coalesce(F.col("train_time"), F.lit(0.0)) + F.coalesce(F.col("val_time"), F.lit(0.0))


def curves(log: DataFrame) -> DataFrame:
    """Train and validation series by epoch with per-epoch and running seconds."""
    rows = latest_epochs(log).withColumn("epoch_seconds", epoch_seconds())
    w = (Window.partitionBy("run_id").orderBy("epoch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("run_id", "epoch", "train_loss", "val_loss", "train_acc", "val_acc",
                       "epoch_seconds", F.sum("epoch_seconds").over(w).alias("cumulative_seconds"))


def summary(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per run with a log: epochs, total seconds, last epoch values, settings."""
    rows = latest_epochs(log)
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.sum(epoch_seconds()).alias("total_seconds"),
        F.max("epoch").alias("last_epoch"),
        F.max_by(F.struct("train_loss", "val_loss", "val_acc"), "epoch").alias("last"))
    return runs.select("run_id", "model", "seed", "pca_components", "hidden_layers").join(
        agg, "run_id").select(
        "run_id", "model", "seed", "pca_components", "hidden_layers", "epochs", "total_seconds",
        "last_epoch", F.col("last.train_loss").alias("last_train_loss"),
        F.col("last.val_loss").alias("last_val_loss"), F.col("last.val_acc").alias("last_val_acc"))


def log_health(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per logged run: re-logged epochs, missing epoch numbers, epochs beyond
    the run's limit, rows without a validation loss, and whether it died."""
    per_epoch = log.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("val_loss").isNull()).alias("nulls"))
    agg = per_epoch.groupBy("run_id").agg(
        F.count_if(F.col("n") > 1).cast("int").alias("relogged"),
        F.max("epoch").alias("max_epoch"),
        F.count_if(F.col("epoch") >= 1).alias("present"),
        F.sum("nulls").cast("long").alias("null_losses"))
    j = agg.join(runs.select("run_id", "max_epochs", "finished_at",
                             F.lit(True).alias("known")), "run_id", "left")
    gaps = F.greatest(F.col("max_epoch") - F.col("present"), F.lit(0))
    return j.select(
        "run_id", "relogged", gaps.cast("int").alias("gaps"),
        (F.col("max_epoch") > F.col("max_epochs")).alias("over_limit"),
        "null_losses",
        F.when(F.col("known"), F.col("finished_at").isNull()).alias("died"))


def stop_points(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Best validation epoch and the epoch where patience ran out.

    Epochs are walked in order with the run's ``patience`` and
    ``min_delta``: an epoch improves when ``val_loss + min_delta < best``;
    otherwise a counter grows, and the walk stops when it reaches
    ``patience``.  Log rows without a validation loss don't count, so an
    epoch keeps its latest loss.  The walk is an ``aggregate`` over each run's sorted
    epochs, which are bounded by the run's epoch limit.
    """
    rows = latest_epochs(log.where(F.col("val_loss").isNotNull()))
    per_run = rows.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", "val_loss"))).alias("epochs"))
    j = per_run.join(runs.select("run_id", "patience", "min_delta"), "run_id")
    init = F.struct(F.lit(float("inf")).alias("best"), F.lit(None).cast("int").alias("best_epoch"),
                    F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop_epoch"))

    def step(acc, x):
        improved = (x["val_loss"] + F.col("min_delta")) < acc["best"]
        waited = acc["wait"] + 1
        moved = F.struct(
            F.when(improved, x["val_loss"]).otherwise(acc["best"]).alias("best"),
            F.when(improved, x["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            F.when(improved, F.lit(0)).otherwise(waited).alias("wait"),
            F.when(~improved & (waited >= F.col("patience")), x["epoch"]).otherwise(
                F.lit(None).cast("int")).alias("stop_epoch"))
        return F.when(acc["stop_epoch"].isNotNull(), acc).otherwise(moved)

    walk = F.aggregate("epochs", init, step)
    return j.select("run_id", walk.alias("w"), F.size("epochs").cast("int").alias("epochs_logged")).select(
        "run_id", F.col("w.best_epoch").alias("best_epoch"),
        F.when(F.col("w.best_epoch").isNotNull(), F.col("w.best")).alias("best_val_loss"),
        F.col("w.stop_epoch").alias("stop_epoch"), "epochs_logged")


def first_passing(runs: DataFrame) -> DataFrame:
    """Per search, the earliest attempt strictly above its target accuracy."""
    trials = runs.where(F.col("search_id").isNotNull())
    attempts = trials.groupBy("search_id").agg(F.count_distinct("attempt").cast("int").alias("attempts"))
    passing = trials.where(F.col("trial_accuracy") > F.col("target_accuracy"))
    best = passing.groupBy("search_id").agg(F.min_by(
        F.struct("attempt", "run_id", "seed", "hidden_layers", "pca_components", "trial_accuracy"),
        F.struct("attempt", "started_at", "run_id")).alias("t"))
    return best.join(attempts, "search_id").select(
        "search_id", "t.attempt", "t.run_id", "t.seed", "t.hidden_layers", "t.pca_components",
        "t.trial_accuracy", "attempts")


def search_overview(runs: DataFrame) -> DataFrame:
    """Per search: attempts, best accuracy and attempt, first passing attempt."""
    trials = runs.where(F.col("search_id").isNotNull())
    per_attempt = trials.groupBy("search_id", "attempt").agg(
        F.min_by(F.struct("trial_accuracy", "target_accuracy"),
                 F.struct("started_at", "run_id")).alias("t"))
    acc = F.col("t.trial_accuracy")
    agg = per_attempt.groupBy("search_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(acc).alias("best_accuracy"),
        F.min_by("attempt", F.when(acc.isNotNull(), F.struct((-acc).alias("a"), F.col("attempt")))).alias("best_attempt"),
        F.min(F.when(acc > F.col("t.target_accuracy"), F.col("attempt"))).alias("first_pass"))
    return agg.select("search_id", "attempts", "best_accuracy", "best_attempt", "first_pass",
                      F.col("first_pass").isNotNull().alias("reached"))
