"""Jobs over training runs, epoch logs and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import runs as R
from gridcast.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "epoch_log")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run: seconds, last epoch values and configuration."""
    return R.summary(_runs(spark, data_dir), _log(spark, data_dir))


def epoch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation series aligned by epoch."""
    return R.curves(_log(spark, data_dir))


def epoch_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, gaps, overruns and missing values of each run's log."""
    return R.log_health(_runs(spark, data_dir), _log(spark, data_dir))


def early_stop_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation epoch and stopping epoch of each run."""
    return R.stop_points(_runs(spark, data_dir), _log(spark, data_dir))


def first_passing_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest search attempt above its target."""
    return R.first_passing(_runs(spark, data_dir))


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, best and first passing attempt per search."""
    return R.search_overview(_runs(spark, data_dir))
