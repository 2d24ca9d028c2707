"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "gridcast",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution is on so that joins against small dimension sides
    (team dictionaries, profiles) turn into broadcast joins only when the
    measured size at run time is below the broadcast threshold, and so
    that skewed partitions are split.  Timestamps carry no time zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streams remember every key they have seen, more than executors can hold in memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory is not None:
        conf["spark.driver.memory"] = driver_memory
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    may leave it out and gets a fresh local folder; executors of a cluster
    could not read one.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


_SCRATCH: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete the intermediate tables that are stored inside once it ends.

    Results that are still to be computed may read them, so write or collect
    a job's result inside::

        with scratch_tables():
            build_matchups(spark, data_dir).write.parquet(target)

    It also decorates functions that write all their results.  Only folders
    that ``stored`` made inside are deleted, not those of jobs that run beside it.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _SCRATCH.set(made)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        for spark, table in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later stages then depend on files that every executor can read, not on
    the work of executors that may be lost, and read only the columns and
    rows they need.
    """
    path = scratch_path(df.sparkSession, name)
    if (made := _SCRATCH.get()) is not None:
        made.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for use by several branches of a plan."""
    return stored(df, "stage")


def size_partitions(df: DataFrame, key: str | None = None, rows_per_partition: int = 50_000) -> DataFrame:
    """Repartition ``df`` to about ``rows_per_partition`` rows per partition.

    Iterative fitting runs one job per optimizer step; tiny inputs spread
    over many partitions spend that step on task overhead, large inputs
    need many partitions.  The count is one cheap pass over materialized
    rows.  With ``key`` the rows are dealt and ordered by it, so that fitting
    gives the same model whatever order they came in.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    return df.repartition(parts, key).sortWithinPartitions(key) if key else df.repartition(parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# Name of the package's archive; an application takes only one file of a name.
ARCHIVE = "gridcast.zip"
_SHIPPING = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Jobs that run Python on executors (page extraction, grouped pandas
    steps) call this first; it zips the package once per application and
    hands it to ``addPyFile``, which copies it to every executor.  Streams work
    in sessions of their own, so the application's files tell what was sent.
    """
    with _SHIPPING:
        if any(os.path.basename(path) == ARCHIVE for path in spark.sparkContext.listFiles):
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="gridcast-pyfile-")
        archive = shutil.make_archive(os.path.join(out_dir, ARCHIVE.removesuffix(".zip")), "zip",
                                      root_dir=os.path.dirname(package_dir),
                                      base_dir=os.path.basename(package_dir))
        spark.sparkContext.addPyFile(archive)
