"""Reading the stored tables of a data folder and writing stage outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder.

    Column pruning and filters of later steps reach the Parquet scan, so
    callers select only what they need.
    """
    return spark.read.parquet(table_path(data_dir, name))


# Names of a family of statistics tables, files or folders: <season>_<category>_<side>.
TABLE_NAME_PATTERN = r"(\d{4})_([A-Za-z-]+)_([A-Za-z]+)(?:\.[A-Za-z]+$|/)"


def scan_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder of tables named ``<season>_<category>_<side>`` as one
    DataFrame with ``season``, ``category`` and ``side`` taken from each
    file name (CSV files have a header row; column types are inferred)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    df = reader.option("recursiveFileLookup", "true").load(path)
    name = F.col("_metadata.file_path")
    return df.select(
        "*",
        F.regexp_extract(name, TABLE_NAME_PATTERN, 1).cast("int").alias("season"),
        F.regexp_extract(name, TABLE_NAME_PATTERN, 2).alias("category"),
        F.regexp_extract(name, TABLE_NAME_PATTERN, 3).alias("side"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | tuple[str, ...] = (),
                skip_empty: bool = False) -> bool:
    """Overwrite a stage's output table.

    An empty result is still written (so an older table never survives by
    accident) unless ``skip_empty`` is set.  Returns whether it was written.
    """
    if skip_empty and df.isEmpty():
        return False
    if partition_by:  # rows of a part come together, and large parts are split
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def written(df: DataFrame, out_dir: str | None, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's table ``name`` to ``out_dir`` (by default a new folder of
    the shared checkpoint folder) and return the stored rows."""
    path = os.path.join(out_dir or scratch_path(df.sparkSession, "tables"), name)
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
