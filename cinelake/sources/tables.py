"""Reading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``.  Filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


# Rows that one task judges, at most about: its time and memory then do not grow with the feed.
ROWS_PER_TASK = 150_000


def spread(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Spread rows over all task slots, and over more tasks than that when there are many rows.

    Record validation costs far more CPU than reading, and a feed stored as a
    few large row groups would otherwise be validated by a few tasks.  Inputs
    whose scan already yields enough splits are left alone, so this adds a
    shuffle only where it pays for itself. Parquet footers answer the count.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    tasks = max(slots, -(-df.count() // rows_per_task))
    return df.repartition(tasks) if splits < tasks else df


def table_glob(folder: str, name: str) -> str:
    """A glob naming exactly ``<folder>/<name>.parquet``, which a file stream source accepts.

    Stream sources watch a folder or a glob, not a single file; the glob
    also matches a folder of that name, as a growing table would be.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"
