"""Collections read as streams, and micro-batch merges that survive restarts.

A feed folder (``seq``, ``fetched_at``, ``body`` Parquet files) is read with
``readStream``; new files become new micro-batches.  Outputs are written per
batch id, so a batch replayed after a restart replaces its own output and
every record counts once.  Progress and aggregation state are kept in the
query's checkpoint folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake.sinks import files

FILES_PER_BATCH = 1000
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A feed folder (or file) as a stream; ``files_per_batch`` bounds each micro-batch."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


class ChangeLog:
    """Rows changed by each micro-batch, appended under ``batch=<id>`` folders and resolved on read.

    A replayed batch rewrites only its own folder, so each change is kept
    once.  Readers take, per key, the row of the newest batch that touched
    it, or the first by ``order`` if given (merge on read), so no batch ever
    rewrites the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], order: list[Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order or []

    def append(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")

    def _base(self) -> tuple[str | None, int]:
        """The newest compacted base and the last batch it includes (-1 when none)."""
        found = [p for p, _ in files.list_files(self.spark, f"{self.root}/_base") if p.endswith(".json")]
        if not found:
            return None, -1
        info = json.loads(files.read_text(self.spark, found[-1]))
        return info["path"], int(info["upto"])

    def current(self) -> DataFrame:
        """Per key, the first row by the log's order, then of the newest batch (a compacted base counts as its last batch)."""
        from pyspark.sql import functions as F

        from cinelake.operators import refine

        base, upto = self._base()
        with_batch = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(base).withColumn("batch", F.lit(upto).cast("bigint")))
        if any(d.rsplit("/", 1)[1].startswith("batch=") for d in files.list_dirs(self.spark, self.root)):
            # Partition pruning skips the batches already folded into the base.
            later = self.spark.read.schema(with_batch).parquet(self.root).filter(F.col("batch") > upto)
            parts.append(later.select(*with_batch.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = refine.first_per_key(changes, self.key, [*self.order, F.col("batch").desc()])
        return newest.select(*[f.name for f in self.schema.fields])

    def compact(self) -> int:
        """Write the resolved table as a new base covering every batch so far; returns that batch.

        Readers then combine the base with later batches only, so the work of
        a read stays bounded however long the stream runs.  Batch folders
        stay in place; they are simply no longer read.
        """
        batches = [int(d.rsplit("=", 1)[1]) for d in files.list_dirs(self.spark, self.root) if d.rsplit("/", 1)[1].startswith("batch=")]
        _, upto = self._base()
        last = max(batches, default=-1)
        if last <= upto:
            return upto
        path = f"{self.root}/_base/upto={last:012d}"
        self.current().write.mode("errorifexists").parquet(path)
        files.write_text(self.spark, f"{self.root}/_base/{last:012d}.json", json.dumps({"path": path, "upto": last}))
        return last


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
