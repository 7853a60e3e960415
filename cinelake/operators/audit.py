"""Queries over the ingest audit history: one manifest row per dataset and run.

Readers treat a run's snapshot as usable only when its manifest says
``success`` or ``partial``; ``failed`` runs, and runs with no manifest, are
never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USABLE_STATUSES = ("success", "partial")


def _usable() -> F.Column:
    return F.col("status").isin(*USABLE_STATUSES)


def manifest_audit(manifests: DataFrame) -> DataFrame:
    """Per dataset: runs by status, record totals, the last usable snapshot date and the mean duration."""
    seconds = F.unix_micros(F.col("finished_at")) - F.unix_micros(F.col("started_at"))
    return manifests.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "partial").alias("partial"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum("records_valid").cast("bigint").alias("records_valid"),
        F.sum("records_invalid").cast("bigint").alias("records_invalid"),
        F.max(F.when(_usable(), F.col("snapshot_date"))).alias("last_usable_date"),
        (F.avg(seconds) / F.lit(1e6)).alias("avg_seconds"),
    )


def drift_history(manifests: DataFrame) -> DataFrame:
    """Per dataset and undeclared field: how many runs listed it, and its first and last snapshot date."""
    listed = manifests.select("dataset", "snapshot_date", F.explode(F.array_distinct("unexpected_fields")).alias("field"))
    return listed.groupBy("dataset", "field").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def latest_usable_snapshot(manifests: DataFrame) -> DataFrame:
    """Per dataset and layer, the usable run with the latest start (ties: the greater run id)."""
    w = Window.partitionBy("dataset", "layer").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    return (
        manifests.filter(_usable())
        .withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select("dataset", "layer", "run_id", "snapshot_date", "status", "records_valid", "records_invalid")
    )


def run_history(manifests: DataFrame, datasets: tuple[str, ...] = ("genres", "movies", "ratings")) -> DataFrame:
    """One row per run with the manifests of its datasets side by side, and the dataset at which it stopped.

    A run ingests its datasets in order and ends at the first failure, so ``stopped_at`` is the
    first dataset without a usable manifest; other datasets are ignored.
    """
    own = [F.max(F.when(F.col("dataset") == d, F.struct("status", "records_valid", "records_invalid"))).alias(d) for d in datasets]
    runs = manifests.filter(F.col("dataset").isin(*datasets)).groupBy("run_id").agg(
        F.min("snapshot_date").alias("snapshot_date"), F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"), *own
    )
    stopped = F.coalesce(*(F.when(~F.coalesce(F.col(d)["status"].isin(*USABLE_STATUSES), F.lit(False)), F.lit(d)) for d in datasets))
    sides = [
        F.col(d)[field].alias(f"{d}_{short}")
        for d in datasets
        for field, short in (("status", "status"), ("records_valid", "valid"), ("records_invalid", "invalid"))
    ]
    return runs.select("run_id", "snapshot_date", "started_at", "finished_at", *sides, stopped.isNull().alias("complete"), stopped.alias("stopped_at"))
