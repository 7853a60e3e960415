"""Ingest one collection: validate, land bronze and quarantine, and write the manifest.

One validating pass feeds the bronze write, the quarantine write and the
manifest counts, so all three describe the same records.  Only counts and
the distinct undeclared field names reach the driver.  A failure writes a
``failed`` manifest and re-raises.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import session
from cinelake.functions import serialize
from cinelake.operators.contracts import ERRORS_TYPE, Contract
from cinelake.plans import star
from cinelake.sinks import lake as L
from cinelake.sources.ndjson import matching_files, read_ndjson
from cinelake.sources.tables import spread


@dataclass
class IngestResult:
    dataset: str
    status: str
    records_valid: int
    records_invalid: int
    unexpected_fields: list[str]
    bronze: str
    quarantine: str


def quarantine_line() -> Column:
    """The quarantine JSON line of a validated record: endpoint, seq, retrieval time, original text, errors."""
    return F.to_json(
        F.struct(
            F.col("endpoint"),
            F.col("seq"),
            F.col("fetched_at").alias("retrieved_at"),
            F.col("body").alias("record"),
            F.col("errors").alias("validation_errors"),
        ),
        serialize.JSON_OPTIONS,
    )


def quarantine_lines(invalid: DataFrame) -> DataFrame:
    """One quarantine line per invalid record, with its seq."""
    return invalid.select("seq", quarantine_line().alias("line"))


def layer_lines(checked: DataFrame, contract: Contract) -> DataFrame:
    """Per validated record: ``valid``, its bronze or else its quarantine ``line``, and its ``unexpected`` fields."""
    flat = checked.select("valid", "seq", "fetched_at", "body", "endpoint", "errors", "unexpected", "record.*")
    bronze_line = serialize.records_to_json(flat, ["seq"] + contract.field_names)
    return flat.select("valid", F.when(F.col("valid"), bronze_line).otherwise(quarantine_line()).alias("line"), "unexpected")


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("retrieved_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
        T.StructField("validation_errors", ERRORS_TYPE),
    ]
)


def ingest(spark: SparkSession, feed: DataFrame, contract: Contract, lake: L.Lake, run: L.Run,
           part_bytes: int = L.BRONZE_PART_BYTES, rereadable: bool = True) -> IngestResult:
    """Validate ``feed`` (``seq``, ``fetched_at``, ``body``) and land it under ``run``.

    One validating pass writes both snapshots: each record becomes a bronze
    or a quarantine line, and a single write partitioned by layer produces
    both sets of parts, while an observation gathers the counts and the
    undeclared fields for the manifest.  Nothing is cached.  Part sizes come
    from a scan of the raw text sizes, which reads one column and parses nothing.

    A feed that may change between reads (a REST scan) is checkpointed to the
    shared checkpoint folder first (``rereadable=False``), so a retried task
    sees the same records as the rest of the job.
    """
    dataset = contract.name
    bronze = lake.snapshot("bronze", dataset, run)
    quarantine = lake.snapshot("quarantine", dataset, run)
    try:
        if not rereadable:
            session.checkpoint_dir(spark)
            feed = feed.checkpoint(eager=True)
        avg_body = feed.agg(F.avg(F.octet_length("body")).alias("b")).first()["b"] or 0.0
        lines = layer_lines(star.validated(spread(feed), contract), contract)
        lines = lines.withColumn("_layer", F.when(F.col("valid"), "bronze").otherwise("quarantine"))
        stats = Observation(f"ingest-{dataset}")
        observed = lines.observe(
            stats,
            F.count_if("valid").alias("valid"),
            F.count_if(~F.col("valid")).alias("invalid"),
            # Distinct key lists, then distinct keys: small whatever the number of records.
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort(F.coalesce("unexpected", F.array().cast("array<string>"))))))).alias("unexpected"),
        )
        L.write_layers(
            spark,
            observed.select("_layer", "line"),
            {"bronze": bronze, "quarantine": quarantine},
            lake.staging(run, f"ingest-{dataset}"),
            avg_body + 64.0,
            part_bytes,
        )
        metrics = stats.get
        n_valid, n_invalid = int(metrics["valid"]), int(metrics["invalid"])
        unexpected = sorted(metrics["unexpected"] or [])
        status = "success" if n_invalid == 0 else "partial"
        L.write_manifest(spark, lake, run, dataset, contract.endpoint, status, n_valid, n_invalid, unexpected,
                         _dt.datetime.now(_dt.timezone.utc))
        return IngestResult(dataset, status, n_valid, n_invalid, unexpected, bronze, quarantine)
    except Exception:
        L.write_manifest(spark, lake, run, dataset, contract.endpoint, "failed", 0, 0, [],
                         _dt.datetime.now(_dt.timezone.utc))
        raise


def read_bronze(spark: SparkSession, lake: L.Lake, contract: Contract, run: L.Run) -> DataFrame:
    """The valid rows of one run's bronze snapshot, with the contract's types."""
    return read_ndjson(spark, lake.snapshot("bronze", contract.name, run), star.valid_schema(contract))


def read_quarantine(spark: SparkSession, lake: L.Lake, contract: Contract, run: L.Run) -> DataFrame:
    """One run's quarantine snapshot: the invalid records with their errors."""
    schema = QUARANTINE_SCHEMA
    folder = lake.snapshot("quarantine", contract.name, run)
    paths = matching_files(spark, folder)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths) if paths else spark.createDataFrame([], schema)


def replay_quarantine(spark: SparkSession, lake: L.Lake, contract: Contract, earlier: L.Run, run: L.Run) -> IngestResult:
    """Judge the quarantined records of an ``earlier`` run again, by a corrected ``contract``.

    Records that now pass become a bronze snapshot of ``run`` with its own manifest; the
    others are quarantined there with the errors that remain. The earlier run's snapshots stay as they are.
    """
    kept = read_quarantine(spark, lake, contract, earlier)
    feed = kept.select("seq", F.col("retrieved_at").alias("fetched_at"), F.col("record").alias("body"))
    return ingest(spark, feed, contract, lake, run)
