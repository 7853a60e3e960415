"""Lake layout and snapshot writes: bronze, quarantine, manifests and silver.

Layout under one root::

    bronze/<dataset>/date=<d>/run_id=<r>/part-*.ndjson.gz
    bronze/<dataset>/date=<d>/run_id=<r>/_manifest/part-*.json   (written last)
    quarantine/<dataset>/date=<d>/run_id=<r>/part-*.ndjson.gz
    silver/<table>/date=<d>/part-*.parquet

Every run writes its own ``run_id=`` folder, so runs on the same day never
overwrite each other, and a snapshot is usable only once its manifest exists
with status ``success`` or ``partial``.  Parts are first written by Spark to a
staging folder of the run and then moved into place, so a stopped run leaves
no half-written snapshot behind a manifest.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake.sinks import files

PART_SUFFIX = ".ndjson.gz"
MANIFEST_DIR = "_manifest"
STAGING_DIR = "_staging"
BRONZE_PART_BYTES = 128 * 1024 * 1024
# Readers take parts whose names end in this, in any case.
JSON_SUFFIX = "json.gz"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_valid", T.LongType()),
        T.StructField("records_invalid", T.LongType()),
        T.StructField("unexpected_fields", T.ArrayType(T.StringType())),
        T.StructField("schema_version", T.IntegerType()),
    ]
)
SCHEMA_VERSION = 1


@dataclass(frozen=True)
class Run:
    """One pipeline run: its id, UTC start time and snapshot date."""

    run_id: str
    started_at: _dt.datetime

    @property
    def date(self) -> _dt.date:
        return self.started_at.date()


@dataclass(frozen=True)
class Lake:
    root: str

    def snapshot(self, layer: str, dataset: str, run: Run) -> str:
        return f"{self.root}/{layer}/{dataset}/date={run.date.isoformat()}/run_id={run.run_id}"

    def manifest_dir(self, dataset: str, run: Run) -> str:
        return f"{self.snapshot('bronze', dataset, run)}/{MANIFEST_DIR}"

    def silver(self, table: str, run: Run) -> str:
        return f"{self.root}/silver/{table}/date={run.date.isoformat()}"

    def staging(self, run: Run, name: str) -> str:
        return f"{self.root}/{STAGING_DIR}/{run.run_id}/{name}"

    def manifests_glob(self) -> str:
        return f"{self.root}/bronze/*/date=*/run_id=*/{MANIFEST_DIR}"


def part_stem(name: str) -> str:
    """A written part's name without its extension, keeping the file counter (``part-00003-<id>-c001``).

    One task writes several parts when a part reaches its size bound; they
    differ only in the counter, so it must survive the renaming.
    """
    for ext in (".txt.gz", ".gz", ".txt"):
        if name.endswith(ext):
            name = name[: -len(ext)]
            break
    return name.replace(".", "-")


def write_layers(spark: SparkSession, lines: DataFrame, targets: dict[str, str], staging: str, avg_bytes: float,
                 part_bytes: int = BRONZE_PART_BYTES) -> dict[str, list[str]]:
    """Write ``line`` text split by the ``_layer`` column in one job, then move each layer's parts to its target.

    Parts are gzip files of about ``part_bytes`` uncompressed text (bounded
    through ``maxRecordsPerFile`` from the mean line size) and get the
    ``.ndjson.gz`` suffix.  A layer without rows gets an empty folder.
    """
    per_file = max(1, int(part_bytes // max(avg_bytes + 1.0, 1.0)))
    (
        lines.write.mode("errorifexists")
        .partitionBy("_layer")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", per_file)
        .text(staging)
    )
    published: dict[str, list[str]] = {}
    for layer, target in targets.items():
        files.mkdirs(spark, target)
        moves = []
        for path, size in files.list_files(spark, f"{staging}/_layer={layer}"):
            name = path.rsplit("/", 1)[1]
            if not name.startswith("part-") or size == 0:
                continue
            moves.append((path, f"{target}/{part_stem(name)}{PART_SUFFIX}"))
        files.move_all(spark, moves)
        published[layer] = [dest for _, dest in moves]
    files.remove_own(spark, staging)
    return published


def write_manifest(spark: SparkSession, lake: Lake, run: Run, dataset: str, endpoint: str, status: str,
                   valid: int, invalid: int, unexpected: list[str], finished_at: _dt.datetime) -> dict:
    """Write one dataset's manifest beside its bronze snapshot; this is the snapshot's commit."""
    row = {
        "run_id": run.run_id,
        "dataset": dataset,
        "layer": "bronze",
        "endpoint": endpoint,
        "snapshot_date": run.date,
        "started_at": run.started_at,
        "finished_at": finished_at,
        "status": status,
        "records_valid": int(valid),
        "records_invalid": int(invalid),
        "unexpected_fields": sorted(unexpected),
        "schema_version": SCHEMA_VERSION,
    }
    df = spark.createDataFrame([row], MANIFEST_SCHEMA)
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(lake.manifest_dir(dataset, run))
    return row


def manifest_files(spark: SparkSession, folder: str) -> list[str]:
    """The JSON part files of one ``_manifest`` folder (a metadata listing)."""
    return [p for p, _ in files.list_files(spark, folder) if p.rsplit("/", 1)[1].startswith("part-")]


def read_manifests(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every manifest under the lake root, as the audit table.

    The folders are listed explicitly: Spark skips paths whose names start
    with an underscore when it discovers files itself.
    """
    paths = []
    for dataset_dir in files.list_dirs(spark, f"{lake.root}/bronze"):
        for date_dir in files.list_dirs(spark, dataset_dir):
            for run_dir in files.list_dirs(spark, date_dir):
                paths.extend(manifest_files(spark, f"{run_dir}/{MANIFEST_DIR}"))
    if not paths:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(paths)


def usable_snapshot(spark: SparkSession, lake: Lake, dataset: str, run: Run) -> bool:
    """Whether this run's bronze snapshot of ``dataset`` has a manifest with a usable status."""
    paths = manifest_files(spark, lake.manifest_dir(dataset, run))
    if not paths:
        return False
    rows = spark.read.schema(MANIFEST_SCHEMA).json(paths).select("status").collect()
    return any(r["status"] in ("success", "partial") for r in rows)
