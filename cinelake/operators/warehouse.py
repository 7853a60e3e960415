"""Versioned warehouse tables on plain Parquet, with key-based merges.

Parquet has no ``MERGE`` and overwriting a table while reading it destroys
it, so every publish writes new table versions to fresh folders and then
commits them together with one small commit file; readers use the newest
commit.  One commit may cover several tables, which makes a multi-table load
all-or-nothing.  This assumes one writer at a time per warehouse root.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators.constraints import TableSpec
from cinelake.sinks import files

COMMITS = "_commits"
REFUSED = "_refused"


class DuplicateBatchKey(ValueError):
    """A merge batch holds one key more than once, so the merge is refused."""


def duplicate_keys(batch: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys held by more than one batch row (with their row count)."""
    return batch.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def has_duplicate_keys(batch: DataFrame, key: tuple[str, ...]) -> bool:
    return not duplicate_keys(batch, key).isEmpty()


def upsert_by_key(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.

    A batch row replaces the target row with its key in every non-key
    column, nulls included; nothing is deleted.  When every column is part
    of the key this inserts the new rows and keeps the existing ones.  The
    caller checks the batch for repeated keys first (:func:`has_duplicate_keys`).
    """
    cols = spec.columns
    batch = batch.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(cols, spec.schema.fields)])
    if len(spec.key) == len(cols):
        return target.select(*cols).unionByName(batch).distinct()
    kept = target.select(*cols).join(batch.select(*spec.key), list(spec.key), "left_anti")
    return kept.unionByName(batch)


def merge_counts(target: DataFrame, batch: DataFrame, spec: TableSpec) -> dict[str, int]:
    """rows_before, rows_inserted (batch keys new to the target), rows_updated (batch keys already there)
    and repeated_keys (batch keys held by more than one batch row, which refuse the merge), in one job."""
    per_key = batch.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n"))
    # Target rows whose key is in the batch: the batch keys are the build side,
    # so a small batch is broadcast and the large target is only scanned; only
    # the matched keys are then deduplicated (the target may hold exact copies).
    known = target.select(*spec.key).join(per_key.select(*spec.key), list(spec.key), "left_semi").distinct()
    row = (
        per_key.agg(F.count(F.lit(1)).alias("batch_keys"), F.count_if(F.col("_n") > 1).alias("repeated_keys"))
        .crossJoin(known.agg(F.count(F.lit(1)).alias("known_keys")))
        .crossJoin(target.agg(F.count(F.lit(1)).alias("before")))
        .first()
    )
    all_key = len(spec.key) == len(spec.columns)
    return {
        "rows_before": int(row["before"]),
        "rows_inserted": int(row["batch_keys"] - row["known_keys"]),
        "rows_updated": 0 if all_key else int(row["known_keys"]),
        "repeated_keys": 0 if all_key else int(row["repeated_keys"]),
    }


def delete_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``keys`` (a one-column frame)."""
    k = keys.select(F.col(keys.columns[0]).alias("_del"))
    return df.join(k, F.col(column) == F.col("_del"), "left_anti")


class Warehouse:
    """Tables under one root folder, each starting from an optional initial path.

    ``initial`` maps a table name to the Parquet path holding its contents
    before the first commit (for example an existing export).  A table with
    neither an initial path nor a commit is empty with its declared schema.
    """

    def __init__(self, spark: SparkSession, root: str, specs: list[TableSpec], initial: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {s.name: s for s in specs}
        self.initial = dict(initial or {})

    def _commit_files(self) -> list[str]:
        return [p for p, _ in files.list_files(self.spark, f"{self.root}/{COMMITS}") if p.endswith(".json")]

    def version(self) -> int:
        found = self._commit_files()
        return int(found[-1].rsplit("/", 1)[1].split(".")[0]) if found else 0

    def locations(self) -> dict[str, str | None]:
        """Path of each table's current version (None for an empty new table)."""
        out: dict[str, str | None] = {n: self.initial.get(n) for n in self.specs}
        found = self._commit_files()
        if found:
            out.update(json.loads(files.read_text(self.spark, found[-1])))
        return out

    def table(self, name: str) -> DataFrame:
        spec = self.specs[name]
        path = self.locations()[name]
        if path is None:
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in self.specs}

    def commit(self, paths: dict[str, str]) -> int:
        """Make the tables written at ``paths`` the current versions, all together; returns the version.

        Nothing is visible to readers until the commit file exists.  It is
        created without overwrite, so a concurrent commit of the same
        version fails instead of silently winning.
        """
        version = self.version() + 1
        current = self.locations()
        current.update(paths)
        files.mkdirs(self.spark, f"{self.root}/{COMMITS}")
        files.write_text(self.spark, f"{self.root}/{COMMITS}/{version:010d}.json", json.dumps(current, sort_keys=True))
        return version

    def stage(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write ``tables`` to fresh version folders that no reader sees until :meth:`commit`."""
        run_id, _ = session.new_run_id()
        paths = {}
        for name, df in tables.items():
            path = f"{self.root}/{name}/v={run_id}"
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
        return paths

    def report(self, findings: dict, rows: DataFrame) -> str:
        """Keep what stopped a load beside the tables: one JSON file, and the breaking ``rows`` as Parquet; returns the file's path."""
        run_id, _ = session.new_run_id()
        files.mkdirs(self.spark, f"{self.root}/{REFUSED}")
        path = f"{self.root}/{REFUSED}/{run_id}.json"
        rows.write.parquet(f"{self.root}/{REFUSED}/{run_id}-rows")
        files.write_text(self.spark, path, json.dumps(findings, sort_keys=True))
        return path

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Write new versions of ``tables`` and commit them together."""
        return self.commit(self.stage(tables))
