"""The whole pipeline run: ingest the three collections, refine the silver star, load the warehouse.

All steps share one run id and date.  Each step reads only what the
previous one committed: refinement reads the run's bronze snapshots whose
manifest is usable, and the load reads the silver tables of the run date.
A stopped run leaves snapshots without a manifest, which no reader uses;
running again starts a new run and ends with the same gold tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake import session
from cinelake.plans import gold, ingest, star
from cinelake.plans.records import CONTRACTS, FEED_TABLES
from cinelake.sinks import files
from cinelake.sinks import lake as L
from cinelake.sources.tables import read_table, table_path

WAREHOUSE_TABLES = ["warehouse_genres", "warehouse_movies", "warehouse_movie_genres", "warehouse_ratings"]
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


@dataclass
class Workspace:
    """A lake root with its warehouse; the warehouse starts from the given initial tables.

    After :func:`medallion`, ``run`` is the run that filled it, ``summary``
    and ``load_report`` hold that run's layer counts and load report, and
    ``merged`` the paths of the tables its load merged, published or not.
    """

    lake: L.Lake
    warehouse: object
    initial: dict
    run: L.Run | None = None
    summary: DataFrame | None = None
    load_report: DataFrame | None = None
    merged: dict[str, str] | None = None


def open_workspace(spark: SparkSession, root: str, folder: str | None) -> Workspace:
    paths = {t: table_path(folder, t) for t in WAREHOUSE_TABLES} if folder else {}
    initial = {t: p for t, p in paths.items() if files.exists(spark, p)}  # an absent table starts empty
    return Workspace(L.Lake(root), gold.warehouse(spark, f"{root}/gold", initial), initial)


def new_run() -> L.Run:
    run_id, started = session.new_run_id()
    return L.Run(run_id, started)


def ingest_all(spark: SparkSession, folder: str, ws: Workspace, run: L.Run) -> dict[str, ingest.IngestResult]:
    out = {}
    for name in ("genres", "movies", "ratings"):
        feed = read_table(spark, folder, FEED_TABLES[name])
        out[name] = ingest.ingest(spark, feed, CONTRACTS[name], ws.lake, run)
    return out


def _bronze(spark: SparkSession, ws: Workspace, name: str, run: L.Run) -> DataFrame:
    contract = CONTRACTS[name]
    if not L.usable_snapshot(spark, ws.lake, name, run):
        raise RuntimeError(f"bronze snapshot of {name} for run {run.run_id} has no usable manifest")
    return ingest.read_bronze(spark, ws.lake, contract, run)


def build_star(genres: DataFrame, movies: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    kept = star.kept_movies(movies)
    movies_dim = star.dim_movie(kept)
    return {
        "dim_genre": star.dim_genre(genres),
        "dim_movie": movies_dim,
        "bridge_movie_genre": star.bridge_movie_genre(kept),
        "fact_rating": star.fact_rating(ratings, movies_dim),
    }


def refine(spark: SparkSession, ws: Workspace, run: L.Run) -> dict[str, DataFrame]:
    """Build the four silver tables from this run's bronze and write each under the run date.

    Rerunning on the same date replaces that date's output; empty input
    gives typed empty tables.  Returns the tables read back from Parquet.
    """
    tables = build_star(*[_bronze(spark, ws, n, run) for n in ("genres", "movies", "ratings")])
    out = {}
    for name, df in tables.items():
        path = ws.lake.silver(name, run)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(star.STAR_SCHEMAS[name]).parquet(path)
    return out


def counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(n, int(df.count())) for n, df in tables.items()], COUNT_SCHEMA)


def medallion(spark: SparkSession, folder: str, ws: Workspace, run: L.Run | None = None) -> DataFrame:
    """Run ingest, refine and load under one run; one row per layer and table with its row count."""
    session.prepare(spark)
    run = run or new_run()
    results = ingest_all(spark, folder, ws, run)
    silver = refine(spark, ws, run)
    loaded = gold.load(spark, ws.warehouse, silver)
    rows = []
    for name, r in results.items():
        rows.append(("bronze", name, r.records_valid))
        rows.append(("quarantine", name, r.records_invalid))
    for name, df in silver.items():
        rows.append(("silver", name, int(df.count())))
    for r in loaded.report.collect():
        rows.append(("gold", gold.BATCH_OF[r["table_name"]], int(r["rows_after"])))
    schema = "layer string, table_name string, rows bigint"
    ws.run = run
    ws.merged = loaded.staged
    ws.summary = spark.createDataFrame(rows, schema)
    ws.load_report = spark.createDataFrame(loaded.report.collect(), gold.LOAD_SCHEMA)
    return ws.summary


_LOADED: dict[tuple[str, str], Workspace] = {}


def loaded_workspace(spark: SparkSession, folder: str) -> Workspace:
    """A workspace where the pipeline has run once over ``folder``, shared within this application.

    Analytics and checks of the loaded star read its committed tables
    instead of running the pipeline again for every report.
    """
    key = (spark.sparkContext.applicationId, folder)
    if key not in _LOADED:
        ws = open_workspace(spark, session.workspace(spark, "star"), folder)
        medallion(spark, folder, ws)
        _LOADED[key] = ws
    return _LOADED[key]


def silver_tables(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """The silver tables of the workspace's run, read back from Parquet."""
    return {n: spark.read.schema(star.STAR_SCHEMAS[n]).parquet(ws.lake.silver(n, ws.run)) for n in star.STAR_SCHEMAS}


def initial_tables(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """The warehouse tables as they stood before the run's load."""
    return {s.name: gold.warehouse(spark, f"{ws.lake.root}/_initial", ws.initial).table(s.name) for s in gold.SPECS}


def merged_tables(spark: SparkSession, ws: Workspace) -> dict[str, DataFrame]:
    """The warehouse tables merged with the run's silver batches, as the load wrote them (whether or not it published them)."""
    return {s.name: spark.read.schema(s.schema).parquet(ws.merged[s.name]) for s in gold.SPECS}
