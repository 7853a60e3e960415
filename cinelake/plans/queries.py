"""Named jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Jobs that write
(ingest, refine, load) do so under a fresh workspace below the lake root
(see :mod:`cinelake.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import audit, constraints, drift
from cinelake.plans import api_source as api
from cinelake.plans import feeds as feeds_mod
from cinelake.plans import catalogue, csv_build, gold, history, ingest, run, star, trace
from cinelake.plans.records import CONTRACTS, FEED_TABLES, MOVIE_WITH_ISO_DATES
from cinelake.sinks import lake as L
from cinelake.sources.tables import read_table, spread, table_glob


def _feeds(spark: SparkSession, folder: str) -> feeds_mod.Feeds:
    return feeds_mod.load(spark, folder)


def validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every field-level validation failure of the three collections, with its error code."""
    f = _feeds(spark, folder)
    return feeds_mod.union_all([star.error_rows(v) for v in f.all])


def validation_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records per collection, field and error code."""
    return star.validation_error_summary(validation_errors(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared top-level fields per collection, how often they occur and where first."""
    f = _feeds(spark, folder)
    return star.schema_drift(feeds_mod.union_all([star.drift_rows(v) for v in f.all]))


def type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields, nested ones included, that the source sends with changing JSON types, and since when."""
    parts = [read_table(spark, folder, FEED_TABLES[n]).select(F.lit(c.endpoint).alias("endpoint"), "seq", "body") for n, c in CONTRACTS.items()]
    return drift.type_drift(drift.value_kinds(spread(feeds_mod.union_all(parts))))


def dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_genre(_feeds(spark, folder).valid("genres"))


def dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_movie(star.kept_movies(_feeds(spark, folder).valid("movies")))


def bridge_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    return star.bridge_movie_genre(star.kept_movies(_feeds(spark, folder).valid("movies")))


def _ratings_and_movies(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    f = _feeds(spark, folder)
    return f.valid("ratings"), star.dim_movie(star.kept_movies(f.valid("movies")))


def fact_rating(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_rating(*_ratings_and_movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return star.orphan_ratings(*_ratings_and_movies(spark, folder))


def record_trace(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every fetched record, and which record was kept in its place."""
    return trace.record_trace(_feeds(spark, folder))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating a user gave a movie and how long it held: those of the warehouse, then those fetched since."""
    table = history.open_history(spark, session.workspace(spark, "history"))
    history.add_ratings(table, read_table(spark, folder, "warehouse_ratings"))
    history.add_ratings(table, star.known_ratings(*_ratings_and_movies(spark, folder)))
    return table.table(history.HISTORY.name)


def movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """All movies of API, warehouse and CSV export, each field from the first source that knows it."""
    kept = star.kept_movies(_feeds(spark, folder).valid("movies"))
    return catalogue.movie_catalogue(kept, read_table(spark, folder, "warehouse_movies"), read_table(spark, folder, "warehouse_movie_genres"), source_movies(spark, folder))


def rating_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star.rating_key_conflicts(*_ratings_and_movies(spark, folder))


def duplicate_movie_report(spark: SparkSession, folder: str) -> DataFrame:
    return star.duplicate_movie_report(_feeds(spark, folder).valid("movies"))


def genre_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return star.genre_name_conflicts(f.valid("genres"), f.valid("movies"))


def stale_rating_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_rating(spark, folder)
    return star.stale_rating_overwrites(fact, read_table(spark, folder, "warehouse_ratings"))



# Jobs over the pipeline run.  The first of them in an application runs the
# whole pipeline once over the folder (see ``run.loaded_workspace``); the
# others read what that run committed.


def _ws(spark: SparkSession, folder: str) -> run.Workspace:
    return run.loaded_workspace(spark, folder)


def _bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ws = _ws(spark, folder)
    return ingest.read_bronze(spark, ws.lake, CONTRACTS[name], ws.run)


def ingest_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Valid genre records as landed in bronze by the run, read back with the contract's types."""
    return _bronze(spark, folder, "genres")


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "movies")


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _bronze(spark, folder, "ratings")


def quarantine_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records of the three collections as landed in quarantine, with their errors."""
    ws = _ws(spark, folder)
    return feeds_mod.union_all([ingest.read_quarantine(spark, ws.lake, CONTRACTS[n], ws.run) for n in ("genres", "movies", "ratings")])


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Movies rescued from the run's quarantine now that plain ISO release dates count, and the ratings they bring back."""
    ws = _ws(spark, folder)
    replayed = run.new_run()
    ingest.replay_quarantine(spark, ws.lake, MOVIE_WITH_ISO_DATES, ws.run, replayed)
    rescued = ingest.read_bronze(spark, ws.lake, MOVIE_WITH_ISO_DATES, replayed)
    known = run.silver_tables(spark, ws)["dim_movie"]
    return star.recovered_ratings(rescued, star.orphan_ratings(_bronze(spark, folder, "ratings"), known))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The run's manifest for each collection, read from beside its bronze snapshot."""
    ws = _ws(spark, folder)
    return L.read_manifests(spark, ws.lake).filter(F.col("run_id") == ws.run.run_id)


def bronze_ndjson_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the run's bronze rating parts with the name of its part file."""
    ws = _ws(spark, folder)
    path = ws.lake.snapshot("bronze", "ratings", ws.run)
    lines = spark.read.option("pathGlobFilter", "*" + L.PART_SUFFIX).text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file"),
        F.get_json_object("value", "$.seq").cast("bigint").alias("seq"),
        F.col("value").alias("line"),
    )


def ndjson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The run's bronze rating snapshot read back with the declared schema."""
    from cinelake.sources.ndjson import read_ndjson

    ws = _ws(spark, folder)
    return read_ndjson(spark, ws.lake.snapshot("bronze", "ratings", ws.run), star.valid_schema(CONTRACTS["ratings"]))


def silver_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four silver tables the run wrote."""
    ws = _ws(spark, folder)
    return run.counts(spark, run.silver_tables(spark, ws))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The run's load report: per warehouse table, rows before, inserted, updated, after, and whether published."""
    return _ws(spark, folder).load_report


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole pipeline in a fresh workspace; one row per layer and table with its rows."""
    ws = run.open_workspace(spark, session.workspace(spark, "run"), folder)
    return run.medallion(spark, folder, ws)


def _merged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return run.merged_tables(spark, _ws(spark, folder))


def upsert_dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)["warehouse_genres"]


def upsert_dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)["warehouse_movies"]


def upsert_bridge_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)["warehouse_movie_genres"]


def upsert_fact_rating(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)["warehouse_ratings"]


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return gold.check_reports(_merged(spark, folder))["primary_key_check"]


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    return gold.check_reports(_merged(spark, folder))["unique_check"]


def column_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return gold.check_reports(_merged(spark, folder))["column_constraint_check"]


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    return gold.check_reports(_merged(spark, folder))["foreign_key_check"]


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.movie_rating_summary(g["warehouse_movies"], g["warehouse_ratings"])


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.genre_rating_summary(g["warehouse_genres"], g["warehouse_movie_genres"], g["warehouse_ratings"])


def monthly_rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    return gold.monthly_rating_activity(_merged(spark, folder)["warehouse_ratings"])


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gold.user_activity_summary(_merged(spark, folder)["warehouse_ratings"])


def top_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.top_rated_movies(g["warehouse_movies"], g["warehouse_ratings"], k=10, min_ratings=50)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.approx_distinct_raters(g["warehouse_movie_genres"], g["warehouse_ratings"])


def approx_rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.approx_rating_percentiles(g["warehouse_movie_genres"], g["warehouse_ratings"])


def release_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    g = _merged(spark, folder)
    return gold.release_year_summary(g["warehouse_movies"], g["warehouse_ratings"])


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete movies without revenue and genre 40 with their dependent rows, committing all four tables together."""
    ws = run.open_workspace(spark, session.workspace(spark, "delete"), folder)
    before = ws.warehouse.tables()
    movie_ids = before["warehouse_movies"].filter(F.col("revenue").isNull()).select("id")
    genre_ids = spark.createDataFrame([(40,)], "id int")
    ws.warehouse.publish(gold.cascade_delete(before, movie_ids, genre_ids))
    after = ws.warehouse.tables()
    rows = [(s.name, int(before[s.name].count()), int(after[s.name].count())) for s in gold.SPECS]
    return spark.createDataFrame(
        [(n, b - a, a) for n, b, a in rows], "table_name string, rows_removed bigint, rows_after bigint"
    )


def _manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_manifests")


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.manifest_audit(_manifests(spark, folder))


def drift_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit.drift_history(_manifests(spark, folder))


def latest_usable_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_usable_snapshot(_manifests(spark, folder))


def ingest_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Past runs with their manifests side by side, to spot runs that stopped part way."""
    return audit.run_history(_manifests(spark, folder))


def load_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse row that the load inserted or really changed; none if it published nothing."""
    ws = _ws(spark, folder)
    changes = gold.change_feed(run.initial_tables(spark, ws), run.silver_tables(spark, ws))
    return changes.filter(F.lit(bool(ws.load_report.first()["published"])))


# The API's source tables and the reads it serves.

# The movie the single-movie reads ask for when no id is given.
DEFAULT_MOVIE_ID = 7


def csv_stage_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The movie CSV source staged: seven used columns, typed, rows that fail to parse dropped."""
    return api.stage_movies(read_table(spark, folder, "movie_metadata"))


def source_movies(spark: SparkSession, folder: str) -> DataFrame:
    return api.source_movies(csv_stage_scan(spark, folder))


def source_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return api.source_ratings(read_table(spark, folder, "rating_log"))


def genre_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return api.genre_catalog(source_movies(spark, folder))


def load_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that would stop the warehouse load if the source tables were loaded without validation."""
    session.checkpoint_dir(spark)
    movies = source_movies(spark, folder).select("id", "title", "release_date", "original_language", "genres").checkpoint()
    return constraints.violating_rows(api.unvalidated_star(movies, source_ratings(spark, folder)), gold.SPECS)


def movie_lookup(spark: SparkSession, folder: str, movie_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    """One movie of the API source by id (the first by line), or no row."""
    return api.lookup_in_export(read_table(spark, folder, "movie_metadata"), movie_id)


INPUT_TABLES = [
    "genre_feed",
    "movie_feed",
    "rating_feed",
    "movie_metadata",
    "rating_log",
    "warehouse_genres",
    "warehouse_movies",
    "warehouse_movie_genres",
    "warehouse_ratings",
    "run_manifests",
]


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table, repeated rows counted (Parquet footers answer the counts)."""
    parts = [
        read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in INPUT_TABLES
    ]
    return feeds_mod.union_all(parts)


def _prepared_root(spark: SparkSession, folder: str) -> str:
    root = session.workspace(spark, "source")
    api.prepare(spark, root, read_table(spark, folder, "movie_metadata"), read_table(spark, folder, "rating_log"))
    return root


def source_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the three source tables in a fresh workspace (a second call there skips the work)."""
    root = session.workspace(spark, "source")
    api.prepare(spark, root, read_table(spark, folder, "movie_metadata"), read_table(spark, folder, "rating_log"))
    return api.prepare(spark, root, read_table(spark, folder, "movie_metadata"), read_table(spark, folder, "rating_log"))


def csv_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new warehouse from the two CSV exports alone; rows per star table from source to warehouse."""
    root = session.workspace(spark, "csv-build")
    return csv_build.build(spark, root, read_table(spark, folder, "movie_metadata"), read_table(spark, folder, "rating_log"))


def source_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Readiness of the source tables after preparing them from the folder's CSV exports."""
    return api.readiness(spark, _prepared_root(spark, folder))


# The star kept current from collections read as streams.


def ingest_ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the rating feed as a stream; the bronze rows after the whole stream."""
    from cinelake.streaming import jobs

    session.prepare(spark)
    root = session.workspace(spark, "ratings-stream")
    return jobs.ingest_ratings_stream(spark, table_glob(folder, "rating_feed"), root)


def ingest_run_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all three collections as streams under one run; their manifests."""
    from cinelake.streaming import jobs

    session.prepare(spark)
    root = session.workspace(spark, "run-stream")
    return jobs.ingest_run_stream(spark, {n: table_glob(folder, t) for n, t in FEED_TABLES.items()}, root)


def late_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rating figures as published when each month closed, and as late ratings changed them."""
    from cinelake.streaming import jobs

    session.prepare(spark)
    return jobs.late_ratings_stream(spark, table_glob(folder, "rating_feed"), session.workspace(spark, "late-ratings"))


def dim_movie_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The movie dimension kept current from the movie feed read as a stream."""
    from cinelake.streaming import jobs

    session.prepare(spark)
    root = session.workspace(spark, "movies-stream")
    kept = jobs.dim_movie_stream(spark, table_glob(folder, "movie_feed"), root)
    return star.dim_movie(kept.current())


def fact_rating_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The rating fact kept current from the rating feed read as a stream, against this run's movies."""
    from cinelake.streaming import jobs

    session.prepare(spark)
    root = session.workspace(spark, "fact-stream")
    movies_path = f"{root}/dim_movie"
    dim_movie(spark, folder).write.parquet(movies_path)
    movies = spark.read.schema(star.DIM_MOVIE).parquet(movies_path)
    return jobs.fact_rating_stream(spark, table_glob(folder, "rating_feed"), movies, root).current()
