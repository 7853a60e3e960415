"""A new warehouse straight from the two CSV exports, judged by the same contracts as fetched records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import serialize
from cinelake.plans import api_source, gold, ingest, run
from cinelake.plans.records import GENRE, MOVIE_WITH_ISO_DATES, RATING
from cinelake.sinks import lake as L

RESULT = "table_name string, source_rows bigint, quarantined bigint, silver_rows bigint, loaded_rows bigint"


def _as_records(rows: DataFrame, seq: Column, fields: list[str], fetched: L.Run) -> DataFrame:
    """Typed rows written as the JSON records that the contracts judge; nulls stay, dates become ``yyyy-mm-dd``."""
    rows = serialize.normalize_nulls(rows)  # JSON has no NaN
    values = [F.col(n).cast("string") if t == "date" else F.col(n) for n, t in rows.select(*fields).dtypes]
    body = F.to_json(F.struct(*[v.alias(n) for v, n in zip(values, fields)]), serialize.JSON_OPTIONS)
    return rows.select(seq.cast("long").alias("seq"), F.lit(fetched.started_at).alias("fetched_at"), body.alias("body"))


def build(spark: SparkSession, root: str, movie_metadata: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Prepare, validate, refine and load both exports into a new warehouse under ``root``.

    Returns one row per star table: rows of its source table, those quarantined, rows built and
    rows in the warehouse afterwards. Nothing is loaded if a key repeats or a check fails; the
    warehouse then holds a report of the breaking rows instead.
    """
    session.prepare(spark)
    ws, current = run.open_workspace(spark, root, None), run.new_run()
    movies = api_source.source_movies(api_source.stage_movies(movie_metadata))
    sources = {
        GENRE: (api_source.genre_catalog(movies), F.lit(None)),
        MOVIE_WITH_ISO_DATES: (movies, F.col("line_no")),
        RATING: (api_source.source_ratings(rating_log), F.lit(None)),
    }
    landed = {c.name: ingest.ingest(spark, _as_records(rows, seq, c.field_names, current), c, ws.lake, current) for c, (rows, seq) in sources.items()}
    silver = run.refine(spark, ws, current)
    gold.load(spark, ws.warehouse, silver)
    loaded = ws.warehouse.tables()
    out = []
    for spec in gold.SPECS:
        table = gold.BATCH_OF[spec.name]
        source = landed.get({"dim_genre": "genres", "dim_movie": "movies", "fact_rating": "ratings"}.get(table))
        counts = (source.records_valid + source.records_invalid, source.records_invalid) if source else (None, None)
        out.append((table, *counts, silver[table].count(), loaded[spec.name].count()))
    return spark.createDataFrame(out, RESULT)
