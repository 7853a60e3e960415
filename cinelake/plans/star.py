"""The movie star built from validated source records, and the reports around it.

Inputs are the raw feeds (``seq``, ``fetched_at``, ``body``).  Each builder is a
DataFrame-to-DataFrame function; nothing is collected.  The silver tables:

* ``dim_genre``: valid genre records as (id, name), not deduplicated.
* ``dim_movie``: the valid movie record with the smallest ``seq`` per id.
* ``bridge_movie_genre``: distinct (movie, genre) pairs of the kept movies.
* ``fact_rating``: valid ratings of known movies, latest per (user, movie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators import contracts as C
from cinelake.operators.contracts import Contract
from cinelake.operators import refine

DIM_GENRE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
DIM_MOVIE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("revenue", T.LongType()),
    ]
)
BRIDGE = T.StructType([T.StructField("movie_id", T.IntegerType()), T.StructField("genre_id", T.IntegerType())])
FACT_RATING = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)
STAR_SCHEMAS = {
    "dim_genre": DIM_GENRE,
    "dim_movie": DIM_MOVIE,
    "bridge_movie_genre": BRIDGE,
    "fact_rating": FACT_RATING,
}


def valid_schema(contract: Contract) -> T.StructType:
    """Schema of the valid rows of a collection: ``seq`` and the typed fields."""
    return T.StructType([T.StructField("seq", T.LongType())] + list(contract.record_type().fields))


def validated(feed: DataFrame, contract: Contract) -> DataFrame:
    """The feed with ``endpoint`` and the validation columns of ``contract``."""
    return C.validate(feed.withColumn("endpoint", F.lit(contract.endpoint)), contract)


def valid_rows(checked: DataFrame) -> DataFrame:
    """``seq`` and the typed fields of the valid records (repeats kept)."""
    return C.valid_records(checked, ["seq"])


def error_rows(checked: DataFrame) -> DataFrame:
    """One row per failing field of each invalid record: endpoint, seq, field, code."""
    return C.error_rows(checked, ["endpoint", "seq"]).select("endpoint", "seq", "field", "code")


def drift_rows(checked: DataFrame) -> DataFrame:
    """One row per undeclared top-level key of each record: endpoint, seq, field."""
    return C.drift_rows(checked, ["endpoint", "seq"])


def validation_error_summary(errors: DataFrame) -> DataFrame:
    return errors.groupBy("endpoint", "field", "code").agg(F.count(F.lit(1)).alias("records"))


def schema_drift(drift: DataFrame) -> DataFrame:
    return drift.groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq")
    )


def dim_genre(genres: DataFrame) -> DataFrame:
    """Valid genre records as (id, name); no deduplication."""
    return refine.conform(genres, DIM_GENRE)


def kept_movies(movies: DataFrame) -> DataFrame:
    """The valid movie record with the smallest ``seq`` for each id, genres included."""
    return refine.first_per_key(movies, ["id"], [F.col("seq").asc()])


def dim_movie(kept: DataFrame) -> DataFrame:
    return refine.conform(kept, DIM_MOVIE)


def bridge_movie_genre(kept: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_id) pairs from the genres of the kept movie records."""
    return refine.explode_pairs(kept, "id", "genres", "id", ("movie_id", "genre_id")).select(
        F.col("movie_id").cast("int"), F.col("genre_id").cast("int")
    )


def known_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings whose movie is in ``movies`` (this run's movie dimension)."""
    return refine.keep_known(ratings, movies, "movie_id", "id")


def _newest_first():
    return [F.col("timestamp").desc(), F.col("rating").desc(), F.col("seq").asc()]


def fact_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One rating per (user, movie) of a known movie: the latest time, then the highest rating."""
    known = known_ratings(ratings, movies)
    return refine.conform(refine.latest_per_key(known, ["user_id", "movie_id"], _newest_first()), FACT_RATING)


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings whose movie is not in this run's movie dimension (repeats kept)."""
    return refine.drop_known(ratings, movies, "movie_id", "id").select(
        "seq", "user_id", "movie_id", "rating", "timestamp"
    )


def rating_key_conflicts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user, movie) keys held by two or more known ratings, and the row the fact keeps.

    One aggregation per key: the count, the distinct (rating, time) pairs and
    the maximum of (time, rating), which is exactly the fact's choice.
    """
    known = known_ratings(ratings, movies)
    grouped = known.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.col("rating"), F.col("timestamp")).alias("distinct_values"),
        F.max(F.struct("timestamp", "rating")).alias("_kept"),
    )
    return grouped.filter(F.col("records") > 1).select(
        "user_id",
        "movie_id",
        "records",
        "distinct_values",
        F.col("_kept.rating").alias("kept_rating"),
        F.col("_kept.timestamp").alias("kept_timestamp"),
    )


def duplicate_movie_report(movies: DataFrame) -> DataFrame:
    """Movie ids in two or more valid records: the kept (smallest) seq and the dropped ones."""
    grouped = movies.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("seq").alias("kept_seq"),
        F.sort_array(F.collect_list("seq")).alias("_seqs"),
        F.count_distinct("title").alias("distinct_titles"),
    )
    return grouped.filter(F.col("records") > 1).select(
        "id",
        "records",
        "kept_seq",
        F.slice("_seqs", 2, F.size("_seqs")).alias("dropped_seqs"),
        "distinct_titles",
    )


def genre_occurrences(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Every (id, name) occurrence: valid genre records and elements of all valid movie records."""
    nested = movies.select(F.inline("genres")).select("id", "name")
    return genres.select("id", "name").unionByName(nested)


def genre_name_conflicts(genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre ids spelled in two or more ways; names sorted by code point.

    Occurrences are first counted per (id, name), so the per-id step only
    sees the distinct spellings and a very common genre never builds a long list.
    """
    per_name = genre_occurrences(genres, movies).groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_name.groupBy("id").agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n").alias("occurrences"),
    )
    # Spark orders strings by their UTF-8 bytes, which is code-point order.
    return per_id.filter(F.size("names") > 1).select("id", "names", "occurrences")


def stale_rating_overwrites(fact: DataFrame, warehouse_ratings: DataFrame) -> DataFrame:
    """Warehouse ratings the load replaces with an older rating (batch time before warehouse time)."""
    # The warehouse may hold exact copies of a row; each key is reported once.
    old = warehouse_ratings.select(
        "user_id", "movie_id", F.col("rating").alias("old_rating"), F.col("timestamp").alias("old_timestamp")
    ).distinct()
    new = fact.select(
        "user_id", "movie_id", F.col("rating").alias("new_rating"), F.col("timestamp").alias("new_timestamp")
    )
    joined = old.join(new, ["user_id", "movie_id"], "inner")
    return joined.filter(F.col("new_timestamp") < F.col("old_timestamp")).select(
        "user_id", "movie_id", "old_rating", "old_timestamp", "new_rating", "new_timestamp"
    )


def recovered_ratings(movies: DataFrame, orphans: DataFrame) -> DataFrame:
    """``movies`` with the number of distinct users whose orphaned ratings name the movie."""
    waiting = orphans.groupBy(F.col("movie_id").alias("id")).agg(F.count_distinct("user_id").alias("n"))
    return movies.join(waiting, "id", "left").select(*[F.col(c) for c in movies.columns], F.coalesce("n", F.lit(0)).alias("recovered_ratings"))
