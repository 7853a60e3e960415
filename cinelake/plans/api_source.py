"""The API's source tables, prepared from the two CSV exports, and the reads the API serves.

Preparation stages the movie CSV (seven used columns, typed, bad rows
dropped), builds the movie table with its parsed genre list, the genre
catalog and the deduplicated rating table, and writes all three.  A
readiness check lets a restart skip work that is already done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import jsonvalue as J
from cinelake.operators import browse
from cinelake.sinks import files

GENRE_LIST = T.ArrayType(T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]))
STAGE_COLUMNS = ["id", "original_title", "original_language", "genres", "overview", "release_date", "revenue"]
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("genres", GENRE_LIST),
        T.StructField("overview", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("revenue", T.LongType()),
    ]
)
GENRES_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)
# Column order of a movie as the API returns it.
MOVIE_COLUMNS = ["id", "title", "release_date", "original_language", "overview", "revenue", "genres"]
SOURCE_TABLES = {"movies": MOVIES_SCHEMA, "genres": GENRES_SCHEMA, "ratings": RATINGS_SCHEMA}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with a header, every field as text; quoted fields may span lines.

    Multi-line CSV files cannot be split, so each file is one task; large
    exports should arrive as several files.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def _typed(text: Column, pattern: str, target: str) -> tuple[Column, Column]:
    """(typed value, failed) for one text cell: null stays null, text must match ``pattern`` and fit ``target``."""
    value = F.when(text.rlike(pattern), text.try_cast(target))
    return value, text.isNotNull() & value.isNull()


def stage_movies(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the seven used columns, typed; drop rows with a cell that fails its type.

    Ids and revenue must be integer literals within 32 and 64 bits, release
    dates real ``yyyy-mm-dd`` dates.  Text passes unchanged.  With
    ``strict``, the first bad row raises instead (checked with one bounded
    lookup, so only a single bad row reaches the driver).
    """
    movie_id, bad_id = _typed(F.col("id"), INTEGER_LITERAL, "int")
    date, bad_date = _typed(F.col("release_date"), ISO_DATE, "date")
    revenue, bad_revenue = _typed(F.col("revenue"), INTEGER_LITERAL, "bigint")
    bad = bad_id | bad_date | bad_revenue
    typed = raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        movie_id.alias("id"),
        F.col("original_title"),
        F.col("original_language"),
        F.col("genres"),
        F.col("overview"),
        date.alias("release_date"),
        revenue.alias("revenue"),
        bad.alias("_bad"),
    )
    if strict:
        first = typed.filter("_bad").orderBy("line_no").select("line_no").limit(1).collect()
        if first:
            raise ValueError(f"CSV row at line {first[0]['line_no']} does not match its column types")
    return typed.filter(~F.col("_bad")).drop("_bad")


def parse_genre_list(text: Column) -> Column:
    """A list literal of ``{'id': int, 'name': str}`` objects to ``array<struct<id, name>>``.

    Strings may be single- or double-quoted (so names keep apostrophes);
    the JSON reader accepts single quotes.  Anything else (broken text,
    other keys, a non-integer id, a non-string name) gives null.
    """
    mark = F.xxhash64(text).cast("string")
    whole = F.concat(F.lit("["), text, F.lit(",'"), mark, F.lit("']"))
    parts = F.from_json(whole, "array<variant>", {"allowSingleQuotes": "true"})
    closed = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "string") == mark)
    entries = F.try_variant_get(F.get(parts, 0), "$", "array<variant>")

    def sound(e: Column) -> Column:
        keys = F.array_sort(F.json_object_keys(F.to_json(e))) == F.array(F.lit("id"), F.lit("name"))
        kinds = (J.kind(J.field(e, "id")) == J.INTEGER) & (J.kind(J.field(e, "name")) == J.STRING)
        return F.coalesce(keys & kinds & F.try_variant_get(e, "$.id", "int").isNotNull(), F.lit(False))

    typed = F.transform(
        entries, lambda e: F.struct(F.try_variant_get(e, "$.id", "int").alias("id"), F.try_variant_get(e, "$.name", "string").alias("name"))
    )
    return F.when(closed & F.forall(entries, sound), typed)


def source_movies(staged: DataFrame) -> DataFrame:
    return staged.select(
        "line_no",
        "id",
        F.col("original_title").alias("title"),
        "original_language",
        parse_genre_list(F.col("genres")).alias("genres"),
        "overview",
        "release_date",
        "revenue",
    )


def source_ratings(log: DataFrame) -> DataFrame:
    """Rename the id columns and keep rows repeated in all four columns once (nulls equal nulls)."""
    return log.select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("movieId").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
    ).distinct()


def genre_catalog(movies: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs over all movies' genre lists, taken from the same element."""
    return movies.select(F.inline("genres")).select("id", "name").distinct()


def unvalidated_star(movies: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    """The source tables in the place of the warehouse's, as a load without validation would find them."""
    links = movies.select(F.col("id").alias("movie_id"), F.inline("genres")).select("movie_id", F.col("id").alias("genre_id"))
    return {
        "warehouse_genres": genre_catalog(movies),
        "warehouse_movies": movies,
        "warehouse_movie_genres": links.distinct(),
        "warehouse_ratings": ratings,
    }


def movie_lookup(movies: DataFrame, movie_id: int) -> DataFrame:
    """The movie with ``movie_id`` and the smallest line number; empty when unknown."""
    hits = movies.filter(F.col("id") == F.lit(movie_id))
    return hits.orderBy("line_no").limit(1).select(*MOVIE_COLUMNS)


def lookup_in_export(raw: DataFrame, movie_id: int) -> DataFrame:
    """:func:`movie_lookup` straight from the CSV export, touching only candidate rows.

    Any integer literal of the id ends with the id's digits (a sign and
    leading zeros only come before them), so that test on the raw text is a
    safe pre-filter that Spark pushes into the scan; staging and parsing
    then run on the few candidates only.
    """
    candidates = raw.filter(F.col("id").endswith(str(abs(int(movie_id)))))
    return movie_lookup(source_movies(stage_movies(candidates)), movie_id)


RATING_ORDER = ["timestamp", "user_id", "movie_id", "rating"]


def rating_order(columns: list[str] = RATING_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def movie_ratings(ratings: DataFrame, movie_id: int, request: browse.PageRequest) -> DataFrame:
    """One page of one movie's ratings by time, then user, then rating."""
    hits = ratings.filter(F.col("movie_id") == F.lit(movie_id))
    return browse.ordered_page(hits, rating_order(["timestamp", "user_id", "rating"]), request)


def page_genres(genres: DataFrame, request: browse.PageRequest) -> DataFrame:
    return browse.ordered_page(genres, [F.col("id").asc(), F.col("name").asc()], request)


def page_movies(movies: DataFrame, request: browse.PageRequest) -> DataFrame:
    listed = movies.select("line_no", *MOVIE_COLUMNS)
    return browse.ordered_page(listed, [F.col("id").asc_nulls_last(), F.col("line_no").asc()], request)


def page_ratings(ratings: DataFrame, request: browse.PageRequest) -> DataFrame:
    return browse.ordered_page(ratings, rating_order(), request)


def readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: whether it exists and can be read, and whether it has rows."""
    rows = []
    for name, schema in SOURCE_TABLES.items():
        path = f"{root}/{name}"
        present, has_rows = False, False
        try:
            if files.exists(spark, f"{path}/_SUCCESS"):
                df = spark.read.schema(schema).parquet(path)
                has_rows = not df.isEmpty()
                present = True
        except Exception:  # an unreadable table counts as absent
            present, has_rows = False, False
        rows.append((name, present, has_rows))
    return spark.createDataFrame(rows, "table_name string, present boolean, has_rows boolean")


def is_ready(report: DataFrame) -> bool:
    r = {row["table_name"]: row for row in report.collect()}
    return all(r[n]["present"] for n in SOURCE_TABLES) and bool(r["movies"]["has_rows"])


def prepare(spark: SparkSession, root: str, movie_metadata: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Build the three source tables under ``root`` unless they are ready; return their row counts.

    A restart after a stop that left a table missing or movies empty
    rebuilds all three.  Spark's commit protocol marks each finished table
    with ``_SUCCESS``, and readiness requires that marker.
    """
    if not is_ready(readiness(spark, root)):
        movies = source_movies(stage_movies(movie_metadata))
        built = {"movies": movies, "genres": genre_catalog(movies), "ratings": source_ratings(rating_log)}
        for name, df in built.items():
            df.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_TABLES[name].fields]).write.mode("overwrite").parquet(f"{root}/{name}")
    rows = [(n, spark.read.schema(s).parquet(f"{root}/{n}").count()) for n, s in SOURCE_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
