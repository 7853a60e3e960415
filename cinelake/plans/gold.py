"""The gold warehouse of the movie star: table specs, the checked load, deletes and analytics.

The load merges each silver table into its warehouse table by key, stages
the merged versions, checks keys and constraints on all of them, and
commits all four together only when nothing is violated.  Analytics read
the merged tables, so they describe the run's own data even if its load was refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators import constraints as K
from cinelake.operators import warehouse as W
from cinelake.plans import star
from cinelake.plans.feeds import union_all

GENRES = K.TableSpec(
    name="warehouse_genres",
    schema=star.DIM_GENRE,
    key=("id",),
    unique=(("name",),),
    not_null=("id", "name"),
    max_length={"name": 20},
)
MOVIES = K.TableSpec(
    name="warehouse_movies",
    schema=star.DIM_MOVIE,
    key=("id",),
    unique=(("title", "release_date"),),
    not_null=("id", "title"),
    max_length={"title": 200, "original_language": 50},
)
MOVIE_GENRES = K.TableSpec(
    name="warehouse_movie_genres",
    schema=star.BRIDGE,
    key=("movie_id", "genre_id"),
    foreign=(K.ForeignKey("movie_id", "warehouse_movies", "id"), K.ForeignKey("genre_id", "warehouse_genres", "id")),
    not_null=("movie_id", "genre_id"),
)
RATINGS = K.TableSpec(
    name="warehouse_ratings",
    schema=star.FACT_RATING,
    key=("user_id", "movie_id"),
    foreign=(K.ForeignKey("movie_id", "warehouse_movies", "id"),),
    not_null=("user_id", "movie_id", "rating", "timestamp"),
    ranges={"rating": (0, 5)},
)
# Parents first: the order in which tables are merged and reported.
SPECS = [GENRES, MOVIES, MOVIE_GENRES, RATINGS]
BATCH_OF = {
    "warehouse_genres": "dim_genre",
    "warehouse_movies": "dim_movie",
    "warehouse_movie_genres": "bridge_movie_genre",
    "warehouse_ratings": "fact_rating",
}

LOAD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def warehouse(spark: SparkSession, root: str, initial: dict[str, str] | None = None) -> W.Warehouse:
    return W.Warehouse(spark, root, SPECS, initial)


def merged_tables(current: dict[str, DataFrame], batches: dict[str, DataFrame],
                  repeated: dict[str, bool] | None = None) -> tuple[dict[str, DataFrame], list[str]]:
    """Each warehouse table merged with its batch, and the tables whose batch repeats a key.

    A batch that repeats a key is refused: that table stays as it is.
    ``repeated`` may give the answer per table when it is already known.
    """
    out, refused = {}, []
    for spec in SPECS:
        batch = batches[BATCH_OF[spec.name]]
        dup = repeated[spec.name] if repeated is not None else (
            len(spec.key) < len(spec.columns) and W.has_duplicate_keys(batch, spec.key)
        )
        if dup:
            refused.append(spec.name)
            out[spec.name] = current[spec.name]
        else:
            out[spec.name] = W.upsert_by_key(current[spec.name], batch, spec)
    return out, refused


def check_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "primary_key_check": K.primary_key_check(tables, SPECS),
        "unique_check": K.unique_check(tables, SPECS),
        "column_constraint_check": K.column_constraint_check(tables, SPECS),
        "foreign_key_check": K.foreign_key_check(tables, SPECS),
    }


VIOLATION_COLUMNS = {
    "primary_key_check": ["duplicate_keys", "null_key_rows"],
    "unique_check": ["duplicate_groups"],
    "column_constraint_check": ["violations"],
    "foreign_key_check": ["orphan_rows"],
}


@dataclass
class LoadResult:
    report: DataFrame
    published: bool
    violations: dict[str, int]
    refused: list[str]
    staged: dict[str, str]


def load(spark: SparkSession, wh: W.Warehouse, batches: dict[str, DataFrame]) -> LoadResult:
    """Merge the silver batches into ``wh``, check everything, and publish all four tables or none.

    The merged tables are written once to a staging version and every check
    reads those files, so no check recomputes the refinement.  A rerun with
    the same batches changes nothing: the merge of a batch into a table that
    already holds it gives the same rows.
    """
    current = wh.tables()
    counts = {s.name: W.merge_counts(current[s.name], batches[BATCH_OF[s.name]], s) for s in SPECS}
    merged, refused = merged_tables(current, batches, {n: c["repeated_keys"] > 0 for n, c in counts.items()})
    staged = wh.stage(merged)
    staged_tables = {n: spark.read.parquet(p) for n, p in staged.items()}
    reports = check_reports(staged_tables)
    violations = {name: K.violation_count(df, VIOLATION_COLUMNS[name]) for name, df in reports.items()}
    ok = not refused and sum(violations.values()) == 0
    after = {n: staged_tables[n].count() for n in staged}
    if ok:
        wh.commit(staged)
    else:
        wh.report({"violations": violations, "repeated_batch_keys": refused}, K.violating_rows(staged_tables, SPECS))
    rows = []
    for spec in SPECS:
        c = counts[spec.name]
        rows.append(
            (
                spec.name,
                c["rows_before"],
                c["rows_inserted"],
                c["rows_updated"],
                after[spec.name] if ok else c["rows_before"],
                ok,
            )
        )
    return LoadResult(spark.createDataFrame(rows, LOAD_SCHEMA), ok, violations, refused, staged)


def change_feed(before: dict[str, DataFrame], batches: dict[str, DataFrame]) -> DataFrame:
    """The rows that merging ``batches`` inserts or really changes, with the names of the changed columns.

    Only batch rows can change a table, so each batch is compared with the rows of its keys.
    """
    parts = []
    for spec in SPECS:
        batch = batches[BATCH_OF[spec.name]].select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields]).alias("new")
        old = before[spec.name].withColumn("_held", F.lit(True)).alias("old")
        same_key = [F.col(f"new.{k}") == F.col(f"old.{k}") for k in spec.key]
        others = sorted(c for c in spec.columns if c not in spec.key)
        differing = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in others]
        known = F.col("_held").isNotNull()
        changed = F.array_compact(F.array(*differing)) if differing else F.array()
        rows = batch.join(old, same_key, "left").select(
            F.lit(spec.name).alias("table_name"),
            F.concat_ws(",", *[F.col(f"new.{k}").cast("string") for k in spec.key]).alias("row_key"),
            F.when(known, "update").otherwise("insert").alias("change"),
            F.when(known, changed.cast("array<string>")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
        parts.append(rows.filter((F.col("change") == "insert") | (F.size("changed_columns") > 0)))
    return union_all(parts)


def cascade_delete(tables: dict[str, DataFrame], movie_ids: DataFrame, genre_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove movies and genres with the bridge and rating rows that depend on them.

    ``movie_ids`` and ``genre_ids`` are one-column frames of keys; unknown
    keys remove nothing.  Every foreign key still holds afterwards.
    """
    bridge = W.delete_keys(W.delete_keys(tables["warehouse_movie_genres"], "movie_id", movie_ids), "genre_id", genre_ids)
    return {
        "warehouse_genres": W.delete_keys(tables["warehouse_genres"], "id", genre_ids),
        "warehouse_movies": W.delete_keys(tables["warehouse_movies"], "id", movie_ids),
        "warehouse_movie_genres": bridge,
        "warehouse_ratings": W.delete_keys(tables["warehouse_ratings"], "movie_id", movie_ids),
    }


# Analytics over the loaded star.  Means are taken over the ratings as
# doubles; sums of money stay exact decimals.


def _rating_num() -> F.Column:
    return F.col("rating").cast("double")


def movie_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated movie: its title, number of ratings, mean, minimum and maximum rating.

    Ratings are aggregated per movie before the join, so the hot movie costs
    one partial aggregate per task and the join sees one row per movie.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(_rating_num()).alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    titles = movies.select(F.col("id").alias("movie_id"), "title")
    return per_movie.join(titles, "movie_id", "left").select(
        "movie_id", "title", "ratings", "avg_rating", "min_rating", "max_rating"
    )


def _per_movie_sums(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum(_rating_num()).alias("s"))


def genre_rating_summary(genres: DataFrame, bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre (also without movies): linked movies, their ratings and the mean rating.

    Ratings are first reduced to (count, sum) per movie, then spread over the
    movie's genres, so no rating row is ever copied per genre.
    """
    links = bridge.select("movie_id", "genre_id").distinct()
    spread = links.join(_per_movie_sums(ratings), "movie_id", "left")
    per_genre = spread.groupBy("genre_id").agg(
        F.count_distinct("movie_id").alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("s").alias("_s"),
    )
    g = genres.select(F.col("id").alias("genre_id"), "name")
    out = g.join(per_genre, "genre_id", "left")
    return out.select(
        "genre_id",
        "name",
        F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.when(F.col("ratings") > 0, F.col("_s") / F.col("ratings")).alias("avg_rating"),
    )


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg(_rating_num()).alias("avg_rating"),
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(_rating_num()).alias("avg_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
    )


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``k`` best movies by mean rating among those with at least ``min_ratings`` ratings.

    Ties go to more ratings, then the smaller id.  The top-k is a per-task
    top-N followed by one merge, never a full sort.
    """
    summary = movie_rating_summary(movies, ratings).filter(F.col("ratings") >= min_ratings)
    top = summary.orderBy(F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("movie_id").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("movie_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "title", "ratings", "avg_rating")


def _per_genre(bridge: DataFrame, per_movie: DataFrame) -> DataFrame:
    """Rows about movies, repeated for each genre of the movie."""
    return per_movie.join(bridge.select("movie_id", "genre_id").distinct(), "movie_id")


def approx_distinct_raters(bridge: DataFrame, ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """Per genre with a rated movie: a HyperLogLog estimate of its distinct raters.

    Ratings are reduced to one sketch per movie, and the sketches are merged
    per genre, so no rating is copied and a hot movie costs no more than any
    other.  With 2**14 buckets the estimate lies well within 5% of the count.
    """
    sketches = ratings.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", F.lit(log_size)).alias("users"))
    return _per_genre(bridge, sketches).groupBy("genre_id").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("raters"))


def approx_rating_percentiles(bridge: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre with a rated movie: the median and 90th percentile rating.

    Ratings take few distinct values (one decimal from 0 to 5), so the
    counts per (movie, rating) are computed first, then added per genre,
    and the rating at rank ceil(q * n) is read from their running totals.
    The result is exact and the data after the first aggregation is tiny.
    """
    from pyspark.sql import Window

    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    counts = _per_genre(bridge, per_movie).groupBy("genre_id", "rating").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("genre_id").orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("genre_id")
    ranked = counts.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(total))

    def pick(q: float) -> F.Column:
        target = F.ceil(F.col("total") * F.lit(q))
        return F.min_by(F.col("rating"), F.when(F.col("cum") >= target, F.col("cum")))

    return ranked.groupBy("genre_id").agg(pick(0.5).alias("p50"), pick(0.9).alias("p90"))


def release_year_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = ratings.select(F.col("movie_id").alias("id")).distinct().withColumn("_rated", F.lit(1))
    m = movies.join(rated, "id", "left")
    return m.groupBy(F.year("release_date").cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(F.col("revenue") > 0).alias("with_revenue"),
        F.coalesce(F.sum(F.col("revenue").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_revenue"),
        F.count_if(F.col("_rated").isNotNull()).alias("rated_movies"),
    )
