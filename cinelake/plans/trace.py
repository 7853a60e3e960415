"""What became of every fetched record on its way to the star, and which record was kept in its place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import session
from cinelake.plans.feeds import Feeds, union_all


def _narrow(checked: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """The valid records with only the given fields, and the fates of the invalid ones.

    Records are judged once: the narrow rows are kept in the checkpoint folder.
    """
    rows = checked.select("endpoint", "seq", "valid", *[F.col(f"record.{f}").alias(f) for f in fields]).checkpoint()
    lost = rows.where(~F.col("valid"))
    return rows.where("valid").drop("valid"), _fates(lost, F.lit("quarantined"), F.lit(None))


def _fates(rows: DataFrame, outcome: Column, kept_seq: Column) -> DataFrame:
    return rows.select("endpoint", "seq", outcome.alias("outcome"), kept_seq.cast("long").alias("kept_seq"))


def record_trace(feeds: Feeds) -> DataFrame:
    """One row per record of the three collections: ``endpoint``, ``seq``, ``outcome`` and ``kept_seq``.

    Outcomes: ``quarantined`` (breaks its contract), ``duplicate`` (another record of the movie
    came first), ``orphan`` (rates a movie that is not in the star), ``superseded`` (another
    rating of the same user and movie counts) and ``kept``. ``kept_seq`` names the record that
    stands for this one, null if none does.

    The kept record of a key is an aggregate that every task reduces first, joined back to the
    records; no task gathers or sorts the records of one key.
    """
    session.checkpoint_dir(feeds.movies.sparkSession)
    genres, bad_genres = _narrow(feeds.genres, [])
    movies, bad_movies = _narrow(feeds.movies, ["id"])
    ratings, bad_ratings = _narrow(feeds.ratings, ["user_id", "movie_id", "timestamp", "rating"])

    first = movies.groupBy("id").agg(F.min("seq").alias("kept"))
    own = F.col("seq") == F.col("kept")
    movie_fates = _fates(movies.join(first, "id"), F.when(own, "kept").otherwise("duplicate"), F.col("kept"))

    known = ratings.join(first.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    orphans = ratings.join(first.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")
    # The latest time, then the highest rating, then the earliest record.
    best = known.groupBy("user_id", "movie_id").agg((-F.max(F.struct("timestamp", "rating", (-F.col("seq")).alias("s")))["s"]).alias("kept"))
    rating_fates = _fates(known.join(best, ["user_id", "movie_id"]), F.when(own, "kept").otherwise("superseded"), F.col("kept"))

    return union_all(
        [
            bad_genres,
            _fates(genres, F.lit("kept"), F.col("seq")),
            bad_movies,
            movie_fates,
            bad_ratings,
            _fates(orphans, F.lit("orphan"), F.lit(None)),
            rating_fates,
        ]
    )
