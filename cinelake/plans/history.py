"""The history of ratings: what each user thought of each movie, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import session
from cinelake.operators.constraints import TableSpec
from cinelake.operators.warehouse import Warehouse

PAIR = ["user_id", "movie_id"]
HISTORY = TableSpec(
    name="rating_history",
    schema=T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("movie_id", T.IntegerType()),
            T.StructField("rating", T.DecimalType(2, 1)),
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    ),
    key=("user_id", "movie_id", "valid_from"),
)


def open_history(spark: SparkSession, root: str) -> Warehouse:
    """The history table under ``root``; empty until ratings are first added."""
    return Warehouse(spark, root, [HISTORY])


def spans(given: DataFrame) -> DataFrame:
    """Ratings as given (``user_id``, ``movie_id``, ``rating``, ``valid_from``) with the time until which each held.

    Of several ratings given at one time the highest counts. The latest is current and has no end.
    """
    once = given.groupBy(*PAIR, "valid_from").agg(F.max("rating").alias("rating"))
    after = F.lead("valid_from").over(Window.partitionBy(*PAIR).orderBy("valid_from"))
    return once.withColumn("valid_to", after).withColumn("is_current", F.col("valid_to").isNull()).select(HISTORY.columns)


def add_ratings(history: Warehouse, ratings: DataFrame) -> int:
    """Add ``ratings`` (``user_id``, ``movie_id``, ``rating``, ``timestamp``) to the history; returns its new version.

    Ratings take their place in time whenever they arrive, and adding them again changes
    nothing. Only users and movies with new ratings are worked out anew; all other rows are copied.
    """
    given = ratings.select(*PAIR, "rating", F.col("timestamp").alias("valid_from"))
    if not history.version():
        return history.publish({HISTORY.name: spans(given)})
    session.checkpoint_dir(history.spark)
    given = given.checkpoint()  # read three times below
    held, touched = history.table(HISTORY.name), given.select(*PAIR).distinct()
    again = held.join(touched, PAIR, "left_semi").select(given.columns).unionByName(given)
    return history.publish({HISTORY.name: held.join(touched, PAIR, "left_anti").unionByName(spans(again))})


def scores_at(history: DataFrame, day) -> DataFrame:
    """``(movie_id, ratings, avg_rating)`` as they stood at a past time."""
    then = F.lit(day).cast("timestamp_ntz")
    held = history.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    return held.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").cast("double").alias("avg_rating"))
