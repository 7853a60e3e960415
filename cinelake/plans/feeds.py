"""The validated collections of one input folder, shared by the star and report jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cinelake import session
from cinelake.plans import star
from cinelake.plans.records import FEED_TABLES, GENRE, MOVIE, RATING
from cinelake.sources.tables import read_table, spread


@dataclass
class Feeds:
    """Validated genre, movie and rating collections (lazy DataFrames)."""

    genres: DataFrame
    movies: DataFrame
    ratings: DataFrame

    @property
    def all(self) -> list[DataFrame]:
        return [self.genres, self.movies, self.ratings]

    def valid(self, name: str) -> DataFrame:
        return star.valid_rows(getattr(self, name))


def load(spark: SparkSession, folder: str) -> Feeds:
    """Read the three raw collections from ``folder`` and validate them."""
    session.prepare(spark)
    return Feeds(
        genres=star.validated(read_table(spark, folder, FEED_TABLES["genres"]), GENRE),
        movies=star.validated(spread(read_table(spark, folder, FEED_TABLES["movies"])), MOVIE),
        ratings=star.validated(spread(read_table(spark, folder, FEED_TABLES["ratings"])), RATING),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
