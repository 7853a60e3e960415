"""One catalogue of all known movies, merged from sources that each know only part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators import refine

FIELDS = ["title", "release_date", "original_language", "overview", "revenue"]


def _genre_ids():
    return F.transform("genres", lambda g: g["id"]).alias("genre_ids")


def movie_catalogue(kept: DataFrame, movies: DataFrame, movie_genres: DataFrame, exported: DataFrame) -> DataFrame:
    """All movies of the API (``kept``, genres included), the warehouse and the CSV export, in this order.

    Each field comes from the first source that has a value for it; only null is a gap.
    ``filled`` names the fields that the first source holding the movie lacks and a later one
    has. ``genre_ids`` joins the genres of all sources. The CSV row with the smallest
    ``line_no`` speaks for its id. Null ids and ids below 1 are left out.
    """
    first_lines = refine.first_per_key(exported.where("id >= 1"), ["id"], [F.col("line_no").asc()])
    links = movie_genres.groupBy(F.col("movie_id").alias("id")).agg(F.collect_set("genre_id").alias("genre_ids"))
    none = F.lit(None)
    parts = [
        kept.select(F.lit(0).alias("source"), "id", *FIELDS, _genre_ids()),
        movies.select(F.lit(1).alias("source"), "id", *FIELDS, none.cast("array<int>").alias("genre_ids")),
        first_lines.select(F.lit(2).alias("source"), "id", *FIELDS, _genre_ids()),
        links.select(none.cast("int").alias("source"), "id", *[none.alias(c) for c in FIELDS], "genre_ids"),  # links alone make no movie
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    found = rows.where("id >= 1").groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.min("source").alias("source"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_list("genre_ids"))))).alias("genre_ids"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("source", c))).alias(f"first_{c}") for c in FIELDS],
    )
    later = [F.when(F.col(f"first_{c}.source") > F.col("source"), c) for c in sorted(FIELDS)]
    return found.where(F.col("source").isNotNull()).select(
        "id", *[F.col(f"first_{c}.{c}").alias(c) for c in FIELDS], "genre_ids", F.array_compact(F.array(*later)).alias("filled")
    )
