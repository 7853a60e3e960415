"""The record contracts of the movie-ratings source: genres, movies and ratings.

Each contract names its REST endpoint and the lake dataset it lands in.  The
rules follow the source's published record models: ids are positive 32-bit
integers, names and titles are bounded text, release dates are HTTP dates,
ratings are exact with one decimal, and rating times are epoch numbers or
ISO-8601 text.
"""

from __future__ import annotations

from cinelake.operators.contracts import INT32_MAX, INT64_MAX, Contract, Field


def _id(name: str) -> Field:
    return Field(name, "integer", lo=1, hi=INT32_MAX)


GENRE = Contract(
    name="genres",
    endpoint="/genres",
    fields=(
        _id("id"),
        Field("name", "text", min_len=1, max_len=20),
    ),
)

MOVIE = Contract(
    name="movies",
    endpoint="/movies",
    fields=(
        _id("id"),
        Field("title", "text", min_len=1, max_len=200),
        Field("release_date", "http_date", required=False),
        Field("original_language", "text", required=False, max_len=50),
        Field("overview", "text", required=False),
        Field("revenue", "integer", required=False, lo=0, hi=INT64_MAX),
        Field("genres", "records", element=GENRE),
    ),
)

# The source also writes release dates as plain ISO dates; records refused for that alone are sound.
MOVIE_WITH_ISO_DATES = MOVIE.corrected("release_date", iso=True)

RATING = Contract(
    name="ratings",
    endpoint="/ratings",
    fields=(
        _id("user_id"),
        _id("movie_id"),
        Field("rating", "decimal", lo=0, hi=5, scale=1, precision=2),
        Field("timestamp", "datetime"),
    ),
)

CONTRACTS = {c.name: c for c in (GENRE, MOVIE, RATING)}

# Source table holding each collection as fetched, by dataset name.
FEED_TABLES = {"genres": "genre_feed", "movies": "movie_feed", "ratings": "rating_feed"}
