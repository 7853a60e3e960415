"""The star and its analytics against brute-force versions computed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cinelake.plans import feeds, gold, star


@pytest.fixture(scope="module")
def parts(spark, tiny):
    f = feeds.load(spark, tiny)
    movies = f.valid("movies")
    ratings = f.valid("ratings")
    return {
        "movies": [r.asDict(recursive=True) for r in movies.collect()],
        "ratings": [r.asDict() for r in ratings.collect()],
        "movies_df": movies,
        "ratings_df": ratings,
    }


def test_dim_movie_and_fact(parts):
    first = {}
    for m in sorted(parts["movies"], key=lambda m: m["seq"]):
        first.setdefault(m["id"], m)
    dim = star.dim_movie(star.kept_movies(parts["movies_df"]))
    assert {r["id"]: r["title"] for r in dim.collect()} == {k: v["title"] for k, v in first.items()}

    best = {}
    for r in parts["ratings"]:
        if r["movie_id"] not in first:
            continue
        k = (r["user_id"], r["movie_id"])
        if k not in best or (r["timestamp"], r["rating"]) > (best[k]["timestamp"], best[k]["rating"]):
            best[k] = r
    fact = star.fact_rating(parts["ratings_df"], dim).collect()
    assert {(r["user_id"], r["movie_id"]): (r["rating"], r["timestamp"]) for r in fact} == {
        k: (v["rating"], v["timestamp"]) for k, v in best.items()
    }

    bridge = {tuple(r) for r in star.bridge_movie_genre(star.kept_movies(parts["movies_df"])).collect()}
    assert bridge == {(m["id"], g["id"]) for m in first.values() for g in m["genres"]}


def _tables(spark, parts):
    kept = star.kept_movies(parts["movies_df"])
    dim = star.dim_movie(kept)
    return dim, star.bridge_movie_genre(kept), star.fact_rating(parts["ratings_df"], dim)


def test_genre_analytics(spark, parts):
    dim, bridge, fact = _tables(spark, parts)
    links = defaultdict(set)
    for m, g in bridge.collect():
        links[g].add(m)
    by_movie = defaultdict(list)
    users = defaultdict(set)
    for r in fact.collect():
        by_movie[r["movie_id"]].append(r["rating"])
    for r in fact.collect():
        users[r["movie_id"]].add(r["user_id"])

    pct = {r["genre_id"]: (r["p50"], r["p90"]) for r in gold.approx_rating_percentiles(bridge, fact).collect()}
    raters = {r["genre_id"]: r["raters"] for r in gold.approx_distinct_raters(bridge, fact).collect()}
    for g, movies in links.items():
        values = sorted(v for m in movies for v in by_movie.get(m, []))
        if not values:
            assert g not in pct
            continue
        n = len(values)
        assert pct[g] == (values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1])
        exact = len(set().union(*[users.get(m, set()) for m in movies]))
        assert abs(raters[g] - exact) <= 0.05 * exact

    genres = spark.createDataFrame([(g, f"g{g}") for g in links] + [(999, "empty")], "id int, name string")
    summary = {r["genre_id"]: r for r in gold.genre_rating_summary(genres, bridge, fact).collect()}
    assert summary[999]["movies"] == 0 and summary[999]["avg_rating"] is None
    for g, movies in links.items():
        values = [float(v) for m in movies for v in by_movie.get(m, [])]
        assert summary[g]["movies"] == len(movies)
        assert summary[g]["ratings"] == len(values)
        if values:
            assert summary[g]["avg_rating"] == pytest.approx(sum(values) / len(values))


def test_top_rated_order(spark, parts):
    dim, _, fact = _tables(spark, parts)
    by_movie = defaultdict(list)
    for r in fact.collect():
        by_movie[r["movie_id"]].append(float(r["rating"]))
    ranked = sorted(
        ((sum(v) / len(v), len(v), m) for m, v in by_movie.items() if len(v) >= 3),
        key=lambda t: (-t[0], -t[1], t[2]),
    )[:10]
    got = gold.top_rated_movies(dim, fact, k=10, min_ratings=3).orderBy("rank").collect()
    assert [r["movie_id"] for r in got] == [m for _, _, m in ranked]
    assert [r["rank"] for r in got] == list(range(1, len(ranked) + 1))
