"""The rating history and the movie catalogue against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from cinelake.plans import catalogue, history

RATING = "user_id int, movie_id int, rating decimal(2,1), timestamp timestamp_ntz"


def expected_history(rows):
    best, out = {}, []
    for user, movie, rating, at in rows:
        best[user, movie, at] = max(rating, best.get((user, movie, at), rating))
    times = defaultdict(list)
    for user, movie, at in sorted(best):
        times[user, movie].append(at)
    for (user, movie), own in times.items():
        for at, end in zip(own, [*own[1:], None]):
            out.append((user, movie, best[user, movie, at], at, end, end is None))
    return sorted(out, key=lambda r: (r[0], r[1], r[3]))


def test_history_grows_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    day = dt.datetime(2020, 1, 1)
    rows = [(rng.randrange(6), rng.randrange(4), Decimal(rng.randrange(11)) / 2, day + dt.timedelta(days=rng.randrange(9))) for _ in range(150)]
    rows += [(9, 9, Decimal("1.0"), day)] * 3
    table = history.open_history(spark, str(tmp_path / "history"))
    assert table.table("rating_history").collect() == []
    loads = [rows[:50], rows[50:90], rows[:70], rows[90:], []]
    for k, load in enumerate(loads):
        history.add_ratings(table, spark.createDataFrame(load, RATING))
        so_far = [r for own in loads[: k + 1] for r in own]
        found = [tuple(r) for r in table.table("rating_history").orderBy("user_id", "movie_id", "valid_from").collect()]
        assert found == expected_history(so_far)

    then = day + dt.timedelta(days=4)
    held = defaultdict(list)
    for _, movie, rating, start, end, _ in expected_history(rows):
        if start <= then and (end is None or end > then):
            held[movie].append(float(rating))
    scores = {r.movie_id: (r.ratings, round(r.avg_rating, 4)) for r in history.scores_at(table.table("rating_history"), then).collect()}
    assert scores == {m: (len(v), round(sum(v) / len(v), 4)) for m, v in held.items()}


def test_catalogue_fills_gaps_in_order(spark):
    genres = "genres array<struct<id int, name string>>"
    fields = "title string, release_date date, original_language string, overview string, revenue bigint"
    d = dt.date(2001, 2, 3)
    kept = spark.createDataFrame(
        [(1, "A", None, "", None, 0, [(3, "x"), (1, "y")]), (2, "B", d, "en", "b", 5, []), (0, "no", d, "en", "b", 5, [])], f"id int, {fields}, {genres}"
    )
    movies = spark.createDataFrame([(1, "A2", None, "fr", None, 7), (3, "C", None, None, "c", None)], f"id bigint, {fields}")
    links = spark.createDataFrame([(1, 2), (1, 3), (3, 8), (77, 8)], "movie_id int, genre_id int")
    exported = spark.createDataFrame(
        [(5, 1, "late", d, "de", "late", 1, [(99, "z")]), (4, 1, "A3", d, "de", "text", 1, None), (6, 3, None, d, None, None, 9, [(8, "q"), (4, "p"), (4, "P")]),
         (7, 4, None, None, None, None, None, None), (8, None, "none", d, "de", "x", 1, None), (9, -1, "none", d, "de", "x", 1, None)],
        f"line_no bigint, id int, {fields}, {genres}",
    )
    found = [tuple(r) for r in catalogue.movie_catalogue(kept, movies, links, exported).orderBy("id").collect()]
    assert found == [
        (1, "A", d, "", "text", 0, [1, 2, 3], ["overview", "release_date"]),
        (2, "B", d, "en", "b", 5, [], []),
        (3, "C", d, None, "c", 9, [4, 8], ["release_date", "revenue"]),
        (4, None, None, None, None, None, [], []),
    ]
