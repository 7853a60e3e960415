"""A warehouse built from the CSV exports alone: what is quarantined, built and loaded, and when nothing is."""

from __future__ import annotations

import json

from cinelake.plans import csv_build, gold, queries

MOVIES = "line_no long, id string, original_title string, original_language string, genres string, overview string, release_date string, revenue string"
RATINGS = "userId long, movieId long, rating double, timestamp long"
NOIR = "[{'id': 1, 'name': 'Noir'}]"


def _build(spark, root, movies, ratings):
    found = csv_build.build(spark, str(root), spark.createDataFrame(movies, MOVIES), spark.createDataFrame(ratings, RATINGS))
    return {r["table_name"]: tuple(r)[1:] for r in found.collect()}


def test_rows_follow_the_contracts(spark, tmp_path):
    movies = [
        (1, "5", "A", "en", NOIR, "o", "1931-02-03", "7"),
        (2, "5", "B", "en", "[{'id': 2, 'name': 'War'}]", None, None, None),
        (3, "6", None, "en", NOIR, None, None, None),
        (4, "7", "C", None, None, None, None, None),
        (5, "8", "D", None, "[]", None, "0031-12-30", "-1"),
        (6, "9", "E", None, "[{'id': 3, 'name': 'A name beyond twenty letters'}]", None, None, None),
        (7, "10", "F", None, "[]", None, "0031-12-30", None),
        (8, "x", "not staged", None, "[]", None, None, None),
    ]
    ratings = [(1, 5, 4.5, 100), (1, 5, 4.5, 100), (1, 5, 3.0, 200), (2, 6, 4.0, 1), (2, 10, float("nan"), 1), (2, 10, 4.55, 1), (2, 10, 5.0, None), (3, 10, 0.0, 0)]
    assert _build(spark, tmp_path, movies, ratings) == {
        "dim_genre": (3, 1, 2, 2),
        "dim_movie": (7, 4, 2, 2),
        "bridge_movie_genre": (None, None, 1, 1),
        "fact_rating": (7, 3, 2, 2),
    }
    loaded = gold.warehouse(spark, str(tmp_path / "gold")).tables()
    assert sorted((r["id"], str(r["release_date"]), r["revenue"]) for r in loaded["warehouse_movies"].collect()) == [(5, "1931-02-03", 7), (10, "0031-12-30", None)]
    assert sorted((r["user_id"], r["movie_id"], float(r["rating"])) for r in loaded["warehouse_ratings"].collect()) == [(1, 5, 3.0), (3, 10, 0.0)]


def test_nothing_is_loaded_when_a_check_fails(spark, tmp_path):
    movies = [(1, "5", "A", None, "[]", None, "1931-02-03", None), (2, "6", "A", None, "[]", None, "1931-02-03", None)]
    found = _build(spark, tmp_path, movies, [(1, 5, 4.0, 1)])
    assert found["dim_movie"] == (2, 0, 2, 0) and found["fact_rating"] == (1, 0, 1, 0)
    (report,) = (tmp_path / "gold" / "_refused").glob("[!.]*.json")
    assert json.loads(report.read_text())["violations"]["unique_check"] == 1
    rows = spark.read.parquet(str(report).replace(".json", "-rows"))
    assert sorted((r["rule"], r["row_key"]) for r in rows.collect()) == [("unique", "5"), ("unique", "6")]


def test_exports_fill_the_warehouse(spark, tiny):
    first, second = (sorted(map(tuple, queries.csv_warehouse_build(spark, tiny).collect()), key=str) for _ in range(2))
    assert first == second
    sources = {"dim_genre": queries.genre_catalog, "dim_movie": queries.source_movies, "fact_rating": queries.source_ratings}
    for table, rows, quarantined, built, loaded in first:
        assert loaded in (0, built)
        if table in sources:
            assert rows == sources[table](spark, tiny).count() and built <= rows - quarantined
