"""Where records end up: the trace to the star, rows that would stop a load, and records judged again."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from cinelake import session
from cinelake.operators import constraints as K
from cinelake.plans import api_source, feeds, gold, ingest, queries, run, star, trace
from cinelake.plans.records import MOVIE, MOVIE_WITH_ISO_DATES
from cinelake.sinks import files


@pytest.fixture(scope="module")
def made_feeds(spark):
    """Made-up records of the three collections, several of them faulty or repeated."""

    def feed(bodies):
        return spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], "seq bigint, fetched_at timestamp, body string").repartition(3)

    def movie(i, date='"Tue, 14 Mar 2006 00:00:00 GMT"', title="T", genres="[]"):
        return f'{{"id": {i}, "title": "{title}", "release_date": {date}, "genres": {genres}}}'

    def rating(user, movie, value, time):
        return f'{{"user_id": {user}, "movie_id": {movie}, "rating": {value}, "timestamp": {time}}}'

    genres = feed(['{"id": 1, "name": "Noir"}', '{"id": 1, "name": "Noir"}', "{"])
    movies = feed([movie(0), movie(5), movie(6, '"2006-03-14"'), movie(5, title="U"), movie(5), movie(7, '"2006-02-30"'), movie(8, '"2006-03-14"', title=""), movie(6, '"1999-12-31"')])
    ratings = feed([rating(1, 5, 3, 100), rating(1, 5, 4, 100), rating(1, 5, 4, 100), rating(1, 5, 5, 50), rating(1, 6, 3, 9), rating(2, 6, 1, 9), rating(2, 6, 1, 9), rating(2, 5, 9, 9), "[]"])
    return genres, movies, ratings


def test_trace_names_the_record_that_counts(spark, made_feeds):
    checked = feeds.Feeds(*[star.validated(f, c) for f, c in zip(made_feeds, (feeds.GENRE, feeds.MOVIE, feeds.RATING))])
    found = sorted((r["endpoint"], r["seq"], r["outcome"], r["kept_seq"]) for r in trace.record_trace(checked).collect())
    bad, orphan = ("quarantined", None), ("orphan", None)
    expected = {
        "/genres": [("kept", 0), ("kept", 1), bad],
        "/movies": [bad, ("kept", 1), bad, ("duplicate", 1), ("duplicate", 1), bad, bad, bad],
        "/ratings": [("superseded", 1), ("kept", 1), ("superseded", 1), ("superseded", 1), orphan, orphan, orphan, bad, bad],
    }
    assert found == [(e, i, *fate) for e, fates in expected.items() for i, fate in enumerate(fates)]


def test_trace_covers_the_feeds_and_keeps_the_star(spark, sf001):
    rows = queries.record_trace(spark, sf001).collect()
    assert len({(r["endpoint"], r["seq"]) for r in rows}) == len(rows)
    total = Counter(r["endpoint"] for r in rows)
    kept = Counter(r["endpoint"] for r in rows if r["outcome"] == "kept")
    for endpoint, table, built in (("/genres", "genre_feed", "dim_genre"), ("/movies", "movie_feed", "dim_movie"), ("/ratings", "rating_feed", "fact_rating")):
        assert total[endpoint] == spark.read.parquet(f"{sf001}/{table}.parquet").count()
        assert kept[endpoint] == getattr(queries, built)(spark, sf001).count()


def test_every_rule_lists_its_rows(spark):
    movies = spark.createDataFrame(
        [(1, "A", dt.date(2000, 1, 1), "en", [(1, "Noir"), (2, "x" * 21)]), (1, "A", dt.date(2000, 1, 1), "en", None), (None, None, None, "e" * 51, [(1, "Noir")]), (2, "A", dt.date(2000, 1, 1), None, [(3, "Noir")]), (3, "t" * 201, None, None, [])],
        "id int, title string, release_date date, original_language string, genres array<struct<id:int,name:string>>",
    )
    ratings = spark.createDataFrame([(1, 1, 4.0, 9), (1, 1, float("nan"), 9), (2, 9, 5.5, None), (None, 1, None, 1), (None, 1, 1.0, 1)], "user_id long, movie_id long, rating double, timestamp long")
    tables = api_source.unvalidated_star(movies, ratings)
    found = {tuple(r)[:4]: r["rows"] for r in K.violating_rows(tables, gold.SPECS).collect()}
    g, m, b, r = (s.name for s in gold.SPECS)
    assert found == {
        (g, "max_length", "name", "2"): 1,
        (g, "unique", "name", "1"): 1,
        (g, "unique", "name", "3"): 1,
        (m, "not_null", "id", "null"): 1,
        (m, "not_null", "title", "null"): 1,
        (m, "max_length", "title", "3"): 1,
        (m, "max_length", "original_language", "null"): 1,
        (m, "primary_key", "id", "1"): 2,
        (m, "unique", "title,release_date", "1"): 2,
        (m, "unique", "title,release_date", "2"): 1,
        (b, "not_null", "movie_id", "null,1"): 1,
        (r, "range", "rating", "1,1"): 1,
        (r, "range", "rating", "2,9"): 1,
        (r, "not_null", "timestamp", "2,9"): 1,
        (r, "not_null", "user_id", "null,1"): 2,
        (r, "not_null", "rating", "null,1"): 1,
        (r, "foreign_key", "movie_id", "2,9"): 1,
        (r, "primary_key", "user_id,movie_id", "1,1"): 2,
    }


def test_listed_rows_add_up_to_the_checks(spark, sf001):
    tables = api_source.unvalidated_star(queries.source_movies(spark, sf001), queries.source_ratings(spark, sf001))
    total, keys = Counter(), Counter()
    for r in queries.load_violation_report(spark, sf001).collect():
        total[r["table_name"], r["rule"], r["columns"]] += r["rows"]
        keys[r["table_name"], r["rule"], r["columns"]] += 1
    reports = {name: df.collect() for name, df in gold.check_reports(tables).items()}
    for r in reports["column_constraint_check"]:
        assert total[r["table_name"], r["rule"], r["column_name"]] == r["violations"]
    for r in reports["foreign_key_check"]:
        assert total[r["child_table"], "foreign_key", r["child_column"]] == r["orphan_rows"]
    for r in reports["unique_check"]:
        assert total[r["table_name"], "unique", r["columns"]] == r["rows_involved"]
    for r in reports["primary_key_check"]:
        assert keys[r["table_name"], "primary_key", r["key_columns"]] == r["duplicate_keys"]


def test_replay_rescues_only_what_the_correction_mends(spark, made_feeds, tmp_path):
    ws = run.open_workspace(spark, str(tmp_path), None)
    first, second = run.new_run(), run.new_run()
    ingest.ingest(spark, made_feeds[1], MOVIE, ws.lake, first)
    before = {p: files.read_text(spark, p) for p, _ in files.list_files(spark, ws.lake.manifest_dir("movies", first)) if p.endswith(".json")}
    parts = files.list_files(spark, ws.lake.snapshot("bronze", "movies", first))
    result = ingest.replay_quarantine(spark, ws.lake, MOVIE_WITH_ISO_DATES, first, second)
    rescued = ingest.read_bronze(spark, ws.lake, MOVIE_WITH_ISO_DATES, second)
    assert sorted((r["seq"], r["id"], r["release_date"]) for r in rescued.collect()) == [(2, 6, dt.date(2006, 3, 14)), (7, 6, dt.date(1999, 12, 31))]
    assert (result.records_valid, result.records_invalid, result.status) == (2, 3, "partial")
    assert sorted(r["seq"] for r in ingest.read_quarantine(spark, ws.lake, MOVIE, second).collect()) == [0, 5, 6]
    assert parts == files.list_files(spark, ws.lake.snapshot("bronze", "movies", first))
    assert before == {p: files.read_text(spark, p) for p in before}
    orphans = spark.createDataFrame([(1, 6), (1, 6), (2, 6), (2, 9)], "user_id int, movie_id int")
    assert [r["recovered_ratings"] for r in star.recovered_ratings(rescued, orphans).collect()] == [2, 2]


def test_replayed_records_match_the_feed(spark, sf001):
    from pyspark.sql import functions as F

    session.prepare(spark)
    feed = spark.read.parquet(f"{sf001}/movie_feed.parquet")
    strict = {r["seq"] for r in star.valid_rows(star.validated(feed, MOVIE)).select("seq").collect()}
    loose = star.valid_rows(star.validated(feed, MOVIE_WITH_ISO_DATES)).filter(~F.col("seq").isin(list(strict)))
    rescued = queries.quarantine_replay(spark, sf001)
    assert sorted(map(str, rescued.drop("recovered_ratings").collect())) == sorted(map(str, loose.select(*rescued.columns[:-1]).collect()))
