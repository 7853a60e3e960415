"""Builders, checks and landed files on made-up rows whose results can be read off."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake import session
from cinelake.plans import gold, ingest, run, star
from cinelake.plans.records import GENRE
from cinelake.sinks import lake as L

NOON = dt.datetime(2020, 1, 1, 12)
RATINGS = "seq bigint, user_id int, movie_id int, rating decimal(2,1), timestamp timestamp_ntz"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_column_rules_count_breaking_rows(spark):
    tables = {
        "warehouse_genres": spark.createDataFrame([(1, "é" * 20), (2, "x" * 21), (None, None)], star.DIM_GENRE),
        "warehouse_movies": spark.createDataFrame([(1, "t" * 201, None, "l" * 51, None, None), (2, None, None, None, None, None)], star.DIM_MOVIE),
        "warehouse_movie_genres": spark.createDataFrame([(1, None), (None, None)], star.BRIDGE),
        "warehouse_ratings": spark.createDataFrame([(1, 1, Decimal("5.1"), NOON), (1, 2, Decimal("-0.1"), None), (None, 3, None, NOON), (1, 4, Decimal("5.0"), NOON)], star.FACT_RATING),
    }
    found = {(r["table_name"][10:], r["column_name"], r["rule"]): r["violations"] for r in gold.check_reports(tables)["column_constraint_check"].collect()}
    assert found == {
        ("genres", "id", "not_null"): 1, ("genres", "name", "not_null"): 1, ("genres", "name", "max_length"): 1,
        ("movies", "id", "not_null"): 0, ("movies", "title", "not_null"): 1, ("movies", "title", "max_length"): 1, ("movies", "original_language", "max_length"): 1,
        ("movie_genres", "movie_id", "not_null"): 1, ("movie_genres", "genre_id", "not_null"): 2,
        ("ratings", "user_id", "not_null"): 1, ("ratings", "movie_id", "not_null"): 0, ("ratings", "rating", "not_null"): 1, ("ratings", "timestamp", "not_null"): 1,
        ("ratings", "rating", "range"): 2,
    }


def test_ratings_without_a_movie_and_older_than_the_warehouse(spark):
    earlier = NOON - dt.timedelta(days=1)
    ratings = spark.createDataFrame([(1, 1, 7, Decimal("4.0"), earlier), (2, 1, 8, Decimal("3.0"), NOON), (3, 2, 8, Decimal("3.0"), NOON)], RATINGS)
    movies = spark.createDataFrame([(7,)], "id int")
    assert [r[0] for r in _rows(star.orphan_ratings(ratings, movies))] == [2, 3]
    held = spark.createDataFrame([(1, 7, Decimal("2.0"), NOON), (1, 8, Decimal("1.0"), NOON)], star.FACT_RATING)
    assert _rows(star.stale_rating_overwrites(ratings, held)) == [(1, 7, Decimal("2.0"), NOON, Decimal("4.0"), earlier)]


FEED = "seq bigint, fetched_at timestamp, body string"


def test_landed_lines_and_errors(spark):
    ws, current = run.open_workspace(spark, session.workspace(spark, "lines"), None), run.new_run()
    bodies = ['{"name": "Noir é", "id": 3, "slug": 1}', '{"id": 12.5, "name": "x"}', "{broken", '{"id": 4, "name": "War"}', '{"name": 5}']
    feed = spark.createDataFrame([(k, NOON, b) for k, b in enumerate(bodies)], FEED)
    landed = ingest.ingest(spark, feed, GENRE, ws.lake, current)
    assert (landed.status, landed.records_valid, landed.records_invalid, landed.unexpected_fields) == ("partial", 2, 3, ["slug"])
    assert sorted(r[0] for r in spark.read.text(landed.bronze).collect()) == ['{"seq":0,"id":3,"name":"Noir é"}', '{"seq":3,"id":4,"name":"War"}']
    lines = {r["seq"]: r for r in (json.loads(r[0]) for r in spark.read.text(landed.quarantine).collect())}
    assert {k: r["record"] for k, r in lines.items()} == {k: bodies[k] for k in (1, 2, 4)}
    errors = {r["seq"]: sorted(e["field"] or "" for e in r["validation_errors"]) for r in ingest.read_quarantine(spark, ws.lake, GENRE, current).collect()}
    assert (errors[1], errors[4]) == (["id"], ["id", "name"]) and len(errors[2]) == 1
    summary = star.validation_error_summary(star.error_rows(star.validated(feed, GENRE)))
    assert sum(r["records"] for r in summary.collect()) == sum(map(len, errors.values()))


def test_an_aborted_ingest_leaves_a_failed_manifest(spark):
    ws, current = run.open_workspace(spark, session.workspace(spark, "aborted"), None), run.new_run()
    feed = spark.createDataFrame([(1, NOON, "{}")], FEED).withColumn("body", F.when(F.col("seq") == 1, F.raise_error(F.lit("made up for the test"))).otherwise("{}"))
    with pytest.raises(Exception, match="made up"):
        ingest.ingest(spark, feed, GENRE, ws.lake, current)
    assert [r["status"] for r in L.read_manifests(spark, ws.lake).collect()] == ["failed"]
    assert not L.usable_snapshot(spark, ws.lake, "genres", current)
