"""Record validation on hand-made records, including the awkward cases of a dirty feed.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinelake.operators import contracts as C
from cinelake.plans.records import GENRE, MOVIE, RATING


def _check(spark, contract, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq bigint, body string")
    out = C.validate(df, contract).orderBy("seq").collect()
    return [(r["valid"], sorted((e["field"], e["code"]) for e in r["errors"]), r["record"]) for r in out]


GENRE_CASES = [
    ('{"id": 7, "name": "Noir"}', []),
    ('{"id": 7.0, "name": "Noir"}', []),
    ('{"id": "7", "name": "Noir"}', []),
    ('{"id": 12.5, "name": "Half"}', [("id", "type")]),
    ('{"id": "x", "name": "Letters"}', [("id", "type")]),
    ('{"id": true, "name": "Bool"}', [("id", "type")]),
    ('{"id": 0, "name": "Zero"}', [("id", "range")]),
    ('{"id": 3000000000, "name": "Big"}', [("id", "range")]),
    ('{"name": "No id"}', [("id", "missing")]),
    ('{"id": null, "name": "Null id"}', [("id", "null")]),
    ('{"id": 5, "name": 5}', [("name", "type")]),
    ('{"id": 5, "name": ""}', [("name", "length")]),
    ('{"id": 5, "name": "Twenty-one characters"}', [("name", "length")]),
    ('{"id": 5, "name": "Ñoño"}', []),
    ('{"id": 5, "name": "A", "name": "B"}', [("_record", "malformed_json")]),
    ('{"id": 5, "name": "Trunc', [("_record", "malformed_json")]),
    ('["id", 5]', [("_record", "malformed_json")]),
    ('{"id": 5, "name": "Extra", "slug": "x"}', []),
    ('{}', [("id", "missing"), ("name", "missing")]),
    ('{"id": 7, "name": "a"} garbage', [("_record", "malformed_json")]),
    ('{"id": 7, "name": "a"} {"id": 8, "name": "b"}', [("_record", "malformed_json")]),
    ('{"id": 7, "name": "a"}, 5', [("_record", "malformed_json")]),
    ('{"id": 7, "name": "a"}]', [("_record", "malformed_json")]),
    (' {"id": 7, "name": "a"}\n', []),
    ('{"id": "7\\n", "name": "a"}', [("id", "type")]),
    ('{"id": 1e20, "name": "a"}', [("id", "range")]),
    ('{"id": ' + "9" * 45 + ', "name": "a"}', [("id", "range")]),
]


def test_genre_rules(spark):
    got = _check(spark, GENRE, [b for b, _ in GENRE_CASES])
    for (body, expected), (valid, errors, _) in zip(GENRE_CASES, got):
        assert errors == sorted(expected), body
        assert valid == (not expected), body


RATING_CASES = [
    ('{"user_id": 1, "movie_id": 2, "rating": 4.5, "timestamp": 820579667}', []),
    ('{"user_id": 1, "movie_id": 2, "rating": "4.5", "timestamp": 820579667}', []),
    ('{"user_id": 1, "movie_id": 2, "rating": 4.50, "timestamp": 820579667}', []),
    ('{"user_id": 1, "movie_id": 2, "rating": 4.55, "timestamp": 820579667}', [("rating", "scale")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 5.5, "timestamp": 820579667}', [("rating", "range")]),
    ('{"user_id": 1, "movie_id": 2, "rating": -0.5, "timestamp": 820579667}', [("rating", "range")]),
    ('{"user_id": 1, "movie_id": 2, "rating": "good", "timestamp": 820579667}', [("rating", "type")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.0, "timestamp": "yesterday"}', [("timestamp", "format")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.0, "timestamp": true}', [("timestamp", "type")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.0}', [("timestamp", "missing")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.0, "timestamp": "1996-01-19T03:04:32-01:00"}', []),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.0, "timestamp": 1700000000123}', []),
    ('{"user_id": 1, "movie_id": 2, "rating": 0.30000000000000004, "timestamp": 820579667}', [("rating", "scale")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 3.3000000000000003, "timestamp": 820579667}', [("rating", "scale")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 1e-30, "timestamp": 820579667}', [("rating", "scale")]),
    ('{"user_id": 1, "movie_id": 2, "rating": "5.00000000000000000001", "timestamp": 820579667}', [("rating", "range")]),
    ('{"user_id": 1, "movie_id": 2, "rating": "4.5\\n", "timestamp": 820579667}', [("rating", "type")]),
    ('{"user_id": 1, "movie_id": 2, "rating": 4.5, "timestamp": 1000000000.0}', [("timestamp", "type")]),
]


def test_rating_rules_and_values(spark):
    got = _check(spark, RATING, [b for b, _ in RATING_CASES])
    for (body, expected), (valid, errors, _) in zip(RATING_CASES, got):
        assert errors == sorted(expected), body
    assert got[1][2]["rating"] == Decimal("4.5")
    # An offset is shifted to UTC; the result is a wall time without zone.
    assert got[10][2]["timestamp"] == dt.datetime(1996, 1, 19, 4, 4, 32)
    # Magnitudes above 2e10 are epoch milliseconds.
    assert got[11][2]["timestamp"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)


MOVIE_BASE = '"title": "T", "genres": [{"id": 1, "name": "Drama"}]'
MOVIE_CASES = [
    ('{"id": 1, ' + MOVIE_BASE + "}", []),
    ('{"id": 1, "release_date": "Tue, 14 Mar 2006 00:00:00 GMT", ' + MOVIE_BASE + "}", []),
    ('{"id": 1, "release_date": "2006-03-14", ' + MOVIE_BASE + "}", [("release_date", "format")]),
    ('{"id": 1, "release_date": "", ' + MOVIE_BASE + "}", [("release_date", "format")]),
    ('{"id": 1, "release_date": 20060314, ' + MOVIE_BASE + "}", [("release_date", "type")]),
    ('{"id": 1, "release_date": "Sat, 31 Feb 2001 00:00:00 GMT", ' + MOVIE_BASE + "}", [("release_date", "format")]),
    ('{"id": 1, "revenue": -1, ' + MOVIE_BASE + "}", [("revenue", "range")]),
    ('{"id": 1, "revenue": 9007199254740993, ' + MOVIE_BASE + "}", []),
    ('{"id": 1, "title": "T", "genres": []}', []),
    ('{"id": 1, "title": "T", "genres": null}', [("genres", "null")]),
    ('{"id": 1, "title": "T"}', [("genres", "missing")]),
    ('{"id": 1, "title": "T", "genres": [{"id": 0, "name": "X"}]}', [("genres", "range")]),
    ('{"id": 1, "title": "T", "genres": [{"id": 2, "name": "Ok"}, "x"]}', [("genres", "type")]),
    ('{"id": 1, "title": "T", "genres": {"id": 2}}', [("genres", "type")]),
    ('{"id": 1, "original_language": "", ' + MOVIE_BASE + "}", []),
]


def test_movie_rules_and_values(spark):
    got = _check(spark, MOVIE, [b for b, _ in MOVIE_CASES])
    for (body, expected), (valid, errors, _) in zip(MOVIE_CASES, got):
        assert errors == sorted(expected), body
    assert got[1][2]["release_date"] == dt.date(2006, 3, 14)
    assert got[7][2]["revenue"] == 9007199254740993
    assert [tuple(g) for g in got[0][2]["genres"]] == [(1, "Drama")]


def test_valid_plus_quarantined_equals_input(spark, sf001):
    from cinelake.plans import feeds

    f = feeds.load(spark, sf001)
    for checked in f.all:
        total = checked.count()
        assert checked.filter("valid").count() + checked.filter("not valid").count() == total


def test_no_python_in_validation_plan(spark, sf001):
    from cinelake.plans import feeds

    plan = feeds.load(spark, sf001).movies._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("parts", [1, 5])
def test_dim_movie_is_independent_of_partitioning(spark, sf001, parts):
    from cinelake.plans import star
    from cinelake.plans.records import MOVIE as M

    raw = spark.read.parquet(f"{sf001}/movie_feed.parquet").repartition(parts)
    dim = star.dim_movie(star.kept_movies(star.valid_rows(star.validated(raw, M))))
    firsts = (
        star.valid_rows(star.validated(spark.read.parquet(f"{sf001}/movie_feed.parquet"), M))
        .groupBy("id").agg(F.min("seq").alias("seq"))
    )
    assert dim.count() == firsts.count()
