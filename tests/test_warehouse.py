"""Merges, checks, deletes and paging on small tables built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cinelake.operators import constraints as K, warehouse as W
from cinelake.plans import gold


def _ratings(spark, rows):
    return spark.createDataFrame(rows, gold.RATINGS.schema)


T1 = dt.datetime(2020, 1, 1)
T0 = dt.datetime(2010, 1, 1)


def test_upsert_batch_wins_and_is_idempotent(spark):
    target = _ratings(spark, [(1, 1, Decimal("4.0"), T1), (1, 2, Decimal("3.0"), T1)])
    batch = _ratings(spark, [(1, 1, Decimal("2.0"), T0), (2, 1, None, T0)])
    once = W.upsert_by_key(target, batch, gold.RATINGS)
    twice = W.upsert_by_key(once, batch, gold.RATINGS)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    # The older batch rating still replaces the target row, nulls included.
    assert (1, 1, Decimal("2.0"), T0) in rows and (2, 1, None, T0) in rows and len(rows) == 3


def test_bridge_merge_keeps_existing_pairs(spark):
    target = spark.createDataFrame([(1, 1), (1, 2)], gold.MOVIE_GENRES.schema)
    batch = spark.createDataFrame([(1, 2), (1, 3)], gold.MOVIE_GENRES.schema)
    rows = sorted(tuple(r) for r in W.upsert_by_key(target, batch, gold.MOVIE_GENRES).collect())
    assert rows == [(1, 1), (1, 2), (1, 3)]


def test_duplicate_batch_key_is_detected(spark):
    batch = _ratings(spark, [(1, 1, Decimal("2.0"), T0), (1, 1, Decimal("3.0"), T1)])
    assert W.has_duplicate_keys(batch, gold.RATINGS.key)


def test_checks_find_violations(spark):
    genres = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (None, "C")], gold.GENRES.schema)
    movies = spark.createDataFrame([(10, "T", None, None, None, None)], gold.MOVIES.schema)
    bridge = spark.createDataFrame([(10, 1), (11, 1), (10, 3)], gold.MOVIE_GENRES.schema)
    ratings = _ratings(spark, [(1, 10, Decimal("4.0"), T1), (1, 12, Decimal("1.0"), T1)])
    tables = {"warehouse_genres": genres, "warehouse_movies": movies, "warehouse_movie_genres": bridge,
              "warehouse_ratings": ratings}
    pk = {r["table_name"]: (r["duplicate_keys"], r["null_key_rows"]) for r in K.primary_key_check(tables, gold.SPECS).collect()}
    assert pk["warehouse_genres"] == (1, 1)
    uq = {r["table_name"]: (r["duplicate_groups"], r["rows_involved"]) for r in K.unique_check(tables, gold.SPECS).collect()}
    assert uq["warehouse_genres"] == (1, 2)
    fk = {(r["child_table"], r["child_column"]): r["orphan_rows"] for r in K.foreign_key_check(tables, gold.SPECS).collect()}
    assert fk[("warehouse_movie_genres", "movie_id")] == 1
    assert fk[("warehouse_movie_genres", "genre_id")] == 1
    assert fk[("warehouse_ratings", "movie_id")] == 1


def test_cascade_delete_keeps_foreign_keys(spark):
    genres = spark.createDataFrame([(1, "A"), (40, "Legacy")], gold.GENRES.schema)
    movies = spark.createDataFrame([(10, "T", None, None, None, None), (11, "U", None, None, None, 5)], gold.MOVIES.schema)
    bridge = spark.createDataFrame([(10, 1), (11, 40), (11, 1)], gold.MOVIE_GENRES.schema)
    ratings = _ratings(spark, [(1, 10, Decimal("4.0"), T1), (1, 11, Decimal("1.0"), T1)])
    tables = {"warehouse_genres": genres, "warehouse_movies": movies, "warehouse_movie_genres": bridge,
              "warehouse_ratings": ratings}
    d = spark.createDataFrame([(10,), (99,)], "id int")
    g = spark.createDataFrame([(40,)], "id int")
    out = gold.cascade_delete(tables, d, g)
    assert sorted(tuple(r) for r in out["warehouse_movie_genres"].collect()) == [(11, 1)]
    assert out["warehouse_ratings"].count() == 1
    fk = K.foreign_key_check(out, gold.SPECS).collect()
    assert all(r["orphan_rows"] == 0 for r in fk)


def test_warehouse_commit_is_all_or_nothing(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path / "wh"), gold.SPECS)
    assert wh.table("warehouse_genres").count() == 0
    staged = wh.stage({"warehouse_genres": spark.createDataFrame([(1, "A")], gold.GENRES.schema)})
    assert wh.table("warehouse_genres").count() == 0
    wh.commit(staged)
    assert wh.table("warehouse_genres").count() == 1


def test_incomplete_rows_and_nan_values(spark):
    from cinelake.functions.serialize import normalize_nulls
    from cinelake.operators.refine import conform, drop_incomplete
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, 2.0), (2, float("nan")), (None, 1.0)], "k int, v double")
    assert sorted(tuple(r) for r in drop_incomplete(df).collect()) == [(1, 2.0)]
    assert [r["v"] for r in normalize_nulls(df).orderBy("k").collect()] == [1.0, 2.0, None]
    schema = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("extra", T.StringType())])
    out = conform(df, schema)
    assert out.columns == ["v", "extra"] and out.filter("extra IS NOT NULL").count() == 0
