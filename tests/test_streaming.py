"""Streaming jobs give the batch results whatever the batch split, also across a restart."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from cinelake.plans import star
from cinelake.plans.records import MOVIE, RATING
from cinelake.streaming import jobs


def _split_feed(spark, src, dest, parts):
    """Write the feed as ``parts`` files in seq order, so the stream sees several batches."""
    df = spark.read.parquet(src).withColumn("_part", (F.col("seq") % parts).cast("int"))
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dest}/part={i}")
    return [f"{dest}/part={i}" for i in range(parts)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_and_dimension_streams_equal_batch(spark, tiny, tmp_path):
    ratings_src = f"{tiny}/rating_feed.parquet"
    movies_src = f"{tiny}/movie_feed.parquet"
    feed = tmp_path / "ratings"
    _split_feed(spark, ratings_src, str(feed), 3)
    movie_feed = tmp_path / "movies"
    _split_feed(spark, movies_src, str(movie_feed), 4)

    kept = jobs.dim_movie_stream(spark, f"{movie_feed}/*", str(tmp_path / "dim"))
    batch_dim = star.dim_movie(star.kept_movies(star.valid_rows(star.validated(spark.read.parquet(movies_src), MOVIE))))
    assert _rows(star.dim_movie(kept.current())) == _rows(batch_dim)
    batch_kept = star.kept_movies(star.valid_rows(star.validated(spark.read.parquet(movies_src), MOVIE)))
    assert _rows(star.bridge_movie_genre(kept.current())) == _rows(star.bridge_movie_genre(batch_kept))
    assert _rows(jobs.streamed_bridge(spark, str(tmp_path / "dim"))) == _rows(star.bridge_movie_genre(batch_kept))

    fact = jobs.fact_rating_stream(spark, f"{feed}/*", batch_dim, str(tmp_path / "fact"))
    batch_fact = star.fact_rating(star.valid_rows(star.validated(spark.read.parquet(ratings_src), RATING)), batch_dim)
    assert _rows(fact.current()) == _rows(batch_fact)

    # Running again from the same checkpoint finds nothing new and changes nothing.
    again = jobs.fact_rating_stream(spark, f"{feed}/*", batch_dim, str(tmp_path / "fact"))
    assert _rows(again.current()) == _rows(batch_fact)


def test_ingest_stream_lands_each_record_once(spark, tiny, tmp_path):
    src = f"{tiny}/rating_feed.parquet"
    parts = _split_feed(spark, src, str(tmp_path / "staged"), 3)
    feed = tmp_path / "ratings"
    for known in (parts[:2], parts[2:]):  # the second run continues where the first stopped
        for p in known:
            shutil.copytree(p, feed / p.rsplit("/", 1)[1])
        bronze = jobs.ingest_ratings_stream(spark, f"{feed}/*", str(tmp_path / "ingest"), files_per_batch=1)
    checked = star.validated(spark.read.parquet(src), RATING)
    assert len(list((tmp_path / "ingest" / "bronze").glob("batch=*"))) == 3
    assert _rows(bronze) == _rows(star.valid_rows(checked))
    manifest = spark.read.json(str(tmp_path / "ingest" / "_manifest")).first()
    assert manifest["records_valid"] == checked.filter("valid").count()
    assert manifest["records_invalid"] == checked.filter("not valid").count()
    assert manifest["unexpected_fields"] == sorted({f for r in checked.select("unexpected").collect() for f in r[0] or []})


def test_change_log_compaction_keeps_the_current_rows(spark, tmp_path):
    from cinelake.streaming.feeds import ChangeLog

    schema = star.FACT_RATING
    log = ChangeLog(spark, str(tmp_path / "log"), schema, ["user_id", "movie_id"])
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2020, 1, 1)
    log.append(spark.createDataFrame([(1, 1, Decimal("1.0"), t, 0), (1, 2, Decimal("2.0"), t, 0)],
                                     "user_id int, movie_id int, rating decimal(2,1), timestamp timestamp_ntz, batch bigint"), 0)
    log.append(spark.createDataFrame([(1, 1, Decimal("3.0"), t, 1)],
                                     "user_id int, movie_id int, rating decimal(2,1), timestamp timestamp_ntz, batch bigint"), 1)
    before = _rows(log.current())
    assert log.compact() == 1
    assert _rows(log.current()) == before
    log.append(spark.createDataFrame([(1, 2, Decimal("4.0"), t, 2)],
                                     "user_id int, movie_id int, rating decimal(2,1), timestamp timestamp_ntz, batch bigint"), 2)
    assert _rows(log.current()) == [(1, 1, Decimal("3.0"), t), (1, 2, Decimal("4.0"), t)]


def test_fact_stream_resumes_after_a_stop_with_new_files(spark, tiny, tmp_path):
    ratings_src = f"{tiny}/rating_feed.parquet"
    movies_src = f"{tiny}/movie_feed.parquet"
    staged = tmp_path / "staged"
    parts = _split_feed(spark, ratings_src, str(staged), 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    batch_dim = star.dim_movie(star.kept_movies(star.valid_rows(star.validated(spark.read.parquet(movies_src), MOVIE))))
    root = str(tmp_path / "fact")

    for p in parts[:2]:
        shutil.copytree(p, feed / p.rsplit("/", 1)[1])
    jobs.fact_rating_stream(spark, f"{feed}/*", batch_dim, root)
    for p in parts[2:]:
        shutil.copytree(p, feed / p.rsplit("/", 1)[1])
    fact = jobs.fact_rating_stream(spark, f"{feed}/*", batch_dim, root)

    batch_fact = star.fact_rating(star.valid_rows(star.validated(spark.read.parquet(ratings_src), RATING)), batch_dim)
    assert _rows(fact.current()) == _rows(batch_fact)


def test_fact_stream_keeps_the_newest_rating_without_state_between_batches(spark, tmp_path):
    # Ratings made up for this test: the second batch brings an older one, a higher one of equal time and a broken one.
    def body(user, rating, time):
        return f'{{"user_id": {user}, "movie_id": 7, "rating": {rating}, "timestamp": {time}}}'

    batches = [[body(1, 2.0, 2000), body(2, 3.0, 1000)], [body(1, 5.0, 1000), body(2, 4.0, 1000), body(3, 9.0, 1000)]]
    for i, bodies in enumerate(batches):
        rows = spark.createDataFrame([(10 * i + n, b) for n, b in enumerate(bodies)], "seq bigint, body string")
        rows.withColumn("fetched_at", F.current_timestamp()).coalesce(1).write.parquet(str(tmp_path / "feed" / f"part={i}"))
    root = tmp_path / "fact"
    fact = jobs.fact_rating_stream(spark, f"{tmp_path}/feed/*", spark.createDataFrame([(7,)], "id int"), str(root), files_per_batch=1)
    assert [(r["user_id"], float(r["rating"])) for r in fact.current().orderBy("user_id").collect()] == [(1, 2.0), (2, 4.0)]
    assert len(list((root / "fact_rating").glob("batch=*"))) == 2
    assert spark.read.text(str(root / "quarantine")).count() == 1
    assert not (root / "_checkpoint" / "state").exists()
