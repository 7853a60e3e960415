"""What a stream lands does not depend on how many files a batch has."""

from __future__ import annotations

import datetime as dt

from cinelake.plans.records import RATING
from cinelake.streaming import jobs


def test_a_batch_that_is_one_file_lands_in_several_parts(spark, tmp_path):
    # Ratings made up for this test; the last record is broken on purpose.
    at = dt.datetime(2020, 1, 1)
    bodies = [f'{{"user_id": {i + 1}, "movie_id": 1, "rating": 3.5, "timestamp": 1000}}' for i in range(400)]
    feed = spark.createDataFrame([(i, at, b) for i, b in enumerate([*bodies, "{"])], "seq bigint, fetched_at timestamp, body string")
    feed.coalesce(1).write.parquet(str(tmp_path / "feed"))
    root = tmp_path / "lake"
    jobs.land_stream(spark, str(tmp_path / "feed"), RATING, f"{root}/bronze", f"{root}/quarantine", f"{root}/state")
    assert len(list((root / "bronze").glob("batch=*/part-*.gz"))) > 1
    assert sorted(r["seq"] for r in jobs.read_bronze_batches(spark, f"{root}/bronze").collect()) == list(range(400))
    assert spark.read.text(f"{root}/quarantine").count() == 1
