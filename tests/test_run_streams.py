"""Streams of a whole run and of late ratings: the same results whatever the batches, restarts included."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans import run, star
from cinelake.plans.records import CONTRACTS, FEED_TABLES, RATING
from cinelake.sinks import lake as L
from cinelake.streaming import jobs

FACTS = ["dataset", "layer", "endpoint", "status", "records_valid", "records_invalid", "unexpected_fields", "schema_version"]


def _in_order(df, folder, parts):
    """Write a feed as files that follow each other by ``seq``."""
    rows = df.orderBy("seq").toPandas()
    folder.mkdir()
    for i in range(parts):
        rows.iloc[i * len(rows) // parts : (i + 1) * len(rows) // parts].to_parquet(folder / f"{i:03d}.parquet", coerce_timestamps="us")


def test_run_goes_on_after_an_abort(spark, tiny, tmp_path):
    feeds = {}
    for name, table in FEED_TABLES.items():
        _in_order(spark.read.parquet(f"{tiny}/{table}.parquet"), tmp_path / name, 3)
        feeds[name] = str(tmp_path / name)
    last = tmp_path / "movies" / "002.parquet"
    sound = last.read_bytes()
    last.write_bytes(b"deliberately damaged for this test")
    root = str(tmp_path / "lake")
    with pytest.raises(Exception):
        jobs.ingest_run_stream(spark, feeds, root, files_per_batch=1)
    (stopped,) = L.read_manifests(spark, L.Lake(root)).collect()
    assert (stopped["dataset"], stopped["status"]) == ("movies", "failed")

    last.write_bytes(sound)
    found = jobs.ingest_run_stream(spark, feeds, root, files_per_batch=1).collect()
    assert {r["run_id"] for r in found} == {stopped["run_id"]} and len({r["snapshot_date"] for r in found}) == 1
    ws, whole = run.open_workspace(spark, str(tmp_path / "batch"), None), run.new_run()
    run.ingest_all(spark, tiny, ws, whole)
    expected = L.read_manifests(spark, ws.lake).select(FACTS).collect()
    assert sorted(tuple(r[f] for f in FACTS) for r in found) == sorted(map(tuple, expected))
    again = jobs.ingest_run_stream(spark, feeds, root, files_per_batch=1).select(FACTS).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, expected))

    kept = L.Run(found[0]["run_id"], found[0]["started_at"].replace(tzinfo=dt.timezone.utc))
    landed = jobs.read_bronze_batches(spark, L.Lake(root).snapshot("bronze", "movies", kept), CONTRACTS["movies"])
    feed = star.valid_rows(star.validated(spark.read.parquet(f"{tiny}/movie_feed.parquet"), CONTRACTS["movies"]))
    assert sorted(r["seq"] for r in landed.collect()) == sorted(r["seq"] for r in feed.collect())


def _late_by_hand(rows):
    """(seq, time, rating) of valid ratings to the figures of every month."""
    out = []
    for month in sorted({t.date().replace(day=1) for _, t, _ in rows}):
        after = (month + dt.timedelta(days=32)).replace(day=8)
        closing = min((s for s, t, _ in rows if t.date() >= after), default=None)
        own = [(s, r) for s, t, r in rows if t.date().replace(day=1) == month]
        on_time = [r for s, r in own if closing is None or s < closing]
        mean = round(sum(on_time) / len(on_time), 9) if on_time else None
        out.append((month, closing is not None, len(on_time), len(own) - len(on_time), mean, round(sum(r for _, r in own) / len(own), 9)))
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_late_ratings_match_plain_loops(spark, tiny, tmp_path, parts):
    feed = spark.read.parquet(f"{tiny}/rating_feed.parquet")
    _in_order(feed, tmp_path / "ratings", parts)
    rows = [(r["seq"], r["timestamp"], float(r["rating"])) for r in star.valid_rows(star.validated(feed, RATING)).collect()]
    expected = _late_by_hand(rows)
    for _ in range(2):  # the second time, nothing new has arrived
        found = jobs.late_ratings_stream(spark, str(tmp_path / "ratings"), str(tmp_path / "late"), files_per_batch=1).collect()
        assert sorted((*r[:4], r[4] and round(r[4], 9), round(r[5], 9)) for r in map(tuple, found)) == expected
    published = spark.read.parquet(str(tmp_path / "late" / "published")).collect()
    assert sorted((r["month"], r["on_time"]) for r in published) == [(m, n) for m, closed, n, *_ in expected if closed]
