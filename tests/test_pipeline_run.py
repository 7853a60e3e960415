"""The whole run: reruns and runs after a stop leave the same gold tables."""

from __future__ import annotations

from cinelake import session
from cinelake.plans import run
from cinelake.sinks import lake as L


def _gold(ws):
    return {n: sorted(tuple(r) for r in df.collect()) for n, df in ws.warehouse.tables().items()}


def test_rerun_and_restart_give_same_gold(spark, tiny):
    ws = run.open_workspace(spark, session.workspace(spark, "rerun"), tiny)
    first = sorted(tuple(r) for r in run.medallion(spark, tiny, ws).collect())
    gold_once = _gold(ws)

    # A run that stops after ingest leaves snapshots but changes no gold table.
    stopped = run.new_run()
    run.ingest_all(spark, tiny, ws, stopped)
    assert _gold(ws) == gold_once

    second = sorted(tuple(r) for r in run.medallion(spark, tiny, ws).collect())
    assert second == first
    assert _gold(ws) == gold_once


def test_failed_manifest_blocks_refinement(spark, tiny):
    ws = run.open_workspace(spark, session.workspace(spark, "failed"), tiny)
    r = run.new_run()
    L.write_manifest(spark, ws.lake, r, "genres", "/genres", "failed", 0, 0, [], r.started_at)
    assert not L.usable_snapshot(spark, ws.lake, "genres", r)
    assert not L.usable_snapshot(spark, ws.lake, "movies", r)


def test_manifest_counts_and_drift_match_the_feeds(spark, tiny):
    from pyspark.sql import functions as F

    from cinelake.plans import feeds, star

    ws = run.open_workspace(spark, session.workspace(spark, "manifest"), tiny)
    r = run.new_run()
    results = run.ingest_all(spark, tiny, ws, r)
    f = feeds.load(spark, tiny)
    for name, checked in [("genres", f.genres), ("movies", f.movies), ("ratings", f.ratings)]:
        drift = sorted(x["field"] for x in star.drift_rows(checked).select("field").distinct().collect())
        valid = checked.filter("valid").count()
        invalid = checked.filter(~F.col("valid")).count()
        res = results[name]
        assert (res.records_valid, res.records_invalid, res.unexpected_fields) == (valid, invalid, drift)
        assert res.status == ("success" if invalid == 0 else "partial")
    manifests = L.read_manifests(spark, ws.lake).filter(F.col("run_id") == r.run_id).collect()
    assert sorted(m["dataset"] for m in manifests) == ["genres", "movies", "ratings"]


def test_small_parts_keep_every_record(spark, tiny):
    from cinelake.plans import ingest
    from cinelake.plans.records import RATING
    from cinelake.sinks import files
    from cinelake.sources.tables import read_table

    ws = run.open_workspace(spark, session.workspace(spark, "small-parts"), tiny)
    r = run.new_run()
    # A 4 KiB bound makes every task write several parts.
    result = ingest.ingest(spark, read_table(spark, tiny, "rating_feed"), RATING, ws.lake, r, part_bytes=4096)
    parts = files.list_files(spark, result.bronze)
    assert len(parts) > 8
    assert ingest.read_bronze(spark, ws.lake, RATING, r).count() == result.records_valid
