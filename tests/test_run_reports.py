"""Reports on runs: the history of past runs, the rows a load changes, and why a load was refused."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from cinelake.operators import audit
from cinelake.plans import gold, star

T0 = dt.datetime(2024, 5, 1, 6)
MANIFEST = "run_id string, dataset string, snapshot_date date, started_at timestamp, finished_at timestamp, status string, records_valid bigint, records_invalid bigint"


def test_run_history_names_the_dataset_where_a_run_stopped(spark):
    def row(run, dataset, status, valid=5):
        return run, dataset, T0.date(), T0, T0 + dt.timedelta(minutes=valid), status, valid, 1

    rows = [
        *(row("whole", d, s, n) for d, s, n in (("ratings", "partial", 9), ("genres", "success", 5), ("movies", "success", 7))),
        row("failed", "genres", "success"),
        row("failed", "movies", "failed", 0),
        row("cut", "genres", "success"),
        row("unknown", "movies", None),
        row("other", "people", "success"),
    ]
    found = {r["run_id"]: r for r in audit.run_history(spark.createDataFrame(rows, MANIFEST)).collect()}
    assert {k: (r["complete"], r["stopped_at"]) for k, r in found.items()} == {
        "whole": (True, None),
        "failed": (False, "movies"),
        "cut": (False, "movies"),
        "unknown": (False, "genres"),
    }
    assert (found["whole"]["ratings_valid"], found["whole"]["finished_at"]) == (9, T0 + dt.timedelta(minutes=9))
    assert found["cut"]["movies_status"] is None and found["failed"]["movies_status"] == "failed"


def _tables(spark, genres, movies, bridge, ratings, names):
    schemas = (star.DIM_GENRE, star.DIM_MOVIE, star.BRIDGE, star.FACT_RATING)
    return {n: spark.createDataFrame(rows, s) for n, rows, s in zip(names, (genres, movies, bridge, ratings), schemas)}


def test_change_feed_lists_inserts_and_real_changes_only(spark):
    old = _tables(spark, [(1, "Noir")], [(7, "A", None, "en", None, 5), (8, "B", None, "en", None, None)], [(7, 1)],
                  [(3, 7, Decimal("4.0"), T0)], [s.name for s in gold.SPECS])
    new = _tables(spark, [(1, "noir"), (2, "War")], [(7, "A", None, "en", None, 5), (8, "B", None, "fr", "text", None)], [(7, 1), (8, 2)],
                  [(3, 7, Decimal("4.0"), T0), (3, 8, Decimal("1.0"), T0)], list(gold.BATCH_OF.values()))
    assert sorted(map(tuple, gold.change_feed(old, new).collect())) == [
        ("warehouse_genres", "1", "update", ["name"]),
        ("warehouse_genres", "2", "insert", []),
        ("warehouse_movie_genres", "8,2", "insert", []),
        ("warehouse_movies", "8", "update", ["original_language", "overview"]),
        ("warehouse_ratings", "3,8", "insert", []),
    ]


def test_a_refused_load_publishes_nothing_and_keeps_its_findings(spark, tmp_path):
    wh = gold.warehouse(spark, str(tmp_path / "gold"))
    orphan = _tables(spark, [(1, "Noir")], [(7, "A", None, "en", None, 5)], [(7, 1)], [(3, 99, Decimal("4.0"), T0)], list(gold.BATCH_OF.values()))
    result = gold.load(spark, wh, orphan)
    assert not result.published and wh.version() == 0
    assert all(df.isEmpty() for df in wh.tables().values())
    (report,) = (tmp_path / "gold" / "_refused").glob("[!.]*.json")
    assert json.loads(report.read_text())["violations"]["foreign_key_check"] == 1
