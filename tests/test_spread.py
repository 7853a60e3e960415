"""Feeds of any size are judged in many small tasks."""

from __future__ import annotations

from cinelake.sources.tables import spread


def test_many_rows_make_more_tasks(spark):
    rows = spark.range(0, 1000, numPartitions=8)
    parts = spread(rows, rows_per_task=50)
    assert parts.rdd.getNumPartitions() == 20
    assert sorted(r["id"] for r in parts.collect()) == list(range(1000))
    assert spread(rows, rows_per_task=500).rdd.getNumPartitions() == 8
