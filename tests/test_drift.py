"""Changing JSON types against a plain walk through every record."""

from __future__ import annotations

import json
from collections import defaultdict

from cinelake.operators import drift
from cinelake.plans import queries

KIND = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}


def _whole(text):
    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=once)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def by_hand(records):
    seen = defaultdict(lambda: defaultdict(set))

    def walk(value, path, place):
        if value is None:
            return
        if path:
            seen[place[0], path][KIND[type(value)]].add(place[1])
        if isinstance(value, dict):
            for k, v in value.items():
                walk(v, f"{path}.{k}" if path else k, place)
        elif isinstance(value, list):
            for v in value:
                walk(v, f"{path}[]", place)

    for endpoint, seq, text in records:
        walk(_whole(text), "", (endpoint, seq))
    return sorted((e, p, k, len(s), min(s), max(s)) for (e, p), kinds in seen.items() if len(kinds) > 1 for k, s in kinds.items())


def test_made_up_records(spark):
    bodies = [
        '{"a": 1, "b": {"c": [1, "x", [2, {"d": null}]]}, "b.c": 5}',
        '{"a": 7e0, "b": {"c": ["y", [{"d": true}, {"d": "t"}, {"d": "u"}]]}, "e": {}}',
        '{"a": "1", "a b": [], "E": 1, "e": []}',
        '{"a": null, "b": null}',
        '{"a": true, "a": false}',
        "[1]",
        '{"a": ',
        "{}",
    ]
    rows = [(f"/{i % 2}", i, b) for i, b in enumerate(bodies * 2)]
    df = spark.createDataFrame(rows, "endpoint string, seq long, body string").repartition(3)
    assert sorted(map(tuple, drift.type_drift(drift.value_kinds(df)).collect())) == by_hand(rows)
    assert drift.value_kinds(df.where("body = '[1]'")).isEmpty()


def test_feeds(spark, sf001):
    rows = []
    for endpoint, table in (("/genres", "genre_feed"), ("/movies", "movie_feed"), ("/ratings", "rating_feed")):
        rows += [(endpoint, r["seq"], r["body"]) for r in spark.read.parquet(f"{sf001}/{table}.parquet").select("seq", "body").collect()]
    assert sorted(map(tuple, queries.type_drift(spark, sf001).collect())) == by_hand(rows)


def test_only_nested_values_are_stored(spark, monkeypatch):
    stored = []
    keep = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: stored.append(keep(df, *a)) or stored[-1])
    rows = [("/r", i, '{"a": 1, "b": "[{"}' if i % 2 else '{"a": "x", "b": [2]}') for i in range(6)]
    found = drift.type_drift(drift.value_kinds(spark.createDataFrame(rows, "endpoint string, seq long, body string"))).collect()
    assert sorted(map(tuple, found)) == by_hand(rows)
    assert sum(df.count() for df in stored) == 3
