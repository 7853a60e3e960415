"""Report jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from cinelake.plans import feeds, gold, star
from cinelake.plans.records import GENRE, MOVIE, RATING


@pytest.fixture(scope="module")
def f(spark, sf001):
    return feeds.load(spark, sf001)


def _objects(spark, folder, table):
    out = []
    for r in spark.read.parquet(f"{folder}/{table}.parquet").collect():
        keys = []
        try:
            value = json.loads(r["body"], object_pairs_hook=lambda pairs: keys.append([k for k, _ in pairs]) or dict(pairs))
        except ValueError:
            continue
        top = keys[-1] if keys else []
        if isinstance(value, dict) and len(top) == len(set(top)) and all(len(k) == len(set(k)) for k in keys):
            out.append((r["seq"], top))
    return out


def test_schema_drift(spark, sf001, f):
    got = {(r["endpoint"], r["field"]): (r["records"], r["first_seq"])
           for r in star.schema_drift(feeds.union_all([star.drift_rows(v) for v in f.all])).collect()}
    want = {}
    for table, contract in [("genre_feed", GENRE), ("movie_feed", MOVIE), ("rating_feed", RATING)]:
        for seq, keys in _objects(spark, sf001, table):
            for k in set(keys) - set(contract.field_names):
                n, first = want.get((contract.endpoint, k), (0, seq))
                want[(contract.endpoint, k)] = (n + 1, min(first, seq))
    assert got == want


def test_duplicates_and_conflicts(f):
    movies = [r.asDict(recursive=True) for r in f.valid("movies").collect()]
    by_id = defaultdict(list)
    for m in movies:
        by_id[m["id"]].append(m)
    got = {r["id"]: r for r in star.duplicate_movie_report(f.valid("movies")).collect()}
    want = {i: ms for i, ms in by_id.items() if len(ms) > 1}
    assert set(got) == set(want)
    for i, ms in want.items():
        seqs = sorted(m["seq"] for m in ms)
        assert got[i]["kept_seq"] == seqs[0] and got[i]["dropped_seqs"] == seqs[1:]
        assert got[i]["distinct_titles"] == len({m["title"] for m in ms})

    names = defaultdict(list)
    for g in f.valid("genres").collect():
        names[g["id"]].append(g["name"])
    for m in movies:
        for g in m["genres"]:
            names[g["id"]].append(g["name"])
    got = {r["id"]: (r["names"], r["occurrences"]) for r in star.genre_name_conflicts(f.valid("genres"), f.valid("movies")).collect()}
    want = {i: (sorted(set(ns), key=lambda s: s.encode("utf-8")), len(ns)) for i, ns in names.items() if len(set(ns)) > 1}
    assert got == want


def test_rating_key_conflicts(f):
    movies = star.dim_movie(star.kept_movies(f.valid("movies")))
    known = {r["id"] for r in movies.collect()}
    groups = defaultdict(list)
    for r in f.valid("ratings").collect():
        if r["movie_id"] in known:
            groups[(r["user_id"], r["movie_id"])].append((r["timestamp"], r["rating"]))
    got = {(r["user_id"], r["movie_id"]): r for r in star.rating_key_conflicts(f.valid("ratings"), movies).collect()}
    want = {k: v for k, v in groups.items() if len(v) > 1}
    assert set(got) == set(want)
    for k, v in want.items():
        kept = max(v)
        assert (got[k]["records"], got[k]["distinct_values"]) == (len(v), len(set(v)))
        assert (got[k]["kept_timestamp"], got[k]["kept_rating"]) == kept


def test_time_and_year_summaries(f):
    movies = star.dim_movie(star.kept_movies(f.valid("movies")))
    fact = star.fact_rating(f.valid("ratings"), movies)
    rows = fact.collect()
    months = defaultdict(list)
    users = defaultdict(list)
    for r in rows:
        months[r["timestamp"].date().replace(day=1)].append(r)
        users[r["user_id"]].append(r)
    got = {r["month"]: r for r in gold.monthly_rating_activity(fact).collect()}
    assert set(got) == set(months)
    for m, rs in months.items():
        assert got[m]["ratings"] == len(rs)
        assert got[m]["users"] == len({r["user_id"] for r in rs})
        assert got[m]["movies"] == len({r["movie_id"] for r in rs})
        assert got[m]["avg_rating"] == pytest.approx(sum(float(r["rating"]) for r in rs) / len(rs))
    got = {r["user_id"]: r for r in gold.user_activity_summary(fact).collect()}
    for u, rs in users.items():
        assert got[u]["ratings"] == len(rs)
        assert got[u]["first_rated"] == min(r["timestamp"] for r in rs)
        assert got[u]["last_rated"] == max(r["timestamp"] for r in rs)

    rated = {r["movie_id"] for r in rows}
    years = defaultdict(list)
    for m in movies.collect():
        years[m["release_date"].year if m["release_date"] else None].append(m)
    got = {r["release_year"]: r for r in gold.release_year_summary(movies, fact).collect()}
    assert set(got) == set(years)
    for y, ms in years.items():
        assert got[y]["movies"] == len(ms)
        assert got[y]["with_revenue"] == sum(1 for m in ms if (m["revenue"] or 0) > 0)
        assert got[y]["total_revenue"] == Decimal(sum(m["revenue"] or 0 for m in ms))
        assert got[y]["rated_movies"] == sum(1 for m in ms if m["id"] in rated)
