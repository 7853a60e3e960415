"""CSV staging, genre-list parsing and source readiness on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans import api_source as api

# Made-up CSV export: a quoted overview spanning two lines, a date that does not exist,
# revenue in exponent form and an id that is a date.
CSV = '''id,original_title,original_language,genres,overview,release_date,revenue,popularity
1,First,en,"[{'id': 3, 'name': 'Noir'}]","Two
lines, with ""quotes""",1999-01-02,100,1.5
2,Second,fr,"[{'id': 21, 'name': ""Director's Cut""}]",Plain,2001-02-30,200,2
3,Third,de,[],Plain,2001-02-03,1.25e7,3
2001-02-03,Fourth,it,"[{'id': 3, 'name': 'Noir'}",Plain,,,4
5,Fifth,es,"[{'id': 4, 'name': 'Western', 'extra': 1}]",,2010-10-10,0,5
'''


@pytest.fixture()
def staged_input(spark, tmp_path):
    from pyspark.sql import functions as F

    path = tmp_path / "movies.csv"
    path.write_text(CSV, encoding="utf-8")
    raw = api.read_csv_text(spark, str(path))
    # The export has no line numbers; number the rows in file order for the test.
    return raw.withColumn("line_no", F.monotonically_increasing_id() + 2).coalesce(1)


def test_stage_keeps_typed_rows_and_drops_bad_ones(spark, staged_input):
    rows = {r["id"]: r for r in api.stage_movies(staged_input).collect()}
    assert set(rows) == {1, 5}
    assert rows[1]["overview"] == 'Two\nlines, with "quotes"'
    assert rows[1]["release_date"] == dt.date(1999, 1, 2) and rows[1]["revenue"] == 100


def test_strict_staging_fails_on_the_first_bad_row(spark, staged_input):
    with pytest.raises(ValueError):
        api.stage_movies(staged_input, strict=True)


def test_genre_list_parsing(spark):
    texts = [
        ("[{'id': 3, 'name': 'Noir'}]",),
        ("[{'id': 21, 'name': \"Director's Cut\"}, {'name': 'War', 'id': 16}]",),
        ("[]",),
        ("[{'id': 3, 'name': 'Noir'}",),
        ("[{'id': 4, 'name': 'Western', 'extra': 1}]",),
        ("[{'id': '4', 'name': 'Western'}]",),
        (None,),
        ("[{'id': 3, 'name': 'Noir'}] x",),
        ("[{'id': 3, 'name': 'Noir'}], 5",),
        ("[{'id': 3, 'name': 5}]",),
        ("[{'id': 3000000000, 'name': 'Noir'}]",),
    ]
    from pyspark.sql import functions as F

    df = spark.createDataFrame(texts, "t string")
    got = [r["g"] for r in df.select(api.parse_genre_list(F.col("t")).alias("g")).collect()]
    assert [tuple(x) for x in got[0]] == [(3, "Noir")]
    assert [tuple(x) for x in got[1]] == [(21, "Director's Cut"), (16, "War")]
    assert got[2] == []
    assert got[3:] == [None] * 8


def test_prepare_then_ready(spark, tmp_path, tiny):
    from cinelake.sources.tables import read_table

    root = str(tmp_path / "source")
    before = {r["table_name"]: (r["present"], r["has_rows"]) for r in api.readiness(spark, root).collect()}
    assert set(before.values()) == {(False, False)}
    counts = api.prepare(spark, root, read_table(spark, tiny, "movie_metadata"), read_table(spark, tiny, "rating_log"))
    after = {r["table_name"]: (r["present"], r["has_rows"]) for r in api.readiness(spark, root).collect()}
    assert set(after.values()) == {(True, True)}
    again = api.prepare(spark, root, read_table(spark, tiny, "movie_metadata"), read_table(spark, tiny, "rating_log"))
    assert sorted(counts.collect()) == sorted(again.collect())


@pytest.mark.parametrize("movie_id", [7, 100, 105, 999999, -7])
def test_lookup_prefilter_changes_nothing(spark, sf001, movie_id):
    from cinelake.sources.tables import read_table

    raw = read_table(spark, sf001, "movie_metadata")
    full = api.movie_lookup(api.source_movies(api.stage_movies(raw)), movie_id).collect()
    fast = api.lookup_in_export(raw, movie_id).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in full]
