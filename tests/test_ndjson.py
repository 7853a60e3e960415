"""Reading snapshot folders: suffix matching, stray files, column lists, empty folders, damaged files."""

from __future__ import annotations

import gzip

import pytest

from cinelake.plans import star
from cinelake.plans.records import RATING
from cinelake.sources.ndjson import read_ndjson, read_ndjson_tolerant

# Made-up bronze lines in the wire format.
LINES_A = [
    '{"seq":1,"user_id":10,"movie_id":7,"rating":"4.5","timestamp":"2001-02-03T04:05:06"}',
    '{"seq":2,"user_id":11,"movie_id":7,"rating":"0.5","timestamp":"2001-02-03T04:05:06.250000"}',
]
LINES_B = ['{"seq":3,"user_id":12,"movie_id":8,"rating":"5.0","timestamp":"1999-12-31T23:59:59"}']


def _gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_reads_matching_parts_only(spark, tmp_path):
    _gz(tmp_path / "part-0.ndjson.gz", LINES_A)
    _gz(tmp_path / "part-1.JSON.GZ", LINES_B)
    (tmp_path / "notes.txt").write_text("not data\n")
    _gz(tmp_path / "old.csv.gz", ["a,b"])
    schema = star.valid_schema(RATING)
    df = read_ndjson(spark, str(tmp_path), schema)
    assert df.schema == schema
    rows = sorted(tuple(r) for r in df.collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    assert str(rows[1][3]) == "0.5" and rows[1][4].microsecond == 250000
    assert read_ndjson(spark, str(tmp_path), schema, columns=["seq", "rating", "nope"]).columns == ["seq", "rating"]


def test_empty_folder_gives_typed_empty_frame(spark, tmp_path):
    schema = star.valid_schema(RATING)
    df = read_ndjson(spark, str(tmp_path), schema)
    assert df.count() == 0 and df.schema == schema


def test_damaged_part_fails_strict_and_is_skipped_by_tolerant(spark, tmp_path):
    _gz(tmp_path / "part-0.ndjson.gz", LINES_A)
    _gz(tmp_path / "part-1.ndjson.gz", LINES_B * 200)
    data = (tmp_path / "part-1.ndjson.gz").read_bytes()
    (tmp_path / "part-1.ndjson.gz").write_bytes(data[: len(data) // 2])
    schema = star.valid_schema(RATING)
    with pytest.raises(Exception):
        read_ndjson(spark, str(tmp_path), schema).count()
    rows, skipped = read_ndjson_tolerant(spark, str(tmp_path), schema)
    assert sorted(r["seq"] for r in rows.collect()) == [1, 2]
    assert [r["path"].rsplit("/", 1)[1] for r in skipped.collect()] == ["part-1.ndjson.gz"]
