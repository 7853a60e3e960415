"""Record contracts run as code that the JVM compiles, and take only whole JSON objects."""

from __future__ import annotations

from cinelake import session
from cinelake.operators.contracts import validate
from cinelake.plans.records import GENRE


def test_long_rules_are_not_fused_into_a_method_the_jvm_leaves_interpreted(spark):
    session.prepare(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_only_objects_are_records_whatever_surrounds_them(spark):
    # Made up for this test, broken ones included.
    genre = '{"id": 1, "name": "Drama"}'
    texts = {f" \n\t\r{genre} ": True, genre: True, '"{"': False, f"[{genre}]": False, f"{genre},1": False, f"{genre} {genre}": False, "": False, "null": False}
    found = validate(spark.createDataFrame([(t,) for t in texts], "body string"), GENRE).collect()
    assert {r["body"]: r["valid"] for r in found} == texts
    assert {r["errors"][0]["code"] for r in found if not r["valid"]} == {"malformed_json"}
