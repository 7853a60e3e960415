"""Validation of every feed record against a plain-Python version of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest

from cinelake.operators import contracts as C
from cinelake.plans.records import GENRE, MOVIE, RATING

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
NUMBER_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
HTTP = re.compile(r"^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT$")
MISSING = object()


class Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def parse(body):
    try:
        value = json.loads(body, object_pairs_hook=_pairs, parse_float=Decimal)
    except (ValueError, Duplicate):
        return MISSING
    return value if isinstance(value, dict) else MISSING


def whole(v, strings=True):
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return v, True
    if isinstance(v, Decimal):
        return (int(v), True) if v == v.to_integral_value() else (None, False)
    if strings and isinstance(v, str) and INT_TEXT.match(v):
        return int(v), True
    return None, False


def presence(v, required):
    if v is MISSING:
        return "missing" if required else "ok"
    if v is None:
        return "null" if required else "ok"
    return None


def id_code(v, lo=1, hi=2**31 - 1):
    p = presence(v, True)
    if p:
        return None if p == "ok" else p
    n, ok = whole(v)
    if not ok:
        return "type"
    return "range" if not lo <= n <= hi else None


def text_code(v, required, lo=None, hi=None):
    p = presence(v, required)
    if p:
        return None if p == "ok" else p
    if not isinstance(v, str):
        return "type"
    if (lo is not None and len(v) < lo) or (hi is not None and len(v) > hi):
        return "length"
    return None


def rating_code(v):
    p = presence(v, True)
    if p:
        return p
    if isinstance(v, bool) or not isinstance(v, (int, Decimal, str)):
        return "type"
    if isinstance(v, str):
        if not NUMBER_TEXT.match(v):
            return "type"
        try:
            v = Decimal(v)
        except InvalidOperation:
            return "type"
    d = Decimal(v)
    if not Decimal(0) <= d <= Decimal(5):
        return "range"
    return "scale" if (d * 10) != (d * 10).to_integral_value() else None


def time_code(v):
    p = presence(v, True)
    if p:
        return p
    n, ok = whole(v, strings=False)
    if ok:
        return None if abs(n) < 253402300799000 else "format"
    if not isinstance(v, str):
        return "type"
    if not ISO.match(v):
        return "format"
    try:
        dt.datetime.fromisoformat(v.replace(" ", "T"))
    except ValueError:
        return "format"
    return None


def http_code(v):
    p = presence(v, False)
    if p:
        return None if p == "ok" else p
    if not isinstance(v, str):
        return "type"
    m = HTTP.match(v)
    if not m:
        return "format"
    try:
        dt.datetime.strptime(m.group(1), "%d %b %Y %H:%M:%S")
    except ValueError:
        return "format"
    return None


def genre_codes(rec):
    return {"id": id_code(rec.get("id", MISSING)), "name": text_code(rec.get("name", MISSING), True, 1, 20)}


def rating_codes(rec):
    return {
        "user_id": id_code(rec.get("user_id", MISSING)),
        "movie_id": id_code(rec.get("movie_id", MISSING)),
        "rating": rating_code(rec.get("rating", MISSING)),
        "timestamp": time_code(rec.get("timestamp", MISSING)),
    }


def movie_codes(rec):
    out = {
        "id": id_code(rec.get("id", MISSING)),
        "title": text_code(rec.get("title", MISSING), True, 1, 200),
        "release_date": http_code(rec.get("release_date", MISSING)),
        "original_language": text_code(rec.get("original_language", MISSING), False, None, 50),
        "overview": text_code(rec.get("overview", MISSING), False),
    }
    rev = rec.get("revenue", MISSING)
    p = presence(rev, False)
    if p:
        out["revenue"] = None if p == "ok" else p
    else:
        n, ok = whole(rev)
        out["revenue"] = "type" if not ok else ("range" if not 0 <= n <= 2**63 - 1 else None)
    g = rec.get("genres", MISSING)
    p = presence(g, True)
    if p:
        out["genres"] = p
    elif not isinstance(g, list):
        out["genres"] = "type"
    else:
        code = None
        for e in g:
            if not isinstance(e, dict):
                code = "type"
            else:
                codes = genre_codes(e)
                code = codes["id"] or codes["name"]
            if code:
                break
        out["genres"] = code
    return out


def expected(body, codes_of):
    rec = parse(body)
    if rec is MISSING:
        return [("_record", "malformed_json")]
    return sorted((f, c) for f, c in codes_of(rec).items() if c)


@pytest.mark.parametrize("table,contract,codes_of", [
    ("genre_feed", GENRE, genre_codes),
    ("rating_feed", RATING, rating_codes),
    ("movie_feed", MOVIE, movie_codes),
])
def test_every_record_matches_plain_rules(spark, sf001, table, contract, codes_of):
    df = spark.read.parquet(f"{sf001}/{table}.parquet")
    got = C.validate(df, contract).select("body", "errors").collect()
    mismatches = []
    for r in got:
        spark_codes = sorted((e["field"], e["code"]) for e in r["errors"])
        want = expected(r["body"], codes_of)
        if spark_codes != want:
            mismatches.append((r["body"][:120], spark_codes, want))
    assert not mismatches, mismatches[:10]
