"""Recognising plain records: sound ones written in the usual way.

Most records of a feed are whole JSON objects that hold each declared field once, with a value
of the declared kind. A pattern and one typed parse tell those, at a small part of the cost
of a contract's rules, which name every fault. A record that is not plain may still be sound;
only the rules decide that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import temporal

BLANK = r"[ \t\r\n]*+"
TEXT = r'"[^"\\\x00-\x1F]*+"'
INTEGER = r"(?:0|[1-9][0-9]{0,17}+)"
# Escaped characters other than halves of surrogate pairs.
ESCAPE = r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F]))'
# Longer lists are left to the rules: Java matches repeated groups by recursion.
MAX_ELEMENTS = 64


def _value_shape(spec) -> str:
    if spec.rule == "integer":
        return INTEGER
    if spec.rule == "decimal":
        fraction = rf"(?:\.[0-9]{{1,{spec.scale}}}+)?+" if spec.scale else ""
        return rf"(?:0|[1-9][0-9]{{0,{max(spec.precision - spec.scale - 1, 0)}}}+){fraction}"
    if spec.rule == "datetime":
        return rf'(?:{INTEGER}|"[0-9]{{4}}-[^"\\\x00-\x1F]*+")'
    if spec.rule == "records":
        element = _object_shape(spec.element)
        return rf"\[{BLANK}(?:{element}{BLANK}(?:,{BLANK}{element}{BLANK}){{0,{MAX_ELEMENTS - 1}}}+)?+\]"
    return TEXT


def _object_shape(contract) -> str:
    """Pattern of an object with as many members as ``contract`` has fields, all of them declared, in any order."""
    members = [rf'{f.name}"{BLANK}:{BLANK}' + (_value_shape(f) if f.required else f"(?:null|{_value_shape(f)})") for f in contract.fields]
    member = rf'"(?:{"|".join(members)}){BLANK}'
    return rf"\{{{BLANK}{member}(?:,{BLANK}{member}){{{len(members) - 1}}}\}}"


def _parsed_type(spec) -> T.DataType:
    if spec.rule == "records":
        return T.ArrayType(_parsed_record(spec.element))
    return spec.spark_type() if spec.rule in ("integer", "decimal") else T.StringType()


def _parsed_record(contract) -> T.StructType:
    return T.StructType([T.StructField(f.name, _parsed_type(f)) for f in contract.fields])


def _value(spec, parsed: Column) -> Column:
    """The typed value of a parsed field."""
    if spec.rule == "http_date":
        date = temporal.parse_http_date(parsed)
        return F.coalesce(date, temporal.coerce_date(parsed)) if spec.iso else date
    if spec.rule == "datetime":
        return F.when(F.substring(parsed, 5, 1) == "-", temporal.parse_iso_datetime(parsed)).otherwise(temporal.epoch_to_utc(parsed.try_cast("bigint")))
    if spec.rule == "records":
        return F.transform(parsed, lambda e: F.struct(*[_value(f, e[f.name]).alias(f.name) for f in spec.element.fields]))
    return parsed


def _sound(spec, parsed: Column, value: Column) -> Column:
    """Whether a parsed field keeps its rule; null counts as no."""
    if spec.rule in ("integer", "decimal"):
        return (value >= F.lit(spec.lo)) & (value <= F.lit(spec.hi))
    if spec.rule == "text":
        length = F.char_length(value)
        return value.isNotNull() & (length >= F.lit(spec.min_len or 0)) & (length <= F.lit(spec.max_len) if spec.max_len is not None else F.lit(True))
    if spec.rule == "records":
        return F.forall(parsed, lambda e: _all([F.coalesce(_sound(f, e[f.name], _value(f, e[f.name])), F.lit(False)) for f in spec.element.fields]))
    return value.isNotNull()


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def parse(text: Column, contract) -> Column:
    """The fields of a record text with the shape of a plain record, parsed in one pass; else null."""
    bare = F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, ESCAPE, "_")).otherwise(text)
    shape = rf"^{BLANK}{_object_shape(contract)}{BLANK}\z"
    return F.from_json(F.when(bare.rlike(shape), text), _parsed_record(contract))


def record(parsed: Column, contract) -> Column:
    """The typed record of a parsed text."""
    return F.struct(*[_value(f, parsed[f.name]).cast(f.spark_type()).alias(f.name) for f in contract.fields])


def is_sound(text: Column, parsed: Column, typed: Column, contract) -> Column:
    """Whether a parsed text is a plain record: every field is there once and keeps its rule."""
    # As there are as many members as fields, none is repeated if each field has a value.
    present = _all([parsed[f.name].isNotNull() for f in contract.fields])
    once = present | (F.size(F.array_distinct(F.json_object_keys(text))) == len(contract.fields))
    kept = [
        _sound(f, parsed[f.name], typed[f.name]) if f.required else parsed[f.name].isNull() | _sound(f, parsed[f.name], typed[f.name])
        for f in contract.fields
    ]
    return F.coalesce(parsed.isNotNull() & once & _all(kept), F.lit(False))
