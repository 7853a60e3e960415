"""Record contracts compiled into Spark Column expressions.

A :class:`Contract` declares the fields of one record kind: their rule, bounds
and whether they are required.  :func:`validate` applies it to a column of raw
JSON text and adds a typed ``record`` struct, the list of field ``errors`` and
the top-level keys the contract does not declare.  Validation is a single
narrow projection: no shuffle, no Python, and every rule is a native
expression, so it runs inside whole-stage code generation at any scale.

Error codes, in the order they are tried for a field: ``missing`` (required
and absent), ``null`` (required and null), ``type`` (wrong JSON kind),
``format`` (date or time text that does not parse), ``range`` (value out of
bounds), ``length`` (text too short or long), ``scale`` (too many decimals).
A body that is not one JSON object, or that repeats a key, gets the single
code ``malformed_json`` on the pseudo-field ``_record``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import jsonvalue as J
from cinelake.functions import temporal
from cinelake.operators import plain

RECORD_FIELD = "_record"
MALFORMED = "malformed_json"

ERROR_TYPE = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)
ERRORS_TYPE = T.ArrayType(ERROR_TYPE, containsNull=False)

INT32_MAX = 2147483647
INT64_MAX = 9223372036854775807


@dataclass(frozen=True)
class Field:
    """One declared field of a record.

    ``rule`` is one of ``integer`` (whole number within ``lo``..``hi``),
    ``text`` (string of ``min_len``..``max_len`` code points), ``http_date`` (with ``iso`` also ``yyyy-mm-dd``),
    ``decimal`` (exact number within ``lo``..``hi`` with at most ``scale``
    decimals, typed as ``decimal(precision, scale)``), ``datetime`` (epoch number or ISO-8601 text) and ``records``
    (a list whose elements follow the ``element`` contract).
    """

    name: str
    rule: str
    required: bool = True
    lo: float | int | None = None
    hi: float | int | None = None
    min_len: int | None = None
    max_len: int | None = None
    scale: int = 0
    precision: int = 38
    element: "Contract | None" = None
    iso: bool = False

    def spark_type(self) -> T.DataType:
        if self.rule == "integer":
            return T.IntegerType() if (self.hi or 0) <= INT32_MAX else T.LongType()
        if self.rule == "text":
            return T.StringType()
        if self.rule == "http_date":
            return T.DateType()
        if self.rule == "decimal":
            return T.DecimalType(self.precision, self.scale)
        if self.rule == "datetime":
            return T.TimestampNTZType()
        if self.rule == "records":
            assert self.element is not None
            return T.ArrayType(self.element.record_type(), containsNull=False)
        raise ValueError(f"unknown rule {self.rule!r}")


@dataclass(frozen=True)
class Contract:
    """A named record kind: its endpoint and its declared fields, in order."""

    name: str
    fields: tuple[Field, ...]
    endpoint: str = ""
    extra: dict = dc_field(default_factory=dict, compare=False, hash=False)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def corrected(self, name: str, **changes) -> "Contract":
        """This contract with other settings for one field, as a source that changed its rules needs."""
        return replace(self, fields=tuple(replace(f, **changes) if f.name == name else f for f in self.fields))

    def record_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields])


def _first(*pairs: tuple[Column, str | None]) -> Column:
    """The code of the first condition that holds; null when none holds or the code is None."""
    out = None
    for cond, code in pairs:
        value = F.lit(code) if code is not None else F.lit(None).cast("string")
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


# Validation of one field is computed in stages of named "atoms".  Each stage
# refers to earlier atoms only through a getter that returns a column or
# lambda-field reference, so no derived value is ever copied into a larger
# expression.  That keeps plans small and lets the optimizer finish quickly,
# also for the rules of list elements that run inside ``transform``.
Getter = Callable[[str], Column]


def _stage_inputs(spec: Field, get: Getter) -> dict[str, Column]:
    """Kind and text of the raw value ``v``."""
    v = get("v")
    return {"k": J.kind(v), "t": J.as_text(v)}


def _stage_values(spec: Field, get: Getter) -> dict[str, Column]:
    """Rule-specific atoms: the number and whether its kind is acceptable, the parsed time, the length."""
    k, t = get("k"), get("t")
    if spec.rule == "integer":
        dbl = F.when(k == J.DOUBLE, F.try_variant_get(get("v"), "$", "double"))
        n, ok = J.whole_number_parts(k, t, dbl)
        return {"n": n, "ok": ok}
    if spec.rule == "datetime":
        n, ok = J.epoch_parts(k, t)
        return {"n": n, "ok": ok}
    if spec.rule == "decimal":
        n, ok, lost = J.exact_number_parts(k, t)
        return {"n": n, "ok": ok, "lost": lost}
    if spec.rule == "text":
        return {"len": F.char_length(t)}
    if spec.rule == "http_date":
        parsed = temporal.parse_http_date(t)
        return {"p": F.coalesce(parsed, temporal.coerce_date(t)) if spec.iso else parsed}
    if spec.rule == "records":
        assert spec.element is not None
        return {"e": _element_analysis(spec.element, get("v"), k)}
    raise ValueError(f"unknown rule {spec.rule!r}")


def _stage_parsed(spec: Field, get: Getter) -> dict[str, Column]:
    if spec.rule == "datetime":
        k, t = get("k"), get("t")
        parsed = F.when(get("ok"), temporal.epoch_to_utc(get("n"))).when(
            k == J.STRING, temporal.parse_iso_datetime(t)
        )
        return {"p": parsed}
    return {}


def _stage_code(spec: Field, get: Getter) -> dict[str, Column]:
    """The first failing rule of the field, or null."""
    k = get("k")
    absent = k == J.MISSING
    is_null = k == J.NULL
    presence: list[tuple[Column, str | None]] = []
    if spec.required:
        presence = [(absent, "missing"), (is_null, "null")]
    blank = (absent | is_null, None)

    if spec.rule in ("integer", "decimal"):
        n = get("n")
        out_of_range = n.isNull() | (n < F.lit(spec.lo)) | (n > F.lit(spec.hi))
        if spec.rule == "decimal":
            whole = F.substring_index(get("t"), ".", 1).try_cast("decimal(38,0)")
            above = (n == F.lit(spec.hi)) & (whole >= F.lit(spec.hi))
            below = (n == F.lit(spec.lo)) & get("t").startswith("-")
            out_of_range = out_of_range | (get("lost") & (above | below))
        checks = [(~get("ok"), "type"), (out_of_range, "range")]
        if spec.rule == "decimal":
            checks.append((get("lost") | (F.round(n, spec.scale) != n), "scale"))
        code = _first(*presence, blank, *checks)
    elif spec.rule == "text":
        n = get("len")
        too_short = n < F.lit(spec.min_len) if spec.min_len is not None else F.lit(False)
        too_long = n > F.lit(spec.max_len) if spec.max_len is not None else F.lit(False)
        code = _first(*presence, blank, (k != J.STRING, "type"), (too_short | too_long, "length"))
    elif spec.rule == "http_date":
        code = _first(*presence, blank, (k != J.STRING, "type"), (get("p").isNull(), "format"))
    elif spec.rule == "datetime":
        code = _first(*presence, blank, (~(get("ok") | (k == J.STRING)), "type"), (get("p").isNull(), "format"))
    elif spec.rule == "records":
        first_bad = F.get(F.filter(get("e"), lambda x: x["code"].isNotNull()), 0)["code"]
        code = _first(*presence, blank, (k != J.ARRAY, "type")).otherwise(first_bad)
    else:
        raise ValueError(f"unknown rule {spec.rule!r}")
    return {"c": code}


def _typed(spec: Field, get: Getter) -> Column:
    """The typed value of a field, meaningful only when its code is null.

    ``try_cast`` gives null instead of raising under ANSI mode for values
    that failed their rule.
    """
    target = spec.spark_type()
    if spec.rule in ("integer", "decimal"):
        return get("n").try_cast(target)
    if spec.rule == "text":
        return F.when(get("k") == J.STRING, get("t"))
    if spec.rule in ("http_date", "datetime"):
        return get("p").cast(target)
    if spec.rule == "records":
        return F.transform(get("e"), lambda x: x["value"])
    raise ValueError(f"unknown rule {spec.rule!r}")


STAGES = (_stage_inputs, _stage_values, _stage_parsed, _stage_code)


def _element_analysis(contract: Contract, v: Column, k: Column) -> Column:
    """Analyse each element of a JSON array against ``contract``.

    Gives ``array<struct<code, value>>``: the element's first error code
    (``type`` when it is not an object, else its first failing field) and its
    typed value.  Each stage is one ``transform`` that carries the atoms of
    the previous ones forward in a struct.
    """
    elements = F.try_variant_get(v, "$", "array<variant>")

    carried = ["_kind"] + [f"v_{f.name}" for f in contract.fields]

    def start(e: Column) -> Column:
        return F.struct(J.kind(e).alias("_kind"), *[J.field(e, f.name).alias(f"v_{f.name}") for f in contract.fields])

    def stage(fn, names: list[str]):
        def step(x: Column) -> Column:
            added = []
            for f in contract.fields:
                for atom, expr in fn(f, lambda a, f=f: x[f"{a}_{f.name}"]).items():
                    added.append(expr.alias(f"{atom}_{f.name}"))
            return F.struct(*[x[n].alias(n) for n in names], *added)
        return step

    def finish(x: Column) -> Column:
        code = F.when(x["_kind"] != J.OBJECT, F.lit("type"))
        for f in contract.fields:
            code = F.coalesce(code, x[f"c_{f.name}"])
        value = F.struct(*[_typed(f, lambda a, f=f: x[f"{a}_{f.name}"]).alias(f.name) for f in contract.fields])
        return F.struct(code.alias("code"), value.alias("value"))

    out = F.transform(elements, start)
    for fn in STAGES:
        added = [f"{atom}_{f.name}" for f in contract.fields for atom in fn(f, lambda a: F.lit(None)).keys()]
        if added:
            out = F.transform(out, stage(fn, list(carried)))
            carried.extend(added)
    return F.when(k == J.ARRAY, F.transform(out, finish))


def validate(df: DataFrame, contract: Contract, text_col: str = "body") -> DataFrame:
    """Apply ``contract`` to the JSON text in ``text_col``.

    Adds ``record`` (the typed fields, meaningful for valid rows), ``errors``
    (one element per failing field: field, code and the offending input as
    JSON text), ``unexpected`` (top-level keys outside the contract, for rows
    that parse as one JSON object; null otherwise) and ``valid``.

    Plain records (see :mod:`cinelake.operators.plain`) are told by one typed parse. The rules
    then see no text for them, which costs little; only the other records are judged in full.

    The rules run as a few chained projections of per-field atoms; the
    optimizer keeps them apart because later steps use them many times.
    Everything stays one narrow, code-generated stage with no Python.
    """
    base = list(df.columns)
    text = F.col(text_col)
    staged = df.withColumn("_parsed", plain.parse(text, contract)).withColumn("_typed", plain.record(F.col("_parsed"), contract))
    staged = staged.withColumn("_plain", plain.is_sound(text, F.col("_parsed"), F.col("_typed"), contract)).drop("_parsed")
    staged = staged.withColumn("_text", F.when(~F.col("_plain"), text))
    # Fields are read from the parsed text where they lie; taking the record out first would copy it.
    staged = staged.withColumn("_v", J.parse_enclosed(F.col("_text")))
    staged = staged.withColumn("_obj", F.col("_v").isNotNull() & J.is_object_text(F.col("_text")))
    staged = staged.select(
        "*", *[F.when(F.col("_obj"), J.field(F.col("_v"), f.name, "$[0]")).alias(f"v_{f.name}") for f in contract.fields]
    )

    def getter(f: Field) -> Getter:
        return lambda a: F.col(f"{a}_{f.name}")

    for fn in STAGES:
        added = [expr.alias(f"{atom}_{f.name}") for f in contract.fields for atom, expr in fn(f, getter(f)).items()]
        if added:
            staged = staged.select("*", *added)

    typed_cols, error_cols = [], []
    for f in contract.fields:
        get = getter(f)
        code = get("c")
        typed_cols.append(F.when(code.isNull(), _typed(f, get)).cast(f.spark_type()).alias(f.name))
        error_cols.append(
            F.when(
                code.isNotNull(),
                F.struct(F.lit(f.name).alias("field"), code.alias("code"), J.as_json(get("v")).alias("input")),
            )
        )
    malformed = F.array(
        F.struct(F.lit(RECORD_FIELD).alias("field"), F.lit(MALFORMED).alias("code"), F.lit(None).cast("string").alias("input"))
    )
    errors = F.when(F.col("_obj"), F.array_compact(F.array(*error_cols))).otherwise(malformed)
    declared = F.array(*[F.lit(n) for n in contract.field_names])
    unexpected = F.when(F.col("_obj"), F.array_except(F.json_object_keys(F.col("_text")), declared))

    staged = staged.select(
        *[F.col(c) for c in base],
        F.when(F.col("_plain"), F.col("_typed")).otherwise(F.struct(*typed_cols)).alias("record"),
        F.when(F.col("_plain"), F.array().cast(ERRORS_TYPE)).otherwise(errors.cast(ERRORS_TYPE)).alias("errors"),
        F.when(F.col("_plain"), F.array().cast("array<string>")).otherwise(unexpected).alias("unexpected"),
    )
    # The result passes through a one-row generator.  Filters on its output
    # (valid or not) then stay above it instead of being pushed down and
    # inlined into the rule expressions, which would compute every rule twice
    # and blow up the plan.
    result = F.struct(
        F.col("record"), F.col("errors"), F.col("unexpected"), (F.size("errors") == 0).alias("valid")
    )
    return staged.select(*[F.col(c) for c in base], F.inline_outer(F.array(result)))


def valid_records(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed fields of valid rows, with the columns in ``keep`` in front."""
    keep = keep or []
    return validated.filter("valid").select(*keep, "record.*")


def invalid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("valid"))


def error_rows(validated: DataFrame, keep: list[str]) -> DataFrame:
    """One row per failing field of each invalid record."""
    return validated.filter(~F.col("valid")).select(*keep, F.inline("errors"))


def drift_rows(validated: DataFrame, keep: list[str]) -> DataFrame:
    """One row per undeclared top-level key of each record that parses as one object."""
    return validated.select(*keep, F.explode("unexpected").alias("field"))
