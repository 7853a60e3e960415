"""Column functions over JSON text parsed into Spark's VARIANT type.

Spark's casts are lenient in ways a record contract must not be: booleans
become 1, ``12.5`` rounds to 13 on a cast to an integral decimal, a number is
turned into its text when a string is asked for.  The helpers here first name
the JSON kind of a value and only then extract it, so every rule can tell a
wrong kind from a wrong value.  All of them are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by :func:`kind`.
MISSING = "missing"
NULL = "null"
INTEGER = "integer"
DECIMAL = "decimal"
DOUBLE = "double"
STRING = "string"
BOOLEAN = "boolean"
OBJECT = "object"
ARRAY = "array"
NUMERIC_KINDS = (INTEGER, DECIMAL, DOUBLE)

INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
WHOLE_NUMBER_TEXT = r"^-?[0-9]+\z"
NUMBER_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_enclosed(text: Column) -> Column:
    """Parse JSON text as the first element of an array; null when it is not exactly one JSON value or repeats a key.

    Spark's parser stops after the first value. So the text is parsed as the first of two
    array elements; the second, a hash of the text, is only found if nothing follows the value.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(both, "$[1]", "bigint") == mark) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, both)


def parse(text: Column) -> Column:
    """Parse JSON text; null when it is not exactly one JSON value or repeats a key."""
    return F.variant_get(parse_enclosed(text), "$[0]", "variant")


def is_object_text(text: Column) -> Column:
    """Whether valid JSON text is an object, told by its first character."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def field(v: Column, name: str, within: str = "$") -> Column:
    """The value of key ``name`` of the object at ``within`` as a VARIANT; SQL null when absent."""
    return F.variant_get(v, f"{within}.{name}", "variant")


OTHER = "other"

# Leading word of ``schema_of_variant`` output, mapped to a JSON kind.
_KIND_BY_SCHEMA_HEAD = {
    "BIGINT": INTEGER,
    "INT": INTEGER,
    "SMALLINT": INTEGER,
    "TINYINT": INTEGER,
    "DECIMAL": DECIMAL,
    "DOUBLE": DOUBLE,
    "FLOAT": DOUBLE,
    "STRING": STRING,
    "BOOLEAN": BOOLEAN,
    "OBJECT": OBJECT,
    "ARRAY": ARRAY,
    "VOID": NULL,
}


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT value, or ``missing`` for SQL null.

    The schema text is computed once and looked up in a literal map, so the
    expression stays small even when it is nested inside lambdas.
    """
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    lookup = F.create_map(*[F.lit(x) for pair in _KIND_BY_SCHEMA_HEAD.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, head), F.when(v.isNull(), F.lit(MISSING)).otherwise(F.lit(OTHER)))


def as_text(v: Column) -> Column:
    """The value as text: strings as they are, numbers in their exact decimal form."""
    return F.try_variant_get(v, "$", "string")


def as_json(v: Column) -> Column:
    """The value written back as compact JSON text, for error reports."""
    return F.when(v.isNotNull(), F.to_json(v))


def whole_number_parts(k: Column, text: Column, dbl: Column, accept_strings: bool = True) -> tuple[Column, Column]:
    """Read an integer the way a lax contract does, from a value's kind, text and double form.

    Accepts JSON integers, numbers whose fraction is zero (``7.0``) and,
    optionally, strings holding an integer literal (``"7"``).  Returns the
    exact value as ``decimal(38,0)`` (null when it does not fit) and whether
    the kind and shape were acceptable.  Booleans are never numbers.
    """
    is_whole_double = (k == DOUBLE) & (dbl == F.rint(dbl))
    exact_kind = (k == INTEGER) | ((k == DECIMAL) & text.rlike(WHOLE_NUMBER_TEXT))
    ok = exact_kind | is_whole_double
    value = F.when(exact_kind, text.try_cast("decimal(38,0)")).when(is_whole_double, dbl.try_cast("decimal(38,0)"))
    if accept_strings:
        literal = (k == STRING) & text.rlike(INTEGER_LITERAL)
        ok = ok | literal
        value = value.when(literal, text.try_cast("decimal(38,0)"))
    return value, ok


def epoch_parts(k: Column, text: Column) -> tuple[Column, Column]:
    """A JSON integer as ``decimal(38,0)``, and whether it is one; those beyond 64 bits are held as decimals."""
    ok = (k == INTEGER) | (k.isin(DECIMAL, DOUBLE) & text.rlike(r"^-?[0-9]{19,}\z"))
    return F.when(ok, text.try_cast("decimal(38,0)")), ok


def exact_number_parts(k: Column, text: Column) -> tuple[Column, Column, Column]:
    """Read a number exactly, from a JSON number or a numeric string, given its kind and text.

    Returns the value as ``decimal(38,18)`` (null when it does not fit),
    whether the kind was acceptable, and whether digits beyond the 18th
    decimal were lost.  Doubles go through their shortest
    decimal text, so ``1e-1`` reads as exactly 0.1.
    """
    numeric = k.isin(*NUMERIC_KINDS)
    ok = numeric | ((k == STRING) & text.rlike(NUMBER_LITERAL))
    value = F.when(ok, text.try_cast("decimal(38,18)"))
    with_exponent = text.rlike("[eE]") & (text.try_cast("double") != value.cast("double"))
    return value, ok, text.rlike(r"\.[0-9]{18}[0-9]*[1-9]") | with_exponent
