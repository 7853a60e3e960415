"""Serialising typed records back to JSON lines, and cleaning values before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions import temporal

JSON_OPTIONS = {"ignoreNullFields": "false"}


def wire_column(c: Column, dtype: T.DataType) -> Column:
    """How one typed value appears in a JSON line.

    Decimals become strings so that no reader turns them into binary floats;
    UTC wall times become ISO text without a zone; dates become ISO dates.
    Nested structs and arrays keep their shape.
    """
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return temporal.format_utc(c.cast("timestamp_ntz"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c


def wire_type(dtype: T.DataType) -> T.DataType:
    """The type a value has on the wire (see :func:`wire_column`)."""
    if isinstance(dtype, (T.DecimalType, T.TimestampNTZType, T.TimestampType, T.DateType)):
        return T.StringType()
    return dtype


def records_to_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One compact JSON object per row, keys in column order, nulls written as null.

    Non-ASCII text is written as itself, not as escapes.
    """
    columns = columns or df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [wire_column(F.col(c), fields[c]).alias(c) for c in columns]
    return F.to_json(F.struct(*parts), JSON_OPTIONS)


def from_wire(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns read with :func:`wire_type` back to their declared types."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        # Only the values written as text change type; nested values keep their shape.
        out.append((c.cast(f.dataType) if wire_type(f.dataType) != f.dataType else c).alias(f.name))
    return df.select(*out)


def wire_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, wire_type(f.dataType), True) for f in schema.fields])


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn NaN in floating-point columns into SQL null before a load."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
