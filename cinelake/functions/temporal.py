"""Date and time parsing for untrusted text, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP date, as in RFC 7231: weekday, day, month name, year, time, "GMT".
HTTP_DATE = r"^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT\z"
HTTP_DATE_BODY_PATTERN = "dd MMM yyyy HH:mm:ss"

# ISO-8601 date-time with an optional fraction and an optional zone offset.
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Epoch numbers whose magnitude exceeds this are taken as milliseconds.
EPOCH_MILLIS_ABOVE = 2e10
# Largest epoch-millisecond magnitude taken as a time (year 9999).
MAX_EPOCH_MILLIS = 253402300799000


def parse_http_date(text: Column) -> Column:
    """``Tue, 14 Mar 2006 00:00:00 GMT`` to a date; null for any other shape.

    Weekday names cannot be parsed by Spark's datetime patterns, so the
    weekday and the zone name are stripped by the regular expression and
    only the day, month, year and time are parsed.  Impossible dates such as
    31 February give null.
    """
    body = F.regexp_extract(text, HTTP_DATE, 1)
    parsed = F.try_to_timestamp(body, F.lit(HTTP_DATE_BODY_PATTERN))
    return F.when(text.rlike(HTTP_DATE), parsed.cast("date"))


def coerce_date(text: Column) -> Column:
    """Bronze date text to a date; unparseable text becomes null and the row stays."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_iso_datetime(text: Column) -> Column:
    """ISO-8601 text to a UTC wall time (``timestamp_ntz``); null when it does not parse.

    An offset (``Z``, ``+02:00``) shifts the time to UTC; text without one is
    taken as UTC.  The shape is checked first because Spark also casts bare
    times or years to timestamps.  Requires a UTC session (see
    :func:`cinelake.session.prepare`).
    """
    instant = text.try_cast("timestamp")
    return F.when(text.rlike(ISO_DATETIME), instant.cast("timestamp_ntz"))


def epoch_to_utc(value: Column) -> Column:
    """Epoch seconds, or milliseconds above 2e10 in magnitude, to a UTC wall time."""
    magnitude = F.abs(value)
    micros = (
        F.when(magnitude <= F.lit(EPOCH_MILLIS_ABOVE), value.cast("bigint") * F.lit(1000000))
        .when(magnitude < F.lit(MAX_EPOCH_MILLIS), value.cast("bigint") * F.lit(1000))
    )
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def format_utc(ts: Column) -> Column:
    """A UTC wall time as ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` when the fraction is not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros)))
