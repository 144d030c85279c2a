"""Column expressions shared by the operators.

All of them are built from Spark built-ins so they stay inside whole-stage
code generation, and none depends on the session time zone unless its name
says so.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_column(value) -> Column:
    """Turn a column name, Column or plain value into a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def instant(value) -> Column:
    """A TIMESTAMP column for an instant.

    Accepts a Column, an aware ``datetime``, a naive ``datetime`` (read as
    UTC) or an ISO string (read as UTC when it has no offset).  Python
    datetimes are turned into epoch microseconds first, so the result never
    depends on the time zone of the Python process or of the session.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds, fraction dropped.

    A TIMESTAMP_NTZ wall-clock value is read as UTC and a TIMESTAMP is an
    instant, so the result is the same in any session time zone.
    """
    return F.unix_timestamp(ts)


def wall_date(ts: Column) -> Column:
    """Calendar date of a wall-clock (TIMESTAMP_NTZ) value."""
    return F.to_date(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_instant_of_wall(ts: Column) -> Column:
    """The instant a wall-clock value names when read as UTC, to the second."""
    return F.timestamp_seconds(F.unix_timestamp(ts))


def pct(numerator: Column, denominator: Column) -> Column:
    """``round(a / b * 100, 2)`` in double, half away from zero."""
    return F.round(numerator.cast("double") / denominator.cast("double") * F.lit(100.0), 2)


def key_text(key: Column) -> Column:
    """A key as text: decimal digits without padding, or ``'None'`` for NULL."""
    return F.coalesce(key.cast("string"), F.lit("None"))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (not just the blank)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical_code(text: Column) -> Column:
    """Free text as a code: stripped, upper-cased, internal blanks as ``_``."""
    return F.regexp_replace(F.upper(strip_space(text)), r"\s+", "_")


def name_key(text: Column) -> Column:
    """A name for matching: stripped, white space runs made one blank, lower case."""
    return F.lower(F.regexp_replace(strip_space(text), r"\s+", " "))
