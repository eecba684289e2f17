"""Validation and conversion of decoded attribute strings to their declared types.

A value converts only if it is written the way the type is declared:

* INTEGER: an optional sign and decimal digits that fit in 64 bits.
* DATETIME: ``YYYY-MM-DD``, optionally followed by ``T`` or a space and ``hh:mm:ss`` with up to
  six fraction digits; it must name a real calendar time and carries no zone.  The result is
  a ``TIMESTAMP_NTZ`` holding the wall-clock time as written, so the session time zone never
  shifts it.
* BOOLEAN: ``true``, ``false``, ``1`` or ``0`` in any case.
* STRING: any text, including the empty string.

Spark's own casts are more lenient (they trim, accept a bare year, drop zone offsets), so each
cast is guarded by the pattern of its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qadump.schemas import BOOLEAN, DATETIME, INTEGER, STRING

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DATETIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false|1|0)\z"


def _as_integer(value: Column) -> Column:
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))


def _as_datetime(value: Column) -> Column:
    return F.when(value.rlike(DATETIME_PATTERN), value.try_cast("timestamp_ntz"))


def _as_boolean(value: Column) -> Column:
    return F.when(value.rlike(BOOLEAN_PATTERN), F.lower(value).isin("true", "1"))


def convert(value: Column, type_name: str) -> Column:
    """Typed value of a decoded string, or NULL when it is absent or does not convert."""
    if type_name == INTEGER:
        return _as_integer(value)
    if type_name == DATETIME:
        return _as_datetime(value)
    if type_name == BOOLEAN:
        return _as_boolean(value)
    if type_name == STRING:
        return value
    raise ValueError(f"unknown declared type {type_name!r}")
