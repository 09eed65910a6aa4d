"""Strict string parsing: values that do not match the expected format become null.

Spark's casts alone are too permissive. They accept padding, exponents, time zones and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_TIME = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?"
_INTEGER = r"-?\d+"
_DECIMAL = r"-?\d+(\.\d+)?"
_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    # Modulo maps infinity to NaN and preserves other values. Unlike a conditional, it references the input once.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, or a ``yyyy-MM-dd`` date as midnight."""
    return _cast_if_matches(text, _TIME, "timestamp_ntz")


def parse_postal_prefix(text: Column) -> Column:
    """Parse one to nine digits as an integer, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), r"\d{1,9}", "int")


def parse_json_number(text: Column) -> Column:
    """Parse a finite JSON number as a double."""
    return finite_or_null(_cast_if_matches(text, _JSON_NUMBER, "double"))


def is_whole_number(text: Column) -> Column:
    """Check whether a JSON number is an integer from its digits, since casting to double can lose the fraction."""
    integer, fraction, exponent = (
        F.regexp_extract(text, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    n_significant = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    return (
        ~text.rlike("[.eE]")
        | (n_significant == 0)
        | (n_significant <= F.length(integer) + shift)
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field as ``data_type``. Return null if it is malformed or overflows. Decimals round half up."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_time(text)
    number = _cast_if_matches(
        text, _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL, data_type
    )
    return finite_or_null(number) if isinstance(data_type, DoubleType) else number
