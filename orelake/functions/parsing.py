"""Strict parsers for raw strings. Malformed values become null and never raise.

Spark's casts are too lenient for feed data ('2024-1' is accepted as a date), so each cast is
guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelake.schemas import MONEY

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER = r"[+-]?\d{1,18}"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?\d++)?"
_MONEY_WHOLE_DIGITS, _MONEY_DECIMALS = 16, 2


def _matches_fully(text: Column, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{pattern}\z"))


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap a `select` expression to block pushdown of later filters on it, preserving its value.

    Catalyst would otherwise inline the parsing expression into the filter and evaluate it twice
    per row. It never pushes a filter below the generator that produces the filtered column.
    """
    return F.explode(F.array(column))


def is_integer(text: Column | str) -> Column:
    """Check whether the text is an integer guaranteed to fit in a bigint."""
    return _matches_fully(F.trim(text), _INTEGER)


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number of any length, excluding NaN and Infinity."""
    return _matches_fully(F.trim(text), _NUMBER)


def parse_amount(text: Column | str) -> Column:
    """Parse a decimal number as a monetary amount, rounding half up. Return null on overflow."""
    text = F.trim(text)
    # Casting expands scientific notation, so a huge exponent could stall a task for hours.
    magnitude = _order_of_magnitude(text)
    with_exponent = F.when(magnitude.isNull() | (magnitude < -_MONEY_DECIMALS), "0")
    with_exponent = with_exponent.when(magnitude <= _MONEY_WHOLE_DIGITS, text)
    in_range = F.when(text.contains("e") | text.contains("E"), with_exponent).otherwise(
        text
    )
    return F.when(_matches_fully(text, _NUMBER), in_range.try_cast(MONEY))


def _order_of_magnitude(number: Column) -> Column:
    """For scientific notation, return the smallest n with abs(number) < 10**n, or null for zero."""
    integer_digits = F.length(F.regexp_extract(number, r"\A[+-]?0*+(\d*)", 1))
    zeros_after_point = F.length(F.regexp_substr(number, F.lit(r"\.0*+[1-9]"))) - 2
    exponent = F.regexp_extract(number, "[eE](.*)", 1).try_cast("double")
    return exponent + F.when(integer_digits > 0, integer_digits).otherwise(
        -zeros_after_point
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    text = F.trim(text)
    return F.when(_matches_fully(text, _DATE), text.try_cast("date"))


def parse_utc_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Assume UTC if it has no offset."""
    text = F.trim(text)
    local_time = F.when(
        _matches_fully(text, _TIMESTAMP), text.try_cast("timestamp_ntz")
    )
    sign = F.substring(text, -6, 1)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = hours * 60 + minutes
    minutes_to_utc = F.when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    return F.timestamp_add("MINUTE", minutes_to_utc, local_time)


def parse_slashed_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy/MM/dd format."""
    return parse_date(F.translate(text, "/-", "-/"))


def parse_epoch_milliseconds(text: Column | str) -> Column:
    """Parse exactly 13 digits as milliseconds since the Unix epoch, in UTC."""
    text = F.trim(text)
    epoch_ms = F.when(_matches_fully(text, r"\d{13}"), text.cast("bigint"))
    return F.expr("timestamp_ntz '1970-01-01'") + epoch_ms * F.expr(
        "INTERVAL '0.001' SECOND"
    )
