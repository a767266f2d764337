"""Strict parsers for numbers and booleans, and helpers for missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept strings such as '5d', '0x1p3' and 'NaN', so validate the format first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Strings that are safe to cast directly: no letters, and too few digits to overflow.
_PLAIN_NUMBER_PATTERN = r"\A[0-9.-]{0,300}\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def positive(value: Column) -> Column:
    """Return the value if it is positive, else null. Cleaned rows use 0 for an unknown price or count."""
    return F.when(nan_to_null(value) > 0, value)


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def _to_finite_double(text: Column) -> Column:
    # Modulo infinity preserves finite values and turns the others into NaN. Unlike a comparison, it
    # references the cast only once, so the string is not parsed twice.
    return nan_to_null(text.try_cast("double") % math.inf)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, ignoring surrounding spaces. Return null if invalid."""
    return _to_finite_double(F.when((text != "") & text.rlike(_DECIMAL_PATTERN), text))


def to_numbers(columns: Sequence[Column]) -> Column:
    """Parse columns into an array as :func:`to_number` does. A combined check lets most rows skip per-column checks."""
    is_plain = F.concat_ws("", *columns).rlike(_PLAIN_NUMBER_PATTERN)
    return F.when(is_plain, F.array(*columns).try_cast("array<double>")).otherwise(
        F.transform(F.array(*columns), to_number)
    )


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer in ASCII digits, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_flag(text: Column) -> Column:
    """Parse 'true' or 'false' as a boolean, ignoring case. Return null for anything else."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def number_from_digits(text: Column) -> Column:
    """Parse a number from only the ASCII digits in the text: '1,000+' becomes 1000 and '12.0' becomes 120."""
    return _to_finite_double(F.regexp_replace(text, "[^0-9]+", ""))


def number_without_commas(text: Column) -> Column:
    """Parse a number after removing thousands separators: '1,250' becomes 1250 and '1,000+' becomes null."""
    return to_number(F.replace(text, F.lit(",")))
