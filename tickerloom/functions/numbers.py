"""Column expressions for parsing, comparing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    isnull,
    lit,
    nanvl,
    translate,
    try_divide,
    when,
)

from tickerloom.functions.columns import column_rule
from tickerloom.functions.text import has_boundary_chars_in, padded_pattern, trim

_NUMBER_PATTERN = padded_pattern(r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+")
_INTEGER_PATTERN = padded_pattern(r"[+-]?+\d++")
NOT_AVAILABLE = "N/A"


@column_rule
def finite(value: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    # Infinity times zero is NaN. Unlike a ``when``, this form lets Spark compute the value once.
    return nanvl(value + value * 0.0, lit(None))


@column_rule
def number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    Accepts ASCII digits with an optional sign, decimal point and exponent. A plain cast would
    also accept ``2f``, ``0x1p3`` and ``NaN``. None of those both starts with 1-9 and ends in a
    digit, so values that do can skip the expensive regex check.
    """
    use_fast_path = has_boundary_chars_in(text, "19", "09") & ~text.contains(",")
    numeric_text = when(use_fast_path, text).when(
        text.rlike(_NUMBER_PATTERN), trim(text)
    )
    return finite(numeric_text.try_cast("double"))


@column_rule
def lenient_number(text: Column) -> Column:
    """Parse a number, ignoring comma thousands separators and percent signs."""
    return number(translate(text, ",%", ""))


@column_rule
def count_or_zero(text: Column) -> Column:
    """Parse a number and truncate it to a bigint, returning 0 if it is invalid or overflows."""
    value = number(text)
    return coalesce(when(value < 2.0**63, value.try_cast("bigint")), lit(0))


@column_rule
def integer(text: Column) -> Column:
    """Parse optionally signed digits as an exact bigint, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), trim(text).try_cast("bigint"))


@column_rule
def positive(value: Column) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return when(value > 0, value)


def relative_change(previous: Column | str, current: Column | str) -> Column:
    """Return ``current / previous - 1``, or null if ``previous`` is zero."""
    return try_divide(current, previous) - 1


def percent_change(previous: Column | str, current: Column | str) -> Column:
    """Return the relative change as a percentage."""
    return relative_change(previous, current) * 100


def _format_or_default(fmt: str, value: Column | str, default: str) -> Column:
    return when(isnull(value), default).otherwise(format_string(fmt, value))


def score_text(value: Column | str) -> Column:
    """Format a rating or score for display, such as ``4.0``."""
    return _format_or_default("%.1f", value, NOT_AVAILABLE)


def price_text(value: Column | str) -> Column:
    """Format a price for display, such as ``$1204.50``."""
    return _format_or_default("$%.2f", value, f"${NOT_AVAILABLE}")


def percent_text(value: Column | str) -> Column:
    """Format a percentage for display, such as ``12.30%``."""
    return _format_or_default("%.2f%%", value, NOT_AVAILABLE)
