"""String cleaning helpers: trimming, null handling, lookup keys and title casing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tickerloom.functions.columns import column_rule

# Placeholders for missing values in source exports, matched case-insensitively.
NULL_TOKENS = ("NAN", "NONE")
UNKNOWN = "Unknown"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def padded_pattern(pattern: str) -> str:
    """Anchor a regex to the whole string, allowing leading and trailing whitespace."""
    return rf"\A{_WHITESPACE_PATTERN}*+{pattern}{_WHITESPACE_PATTERN}*+\z"


def has_boundary_chars_in(text: Column, first_range: str, last_range: str) -> Column:
    """Return whether the first and last characters fall within the given ASCII ranges.

    Each range is a two-character string of inclusive bounds. This cheap check lets clean values
    skip the expensive regex path.
    """
    starts_in_range = (text >= first_range[0]) & (text < chr(ord(first_range[1]) + 1))
    return starts_in_range & substring(text, -1, 1).between(*last_range)


@column_rule
def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, _TRIM_PATTERN, "")


@column_rule
def clean_text(text: Column) -> Column:
    """Trim a string, returning null if the result is empty or a null token."""
    is_clean = has_boundary_chars_in(text, "!~", "!~") & ~upper(text).isin(*NULL_TOKENS)
    is_missing = text.rlike(padded_pattern(f"(?i:{'|'.join(NULL_TOKENS)})?"))
    return when(is_clean, text).when(~is_missing, trim(text))


@column_rule
def upper_key(text: Column) -> Column:
    """Normalize a ticker or security identifier to an uppercase key, or null if missing."""
    return upper(clean_text(text))


@column_rule
def lower_key(text: Column) -> Column:
    """Normalize a company name to a lowercase key, or null if missing."""
    return lower(clean_text(text))


@column_rule
def title_case(text: Column) -> Column:
    """Capitalize each sequence of letters, returning null for missing values.

    For example, ``o'neil 3d`` becomes ``O'Neil 3D``. ``initcap`` is unsuitable because it treats
    only spaces as word boundaries.
    """

    def capitalize(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(r"^\p{L}"), word).otherwise(token)

    tokens = regexp_extract_all(clean_text(text), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize), "")


def title_or_unknown(text: Column | str) -> Column:
    """Title-case a category name, defaulting to ``Unknown`` if it is missing."""
    return coalesce(title_case(text), lit(UNKNOWN))
