"""Date parsing and UTC calendar helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    quarter,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
    year,
)

from tickerloom.functions.columns import column_rule
from tickerloom.functions.text import padded_pattern, trim

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_TIMESTAMP_PATTERN = padded_pattern(rf"({_ISO_DATE_PATTERN})(?:{_TIME_PATTERN}Z?)?")
_OFFSET_TIMESTAMP_PATTERN = padded_pattern(
    rf"{_ISO_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d"
)
_US_DATE_PATTERN = padded_pattern(rf"(\d\d)/(\d\d)/({_YEAR_PATTERN})")


@column_rule
def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(instant) * SECONDS_PER_HOUR)


@column_rule
def parse_date(text: Column) -> Column:
    """Parse a string as a UTC date, returning null for unsupported formats and invalid dates.

    Supports ``yyyy-MM-dd``, ``MM/dd/yyyy`` and ``yyyy-MM-dd HH:mm:ss``, the last with a space or
    ``T`` separator and an optional ``Z`` or offset. The common ISO date format is tried first,
    without trimming.
    """
    iso_date = (
        when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text)
        .when(
            text.rlike(_UTC_TIMESTAMP_PATTERN),
            regexp_extract(text, _UTC_TIMESTAMP_PATTERN, 1),
        )
        .when(
            text.rlike(_US_DATE_PATTERN),
            regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2"),
        )
    )
    offset_timestamp = when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), trim(text))
    return coalesce(
        iso_date.try_cast("date"), utc_day(offset_timestamp.try_cast("timestamp"))
    )


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month and day-of-month columns for a date."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the date dimension columns. Weekdays are numbered from Monday (0) to Sunday (6)."""
    return {
        **date_parts(date_col),
        "day_of_week": weekday(date_col),
        "quarter": quarter(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def year_month_key(date_col: Column | str) -> Column:
    """Return the year and month of a date as an integer key, such as 202401."""
    return year(date_col) * 100 + month(date_col)
