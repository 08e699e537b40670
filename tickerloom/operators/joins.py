"""Skew-tolerant lookup, range and as-of joins that avoid nested-loop execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    greatest,
    isnull,
    last,
    least,
    lit,
    month,
    sequence,
    year,
)

# Dates outside these years are clamped to the first or last month bucket, which bounds the bucket
# count of an open-ended or mistyped interval. The exact range predicate still applies to all rows.
_FIRST_MONTH, _LAST_MONTH = 1900 * 12, 2100 * 12


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table of any size.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions.
    However, it does not split a join that shares its partitioning with an upstream or downstream
    aggregation. Adding a hash of the keys as an extra join key forces a separate partitioning.
    """
    left, right = (
        side.withColumn("key_digest", F.hash(*keys)) for side in (df, lookup)
    )
    return left.join(right, [*keys, "key_digest"], how).drop("key_digest")


def _month_bucket(date_col: str) -> Column:
    """Return a date's clamped month index. Null (an open end) maps to the last bucket."""
    month_index = year(date_col) * 12 + month(date_col)
    return greatest(least(month_index, lit(_LAST_MONTH)), lit(_FIRST_MONTH))


def join_intervals(
    points: DataFrame,
    date_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals containing its date (inclusive; a null end is unbounded).

    Intervals are exploded to one row per month they overlap, which replaces the nested loop of a
    plain range join with an equi-join on the month bucket.
    """
    months = sequence(_month_bucket(start_col), _month_bucket(end_col))
    in_range = (col(date_col) >= col(start_col)) & (
        isnull(end_col) | (col(date_col) <= col(end_col))
    )
    return points.join(
        intervals.withColumn("month_bucket", explode(months)),
        (_month_bucket(date_col) == col("month_bucket")) & in_range,
        how,
    ).drop("month_bucket")


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the key's latest ``value_col`` on or before each row's date, or null if there is none.

    Both inputs must be unique by key and date, so the date range bounds each window partition.
    """
    window = Window.partitionBy(key).orderBy(date_col, asc_nulls_first("asks"))
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("asks", lit(True))
        .unionByName(history.select(key, date_col, value_col), allowMissingColumns=True)
        .withColumn(value_col, last(value_col, ignorenulls=True).over(cumulative_frame))
        .filter("asks")
        .drop("asks")
    )
