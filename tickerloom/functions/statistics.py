"""Aggregates that distinguish a constant series from one with very low variance.

Merging partial moments introduces floating-point error, and in ANSI mode ``corr`` raises on
constant input. Comparing the minimum and maximum detects a constant series exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    regr_slope,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def has_multiple_values(value: Column) -> Column:
    """Return whether the group contains at least two distinct non-null values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation.

    The result is exactly 0 for constant input, and null for fewer than two values.
    """
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) >= 2, 0.0
    )


def slope(y: Column, x: Column) -> Column:
    """Return the OLS slope of ``y`` on ``x`` (with an intercept), or null if ``x`` is constant."""
    return when(has_multiple_values(x), regr_slope(y, x))


def correlation(y: Column, x: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(y, x), stddev_product),
    )
