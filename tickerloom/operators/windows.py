"""Window operators for daily time series.

Inputs have one row per series and date, so the date range bounds each window partition regardless
of key skew in the raw data. Spark recomputes a sliding frame for every row; the long windows here
need only a few operations per row instead.
"""

from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    row_number,
    unix_date,
    when,
)

# Both trailing-range sorts buffer a task's rows and their replicas at once, about 400 bytes per row.
RANGE_ROWS_PER_TASK = 250_000


def series_window(*series: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*series).orderBy("date")


def cumulative_window(*series: str) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return series_window(*series).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def rolling_first(points: int, value_col: str, series: str) -> Column:
    """Return the first value in a trailing window of up to ``points`` rows, including this row."""
    return coalesce(
        lag(value_col, points - 1).over(series_window(series)),
        first(value_col).over(cumulative_window(series)),
    )


def with_moving_means(
    rows: DataFrame, series: str, value_col: str, **points: int
) -> DataFrame:
    """Add a moving average column per ``name=window_size`` keyword; null until the window is full.

    A window of n points is summed as about sqrt(n) blocks of sqrt(n) points. Nothing is subtracted,
    so unlike with running totals, an outlier causes no rounding error after it leaves the window.
    """
    window = series_window(series)
    block_sums, means = {}, {}
    for name, window_size in points.items():
        block_size = max(
            w for w in range(1, isqrt(window_size) + 1) if window_size % w == 0
        )
        block_sums[name] = F.sum(value_col).over(window.rowsBetween(1 - block_size, 0))
        total = sum(
            (
                lag(name, k).over(window)
                for k in range(block_size, window_size, block_size)
            ),
            col(name),
        )
        means[name] = when(
            row_number().over(window) >= window_size, total / window_size
        )
    return rows.withColumns(block_sums).withColumns(means)


def with_trailing_range(
    rows: DataFrame,
    series: str,
    high: str,
    low: str,
    days: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``earlier_rows``, ``earlier_high`` and ``earlier_low`` over the ``days`` before each row.

    Dates are bucketed into blocks of ``days`` days. A row's window is then a prefix of its own
    block plus a suffix of the previous one: two running aggregates in opposite directions
    (van Herk, 1992). To compute the suffix, each row is replicated into the next block.

    The partition count is based on row count, because shuffle size is a poor estimate of sort
    memory. Pass ``row_count``, or an upper bound on it, to avoid a ``count()`` action.
    """
    row_count = rows.count() if row_count is None else row_count
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_replica = col("echo")
    epoch_day = unix_date("date")
    bucketed_df = (
        rows.repartition(
            max(parallelism, ceil(row_count / RANGE_ROWS_PER_TASK)), series
        )
        .withColumn("echo", explode(lit([False, True])))
        .withColumn("block", floor(epoch_day / days) + is_replica.cast("int"))
        .withColumn("place", pmod(epoch_day, lit(days)) * 2 + is_replica.cast("int"))
    )
    block_window = Window.partitionBy(series, "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scans = [
        (~is_replica, block_window.orderBy("place")),
        (is_replica, block_window.orderBy(desc("place"))),
    ]
    counts = [count_if(condition).over(frame) for condition, frame in scans]
    highs = [
        F.max(when(condition, col(high))).over(frame) for condition, frame in scans
    ]
    lows = [F.min(when(condition, col(low))).over(frame) for condition, frame in scans]
    trailing_cols = {
        "earlier_rows": counts[0] + counts[1],
        "earlier_high": greatest(*highs),
        "earlier_low": least(*lows),
    }
    return (
        bucketed_df.withColumns(trailing_cols)
        .filter(~is_replica)
        .drop("echo", "block", "place")
    )
