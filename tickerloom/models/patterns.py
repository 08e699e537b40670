"""Discover recurring price patterns and measure the trends that followed them.

The trailing weeks of a series are encoded as a short string using Symbolic Aggregate Approximation
(SAX; Lin et al., 2003): ``aacc`` is a step up, ``caac`` a dip. Matching patterns can then be
grouped in a single aggregation, with no pairwise comparison of subsequences.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import (
    FALLING,
    RISING,
    SIDEWAYS,
    TREND_WINDOW_SIZE,
    trend_label,
)
from tickerloom.operators.windows import series_window
from tickerloom.plans.cleaning.prices import INDEX_SERIES, read_series

TEST_START_DATE = date(2023, 1, 1)
LETTERS, POINTS_PER_LETTER = 5, 5
# Breakpoint between letters a, b and c, in standard deviations (normal distribution tertiles).
SAX_BREAKPOINT = 0.43
# Minimum sample size and significance for a pattern to count as a trend signal.
MIN_OCCURRENCES = 30
MIN_Z_SCORE = 3.0


def with_shapes(points: DataFrame) -> DataFrame:
    """Add ``shape``, the SAX word for each row's trailing window; null until the window is full."""
    window = series_window("series")
    segment_means = {
        f"part_{n}": lag("smooth", (LETTERS - 1 - n) * POINTS_PER_LETTER).over(window)
        for n in range(LETTERS)
    }
    relative_changes = [col(name) / col("smooth") - 1 for name in segment_means]
    deviations = [change - col("centre") for change in relative_changes]
    bound = col("bound")
    letters = [
        when(x < -bound, "a").when(x > bound, "c").otherwise("b") for x in deviations
    ]
    has_full_window = row_number().over(window) >= LETTERS * POINTS_PER_LETTER
    moving_avg = avg("value").over(window.rowsBetween(1 - POINTS_PER_LETTER, 0))
    return (
        points.withColumn("smooth", moving_avg)
        .withColumns({**segment_means, "is_whole": has_full_window})
        .withColumn("centre", sum(relative_changes) / LETTERS)
        .withColumn(
            "bound", SAX_BREAKPOINT * sqrt(sum(x * x for x in deviations) / LETTERS)
        )
        .select(*points.columns, when(col("is_whole"), concat(*letters)).alias("shape"))
    )


def _find_occurrences(points: DataFrame, test_from: date) -> DataFrame:
    """Return the first row of each consecutive run of a pattern, with its forward ``trend``.

    Occurrences whose outcome window spans ``test_from`` belong to neither the train nor test set.
    """
    window = series_window("series")
    outcome_cols = {
        "change": percent_change(
            "value", lead("value", TREND_WINDOW_SIZE - 1).over(window)
        ),
        "is_train": lead("date", TREND_WINDOW_SIZE - 1).over(window) < test_from,
        "is_new": ~col("shape").eqNullSafe(lag("shape").over(window)),
    }
    return (
        with_shapes(points)
        .withColumns(outcome_cols)
        .filter(col("is_new") & isnotnull("change"))
        .withColumns(
            {"trend": trend_label(col("change")), "is_test": col("date") >= test_from}
        )
    )


def _outcome_aggregates(split_flag_col: str, prefix: str = "") -> list[Column]:
    in_split = col(split_flag_col)

    def trend_pct(trend: str) -> Column:
        return 100 * avg(when(in_split, (col("trend") == trend).cast("int")))

    return [
        count_if(in_split).alias(f"{prefix}occurrences"),
        trend_pct(RISING).alias(f"{prefix}rising_pct"),
        trend_pct(FALLING).alias(f"{prefix}falling_pct"),
    ]


def _z_score() -> Column:
    """Return the z-score of a pattern's rising-minus-falling rate against its scope's mean."""
    occurrences = col("occurrences")
    scope_window = Window.partitionBy("scope")

    def weighted_mean(rate: Column) -> Column:
        return F.sum(rate * occurrences).over(scope_window) / F.sum(occurrences).over(
            scope_window
        )

    net_rate = (col("rising_pct") - col("falling_pct")) / 100
    variance = (
        weighted_mean((col("rising_pct") + col("falling_pct")) / 100)
        - weighted_mean(net_rate) ** 2
    )
    standard_error = sqrt(greatest(variance, lit(0.0)) / occurrences)
    return coalesce(
        try_divide(net_rate - weighted_mean(net_rate), standard_error), lit(0.0)
    )


def trend_pattern_discovery(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Compute how often each pattern preceded a rise or fall, separately for index and stocks.

    ``signal`` is the trend that followed a pattern more often than average before ``test_from``.
    Stocks are correlated, so ``z_score`` overstates significance; the ``test_`` columns show
    whether the signal held out of sample. The SAX alphabet bounds the number of patterns.
    """
    scope = (
        when(col("series") == INDEX_SERIES, "index").otherwise("stocks").alias("scope")
    )
    eligible_z = when(col("occurrences") >= MIN_OCCURRENCES, col("z_score"))
    signal = when(eligible_z >= MIN_Z_SCORE, RISING).when(
        eligible_z <= -MIN_Z_SCORE, FALLING
    )
    return (
        _find_occurrences(read_series(spark, data_dir), test_from)
        .groupBy(scope, "shape")
        .agg(
            *_outcome_aggregates("is_train"),
            *_outcome_aggregates("is_test", prefix="test_"),
        )
        .filter(col("occurrences") > 0)
        .withColumn("z_score", _z_score())
        .withColumn("signal", signal.otherwise(SIDEWAYS))
    )
