"""Market cycle and trend analyses for the index and individual stocks.

Each series has one row per date, so window partition size is bounded by the number of dates.
Each job shuffles by series once, and all downstream steps preserve that partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from tickerloom.functions.numbers import percent_change, positive
from tickerloom.functions.signals import FALLING, RISING, TREND_WINDOW_SIZE, trend_label
from tickerloom.operators.reversals import detect_reversal_phases
from tickerloom.operators.rows import explode_named_values, top_per_group
from tickerloom.operators.windows import (
    series_window,
    rolling_first,
    cumulative_window,
    with_trailing_range,
    with_moving_means,
)
from tickerloom.plans.cleaning.prices import (
    count_price_rows,
    read_bars,
    read_index_levels,
    read_series,
)

GRAINS = ("month", "quarter", "year")
# Relative tolerance within which two moving averages are treated as equal.
CROSS_TOLERANCE = 1e-9
# A bull market ends at this ratio to its high, and a bear market at this ratio to its low.
BULL_END_RATIO, BEAR_END_RATIO = 0.8, 1.2
RANGE_DAYS = 52 * 7


def index_best_worst_periods(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the months, quarters and years with the highest and lowest index returns."""
    period_starts = explode_named_values(
        {grain: trunc("date", grain) for grain in GRAINS}
    )
    periods = (
        read_index_levels(spark, data_dir)
        .select("date", "value", period_starts.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("levels"),
            min_by("value", "date").alias("first_value"),
            max_by("value", "date").alias("last_value"),
        )
        .filter(col("levels") >= 2)
        .withColumn("return_pct", percent_change("first_value", "last_value"))
    )
    sort_keys = explode_named_values(
        {"best": -col("return_pct"), "worst": col("return_pct")}
    )
    candidates = periods.select("*", sort_keys.alias("side", "standing"))
    return top_per_group(
        candidates, ["grain", "side"], ["standing", "period_start"], limit
    ).select(
        "grain",
        "side",
        "rank_no",
        "period_start",
        "first_value",
        "last_value",
        "return_pct",
    )


def drawdown_episodes(
    spark: SparkSession, data_dir: str, min_fall_pct: float = 10
) -> DataFrame:
    """Find drawdowns of at least ``min_fall_pct``, with their peak, trough and recovery dates."""
    return (
        read_series(spark, data_dir)
        .withColumns(
            {
                "peak": F.max(struct("value", "date")).over(
                    cumulative_window("series")
                ),
                "next_date": lead("date").over(series_window("series")),
            }
        )
        .filter(col("value") < col("peak.value"))
        .groupBy("series", col("peak.date").alias("peak_date"))
        .agg(
            F.max("peak.value").alias("peak_value"),
            min_by("date", struct("value", "date")).alias("trough_date"),
            F.min("value").alias("trough_value"),
            percent_change(F.max("peak.value"), F.min("value")).alias("depth_pct"),
            count("*").alias("points"),
            max_by("next_date", "date").alias("recovery_date"),
        )
        .filter(col("depth_pct") <= -min_fall_pct)
    )


def trend_regimes(
    spark: SparkSession, data_dir: str, closes: int = TREND_WINDOW_SIZE
) -> DataFrame:
    """Group consecutive points with the same label under the report's trend rule into regimes."""
    window = series_window("series")
    trend = col("trend")
    change = percent_change(rolling_first(closes, "value", "series"), "value")
    return (
        read_series(spark, data_dir)
        .withColumns({"change": change, "point_no": row_number().over(window)})
        .filter(col("point_no") > 1)
        .withColumn("trend", trend_label(col("change")))
        .withColumn("turns", trend != lag(trend).over(window))
        .withColumn("regime_no", count_if("turns").over(cumulative_window("series")))
        .groupBy("series", "regime_no", trend)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("points"),
            min_by("value", "date").alias("start_value"),
            max_by("value", "date").alias("end_value"),
        )
        .select(
            "series",
            "start_date",
            "end_date",
            trend,
            "points",
            "start_value",
            "end_value",
        )
    )


def moving_average_crosses(
    spark: SparkSession, data_dir: str, short_points: int = 50, long_points: int = 200
) -> DataFrame:
    """Find the dates on which the short moving average crosses above or below the long one."""
    moving_averages = with_moving_means(
        read_series(spark, data_dir),
        "series",
        "value",
        short_mean=short_points,
        long_mean=long_points,
    )
    is_above = col("short_mean") > col("long_mean") * (1 + CROSS_TOLERANCE)
    signal = when(is_above, RISING).otherwise(FALLING)
    return (
        moving_averages.withColumn(
            "crosses", is_above != lag(is_above).over(series_window("series"))
        )
        .filter("crosses")
        .select(
            "series", "date", signal.alias("signal"), "value", "short_mean", "long_mean"
        )
    )


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into bull and bear phases, each ending where a 20% reversal began."""
    phases = detect_reversal_phases(
        read_series(spark, data_dir), BULL_END_RATIO, BEAR_END_RATIO
    )
    phase = when(col("phase_no") % 2 == 1, "bull").otherwise("bear").alias("phase")
    boundary_cols = ["start_date", "start_value", "end_date", "end_value"]
    return phases.select("series", "phase_no", phase, *boundary_cols, "confirmed_date")


def rolling_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 52-week high and low for each bar, and flag new highs and lows."""
    bars = read_bars(spark, data_dir, "high", "low").select(
        "symbol", "date", positive("high").alias("high"), positive("low").alias("low")
    )
    row_count = count_price_rows(spark, data_dir)
    return with_trailing_range(
        bars, "symbol", "high", "low", RANGE_DAYS - 1, row_count
    ).select(
        "symbol",
        "date",
        (col("earlier_rows") + 1).cast("int").alias("window_days"),
        greatest("high", "earlier_high").alias("high_52w"),
        least("low", "earlier_low").alias("low_52w"),
        coalesce(col("high") > col("earlier_high"), lit(False)).alias("new_high"),
        coalesce(col("low") < col("earlier_low"), lit(False)).alias("new_low"),
    )
