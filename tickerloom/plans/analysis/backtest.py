"""Point-in-time month-end recommendations and a backtest of their forward returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lead,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
    year,
)

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import TREND_WINDOW_SIZE, recommendation, trend_label
from tickerloom.operators.joins import join_as_of
from tickerloom.operators.numbering import exact_median, number_within_groups
from tickerloom.operators.windows import series_window, rolling_first
from tickerloom.plans.cleaning.companies import (
    get_latest_assessments,
    clean_assessments,
)
from tickerloom.plans.cleaning.prices import read_bars
from tickerloom.sources.tables import read_table

HOLDING_BARS = 20


def _get_month_end_bars(bars: DataFrame, extra_cols: dict[str, Column]) -> DataFrame:
    """Return the last bar per symbol and month, with ``trend_pct`` and the year-to-date return."""
    base_close = rolling_first(TREND_WINDOW_SIZE, "adj_close", "symbol")
    has_history = row_number().over(series_window("symbol")) > 1
    daily_cols = {
        "trend_pct": when(has_history, percent_change(base_close, "adj_close")),
        **extra_cols,
    }
    year_window = Window.partitionBy("symbol", year("date")).orderBy("date")
    return (
        bars.withColumns(daily_cols)
        .groupBy("symbol", trunc("date", "month").alias("month_start"))
        .agg(
            F.max("date").alias("date"),
            min_by("adj_close", "date").alias("first_close"),
            *[max_by(name, "date").alias(name) for name in ("adj_close", *daily_cols)],
        )
        .withColumn("first_close", first("first_close").over(year_window))
        .withColumn("annual_return", percent_change("first_close", "adj_close"))
    )


def compute_month_end_signals(
    spark: SparkSession, data_dir: str, **extra_cols: Column
) -> DataFrame:
    """Compute the point-in-time recommendation and its inputs per symbol and month.

    ``extra_cols`` are additional expressions over the daily bars, sampled at each month's last bar.
    """
    raw_assessments = read_table(spark, data_dir, "company_risk_analysis")
    assessments = clean_assessments(raw_assessments, "loaded_at").select(
        "symbol",
        utc_day("loaded_at").alias("date"),
        "loaded_at",
        "row_id",
        "esg_risk_score",
    )
    esg_scores = get_latest_assessments(assessments, ["symbol", "date"])
    month_end_bars = _get_month_end_bars(read_bars(spark, data_dir), extra_cols)
    signal = recommendation(col("trend"), col("annual_return"), col("esg_risk_score"))
    return (
        join_as_of(month_end_bars, esg_scores, "symbol", "date", "esg_risk_score")
        .withColumn("trend", trend_label(col("trend_pct")))
        .withColumn("recommendation", signal)
    )


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's month-end recommendations, without look-ahead bias."""
    return compute_month_end_signals(spark, data_dir).select(
        "symbol", "date", "trend", "annual_return", "esg_risk_score", "recommendation"
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, holding_bars: int = HOLDING_BARS
) -> DataFrame:
    """Aggregate forward returns over ``holding_bars`` bars by year and recommendation."""
    forward_return = percent_change(
        "adj_close", lead("adj_close", holding_bars).over(series_window("symbol"))
    )
    signal_returns = (
        compute_month_end_signals(spark, data_dir, forward_return=forward_return)
        .filter(isnotnull("forward_return"))
        .select(
            year("date").alias("year"),
            "recommendation",
            "symbol",
            "date",
            "forward_return",
        )
    )
    group_cols = ["year", "recommendation"]
    return (
        number_within_groups(
            signal_returns, group_cols, ["forward_return", "symbol", "date"]
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("signals"),
            count_distinct("symbol").alias("symbols"),
            count_if(col("forward_return") > 0).alias("gains"),
            avg("forward_return").alias("mean_return"),
            exact_median("forward_return").alias("median_return"),
        )
    )
