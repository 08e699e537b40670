"""Forecast next month's volatility from its trailing 1-, 3-, 12- and 60-month averages.

Uses the heterogeneous autoregressive (HAR) model of Corsi (2009), fitted on log volatility pooled
across all stocks.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    greatest,
    isnull,
    lead,
    lit,
    log,
    trunc,
    when,
)

from tickerloom.functions.statistics import sample_stddev
from tickerloom.models.features import feature_vector, clip_non_negative
from tickerloom.plans.cleaning.prices import compute_daily_growth, read_bars
from tickerloom.sources.scratch import materialize

TEST_START_DATE = date(2023, 12, 1)
MIN_MONTH_RETURNS = 10
# Lookback window of each feature, in months.
LOOKBACK_MONTHS = {
    "last_month": 1,
    "last_quarter": 3,
    "last_year": 12,
    "last_five_years": 60,
}
# Volatility floor that keeps the logarithm finite for months with no price movement.
MIN_VOLATILITY = 1e-4
REG_PARAM = 1e-3


def _log_volatility(volatility_col: str) -> Column:
    return log(greatest(clip_non_negative(volatility_col), lit(MIN_VOLATILITY)))


def _build_monthly_features(bars: DataFrame, test_from: date) -> DataFrame:
    """Compute volatility, lookback features and the next-month target per symbol and month."""
    window = Window.partitionBy("symbol").orderBy("month_start")
    has_next_month = lead("month_start").over(window) == add_months("month_start", 1)
    lookback_features = {
        name: avg(_log_volatility("volatility")).over(window.rowsBetween(1 - months, 0))
        for name, months in LOOKBACK_MONTHS.items()
    }
    time_split = when(col("month_start") < test_from, "train").otherwise("test")
    return (
        compute_daily_growth(bars)
        .groupBy("symbol", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("returns"),
            sample_stddev(log("growth")).alias("volatility"),
        )
        .filter(col("returns") >= MIN_MONTH_RETURNS)
        .withColumns(
            {
                "next_volatility": when(
                    has_next_month, lead("volatility").over(window)
                ),
                **lookback_features,
            }
        )
        .withColumn(
            "split", when(isnull("next_volatility"), "open").otherwise(time_split)
        )
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Forecast next-month volatility for each stock and month from its history to date."""
    monthly_df = materialize(
        _build_monthly_features(read_bars(spark, data_dir), test_from)
    ).withColumns(
        {
            "features": feature_vector(*LOOKBACK_MONTHS),
            "label": _log_volatility("next_volatility"),
        }
    )
    train_df = monthly_df.filter(col("split") == "train")
    forecast = col("volatility")
    if not train_df.isEmpty():
        monthly_df = (
            LinearRegression(solver="normal", regParam=REG_PARAM)
            .fit(train_df)
            .transform(monthly_df)
        )
        forecast = clip_non_negative(exp("prediction"))
    return monthly_df.withColumn("forecast", forecast).select(
        "symbol", "month_start", "split", "volatility", "next_volatility", "forecast"
    )
