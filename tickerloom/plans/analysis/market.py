"""Market-wide metrics: index valuation and market breadth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, max_by, min_by, year

from tickerloom.functions.numbers import percent_change, positive
from tickerloom.functions.signals import FALLING, RISING, TREND_WINDOW_SIZE, trend_label
from tickerloom.operators.windows import rolling_first
from tickerloom.plans.cleaning.prices import (
    is_within_return_gap,
    read_annual_returns,
    read_bars,
    read_index_levels,
    with_previous_bar,
)


def index_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index's annual dividend yield and P/E ratio, with next-year stock returns.

    Yield is averaged over days with a positive dividend, and P/E over days with positive earnings.
    """
    level = col("value")
    next_year_returns = (
        read_annual_returns(spark, data_dir)
        .groupBy((col("year") - 1).alias("year"))
        .agg(
            avg("annual_return").alias("next_mean_return"),
            (100 * count_if(col("annual_return") > 0) / count("*")).alias(
                "next_gainers_pct"
            ),
        )
    )
    return (
        read_index_levels(spark, data_dir, "dividend", "earnings")
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            max_by(level, "date").alias("last_level"),
            percent_change(min_by(level, "date"), max_by(level, "date")).alias(
                "return_pct"
            ),
            avg(positive("dividend") / level * 100).alias("dividend_yield_pct"),
            avg(level / positive("earnings")).alias("price_earnings"),
        )
        .join(next_year_returns, "year", "left")
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the share of stocks trending up or down.

    Narrowing breadth while the index rises is an early sign of a reversal.
    """
    close = col("adj_close")
    previous_close = col("previous_adj_close")
    trend = trend_label(percent_change("base", close))
    daily_breadth = (
        with_previous_bar(read_bars(spark, data_dir))
        .withColumn("base", rolling_first(TREND_WINDOW_SIZE, "adj_close", "symbol"))
        .filter(is_within_return_gap())
        .groupBy("date")
        .agg(
            count("*").alias("stocks"),
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            (100 * count_if(trend == RISING) / count("*")).alias("rising_pct"),
            (100 * count_if(trend == FALLING) / count("*")).alias("falling_pct"),
        )
    )
    levels = read_index_levels(spark, data_dir).select(
        "date", col("value").alias("index_value")
    )
    return daily_breadth.join(levels, "date", "left")
