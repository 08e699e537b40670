"""Stock sensitivity to external factors: commodity prices and news headlines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, last, unix_date, when

from tickerloom.functions.numbers import percent_change, relative_change
from tickerloom.functions.statistics import correlation, slope
from tickerloom.plans.cleaning.feeds import (
    clean_quotes,
    daily_quotes,
    get_distinct_labelled_headlines,
)
from tickerloom.plans.cleaning.prices import (
    read_bars,
    read_commodity_prices,
    with_previous_bar,
)
from tickerloom.sources.tables import read_table

MIN_COMMODITY_OBSERVATIONS = 30
# Closes more than this many days from a headline are treated as unrelated to it.
REACTION_DAYS = 5


def commodity_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression slope of each stock's returns against each commodity.

    Each return is paired with the commodity's price change between the same two dates.
    """
    prices = read_commodity_prices(spark, data_dir)
    previous_prices = prices.toDF("commodity", "previous_date", "previous_price")
    return_cols = {
        "stock_change": relative_change("previous_adj_close", "adj_close"),
        "price_change": relative_change("previous_price", "price"),
    }
    y, x = map(col, return_cols)
    return (
        with_previous_bar(read_bars(spark, data_dir))
        .join(prices, "date")
        .join(previous_prices, ["commodity", "previous_date"])
        .withColumns(return_cols)
        .groupBy("symbol", "commodity")
        .agg(
            count("*").alias("observations"),
            correlation(y, x).alias("correlation"),
            slope(y, x).alias("slope"),
        )
        .filter(col("observations") >= MIN_COMMODITY_OBSERVATIONS)
    )


def headline_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price reactions to headlines by ticker and sentiment.

    A reaction is the change from the last close before the headline date to the first one after.
    Headlines and quotes are pre-aggregated by day to bound each ticker's window partition size.
    """
    quotes = daily_quotes(clean_quotes(read_table(spark, data_dir, "market_quotes")))
    closes = quotes.filter(col("close") > 0).select("ticker", "date", "close")
    daily_headlines = (
        get_distinct_labelled_headlines(read_table(spark, data_dir, "news_headlines"))
        .groupBy("ticker", "date", "label")
        .agg(count("*").alias("on_day"))
    )
    window = Window.partitionBy("ticker").orderBy("day_no")
    previous_close = last("close", ignorenulls=True).over(
        window.rangeBetween(-REACTION_DAYS, -1)
    )
    next_close = first("close", ignorenulls=True).over(
        window.rangeBetween(1, REACTION_DAYS)
    )
    headline_count = col("on_day")
    reaction = col("reaction")
    return (
        daily_headlines.unionByName(closes, allowMissingColumns=True)
        .withColumn("day_no", unix_date("date"))
        .withColumn("reaction", percent_change(previous_close, next_close))
        .filter(headline_count.isNotNull() & reaction.isNotNull())
        .groupBy("ticker", "label")
        .agg(
            F.sum(headline_count).alias("headlines"),
            F.sum(when(reaction > 0, headline_count).otherwise(0)).alias("rises"),
            (F.sum(reaction * headline_count) / F.sum(headline_count)).alias(
                "mean_reaction"
            ),
        )
    )
