"""Price charts and trends for the report, built from quotes for the index and its members.

A day is complete if it has a close for the index and for every member with at least one quote.
Charts and trends use only complete days, so that all tickers are compared over the same dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    try_element_at,
    when,
)

from tickerloom.functions.signals import TREND_WINDOW_SIZE, trend_columns
from tickerloom.plans.cleaning.feeds import (
    CANDLE_FIELDS,
    INDEX_TICKER,
    clean_quotes,
    daily_quotes,
    get_tracked_symbols,
)
from tickerloom.sources.scratch import materialize
from tickerloom.sources.stored import read_stored_daily_quotes
from tickerloom.sources.tables import read_table

# Trading days in the one-year chart and in the candlestick chart.
TRADING_DAYS_PER_YEAR = 252
CANDLE_DAYS = 30


def read_tracked_quotes(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read daily index and member quotes as ``symbol``, ``date``, the given fields and ``close``."""
    quotes = read_stored_daily_quotes(spark, data_dir)
    if quotes is None:
        quotes = daily_quotes(
            clean_quotes(read_table(spark, data_dir, "market_quotes"), fields)
        )
    tracked_symbols = get_tracked_symbols(read_table(spark, data_dir, "index_members"))
    projected_quotes = quotes.select(
        col("ticker").alias("symbol"), "date", *fields, "close"
    )
    return projected_quotes.join(tracked_symbols, "symbol", "left_semi")


def _filter_member_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(col("symbol") != INDEX_TICKER)


def find_complete_days(quotes: DataFrame) -> DataFrame:
    """Return the dates on which every symbol has a quote. The result is small: one row per date."""
    symbol_count = quotes.select(count_distinct("symbol")).scalar()
    return (
        quotes.groupBy("date")
        .count()
        .filter(col("count") == symbol_count)
        .select("date")
    )


def _latest_days(distinct_dates: DataFrame, limit: int) -> Column:
    """Return a scalar subquery that collects the latest ``limit`` dates into a sorted array."""
    latest_dates = distinct_dates.orderBy(desc("date")).limit(limit)
    return latest_dates.select(sort_array(collect_list("date"))).scalar()


def _has_candle_fields() -> Column:
    return least(*map(count, CANDLE_FIELDS)) > 0


def get_member_coverage(quotes: DataFrame) -> DataFrame:
    """Return each member's date coverage and whether open, high and low each have any value."""
    return (
        _filter_member_quotes(quotes)
        .groupBy("symbol")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            _has_candle_fields().alias("ohlc_complete"),
        )
    )


def compute_member_trends(
    quotes: DataFrame, days: int = TREND_WINDOW_SIZE
) -> DataFrame:
    """Compute member trends over the latest complete days. Scans ``quotes`` multiple times."""

    def get_close_at(position: int) -> Column:
        is_target_date = col("date") == try_element_at("window", lit(position))
        return F.max(when(is_target_date, col("close")))

    return (
        _filter_member_quotes(quotes)
        .withColumn("window", _latest_days(find_complete_days(quotes), days))
        .groupBy("symbol")
        .agg(
            F.max(size("window")).alias("days"),
            get_close_at(1).alias("first_close"),
            get_close_at(-1).alias("last_close"),
        )
        .withColumns(trend_columns(col("days"), col("first_close"), col("last_close")))
    )


def price_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that have prices, flagged by whether a candlestick chart can be drawn."""
    return get_member_coverage(read_tracked_quotes(spark, data_dir, *CANDLE_FIELDS))


def aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index and member closes on complete days, without imputing missing values."""
    quotes = materialize(read_tracked_quotes(spark, data_dir))
    aligned = quotes.join(broadcast(find_complete_days(quotes)), "date", "left_semi")
    return aligned.select("symbol", "date", "close")


def index_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index close on every complete day, for the index chart."""
    return (
        aligned_closes(spark, data_dir)
        .filter(col("symbol") == INDEX_TICKER)
        .drop("symbol")
    )


def last_year_price_series(
    spark: SparkSession, data_dir: str, days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return member closes on the latest complete days, numbered from 1, for the one-year chart."""
    return build_last_year_price_series(
        materialize(read_tracked_quotes(spark, data_dir)), days
    )


def build_last_year_price_series(
    quotes: DataFrame, days: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Build the ``last_year_price_series`` table. Scans ``quotes`` multiple times."""
    latest_dates = _latest_days(find_complete_days(quotes), days)
    chart_days = quotes.sparkSession.range(1).select(
        posexplode(latest_dates).alias("place", "date")
    )
    return (
        _filter_member_quotes(quotes)
        .join(broadcast(chart_days), "date")
        .select("symbol", "date", (col("place") + 1).alias("day_no"), "close")
    )


def candlestick_series(
    spark: SparkSession, data_dir: str, days: int = CANDLE_DAYS
) -> DataFrame:
    """Return candlesticks for the market's latest trading days, for members with all OHLC fields."""
    return candles(
        materialize(read_tracked_quotes(spark, data_dir, *CANDLE_FIELDS)), days
    )


def candles(quotes: DataFrame, days: int = CANDLE_DAYS) -> DataFrame:
    """Build the ``candlestick_series`` table. Scans ``quotes`` multiple times."""
    start_date = get(_latest_days(quotes.select("date").distinct(), days), 0)
    close, open_price = col("close"), col("open")
    direction = (
        when(close > open_price, "up")
        .when(close < open_price, "down")
        .when(close == open_price, "flat")
    )
    return (
        quotes.filter(col("date") >= start_date)
        .join(
            get_member_coverage(quotes).filter("ohlc_complete"), "symbol", "left_semi"
        )
        .withColumn("direction", direction)
    )


def price_trend(
    spark: SparkSession, data_dir: str, days: int = TREND_WINDOW_SIZE
) -> DataFrame:
    """Classify each member's trend over the latest complete days as rising, falling or sideways."""
    return compute_member_trends(
        materialize(read_tracked_quotes(spark, data_dir)), days
    )
