"""Approximate market-wide aggregates, using sketches of fixed size regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
    year,
)

from tickerloom.functions.dates import utc_day
from tickerloom.functions.text import UNKNOWN, title_case, upper_key
from tickerloom.operators.rows import drop_missing
from tickerloom.plans.cleaning.companies import read_companies
from tickerloom.plans.cleaning.feeds import clean_quotes
from tickerloom.plans.cleaning.prices import (
    compute_daily_growth,
    read_bars,
    read_positive_prices,
)
from tickerloom.sources.tables import read_table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the mention count error is at most 0.022% of the month's headlines.
MENTION_COUNTERS = 10_000
# Minimum estimated share to report a ticker. True shares above 0.2% always pass, below 0.1% never.
MIN_MENTION_SHARE = 0.0015
_TICKERS_ABOVE_ONE_PERMILLE = 1_000


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles, in percent, per sector and year (a value-at-risk table)."""
    sectors = read_companies(spark, data_dir, "sector").select(
        "symbol", title_case("sector").alias("sector")
    )
    daily_return = (col("growth") - 1) * 100
    quantiles = percentile_approx(
        daily_return, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_daily_growth(read_bars(spark, data_dir))
        .join(sectors, "symbol", "left")
        .fillna({"sector": UNKNOWN})
        .groupBy("sector", year("date").alias("year"))
        .agg(
            count("*").alias("return_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and symbol-days priced in either feed, by month, year and overall.

    Sketches are built once per month, then merged for the yearly and overall counts.
    """
    quotes = clean_quotes(read_table(spark, data_dir, "market_quotes")).filter(
        col("close") > 0
    )
    observations = (
        read_positive_prices(spark, data_dir)
        .select("symbol", "date")
        .unionByName(quotes.select(col("ticker").alias("symbol"), "date"))
    )
    sketch_keys = {
        "symbols": xxhash64("symbol"),
        "symbol_days": xxhash64("symbol", "date"),
    }
    monthly_sketches = observations.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("observations"),
        *[
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ],
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period", explode(array(*periods)))
        .groupBy("period")
        .agg(
            F.sum("observations").alias("observations"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ],
        )
    )


def approx_most_mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most mentioned tickers in the news, with one frequent-items sketch per month."""
    headlines = read_table(spark, data_dir, "news_headlines").select(
        trunc(utc_day("published_at"), "month").alias("month_start"),
        upper_key("ticker").alias("ticker"),
    )
    top_tickers = expr(
        f"approx_top_k(ticker, {_TICKERS_ABOVE_ONE_PERMILLE}, {MENTION_COUNTERS})"
    )
    return (
        drop_missing(headlines, "ticker")
        .groupBy("month_start")
        .agg(top_tickers.alias("frequent"), count("*").alias("month_total"))
        .select(
            "month_start", inline("frequent").alias("ticker", "mentions"), "month_total"
        )
        .filter(col("mentions") >= MIN_MENTION_SHARE * col("month_total"))
    )
