"""Per-stock fact sheets and signal sheets, computed for all tickers at once.

Every input has one row per symbol, so joins on symbol cause neither fan-out nor skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions import signals
from tickerloom.functions.numbers import percent_text, price_text, score_text
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.numbering import number_rows
from tickerloom.operators.rows import last_per_key
from tickerloom.plans.cleaning.feeds import CANDLE_FIELDS
from tickerloom.plans.cleaning.prices import read_annual_returns
from tickerloom.plans.report.charts import (
    read_tracked_quotes,
    get_member_coverage,
    compute_member_trends,
    price_trend,
)
from tickerloom.plans.report.fundamentals import (
    company_esg_risk,
    company_overview,
    company_rating,
    company_value_year,
)
from tickerloom.plans.report.news import SENTIMENT_SHARE_LABELS, sentiment_share
from tickerloom.sources.scratch import materialize


def _get_latest_year_per_symbol(
    yearly_metrics: DataFrame, *extra_columns: str
) -> DataFrame:
    df = yearly_metrics.select("symbol", "year", "annual_return", *extra_columns)
    return last_per_key(df, ["symbol"], ["year"])


def _read_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_latest_year_per_symbol(read_annual_returns(spark, data_dir))


def read_latest_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annual return, high and low for each symbol's latest available year."""
    return _get_latest_year_per_symbol(
        company_value_year(spark, data_dir), "year_high", "year_low"
    )


def _build_complete_profiles(
    spark: SparkSession, data_dir: str, latest_year_values: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build profiles for index members with a name, OHLC prices, return, ESG score and rating."""
    profiles = (
        company_overview(spark, data_dir)
        .join(
            get_member_coverage(quotes).filter("ohlc_complete"), "symbol", "left_semi"
        )
        .join(latest_year_values, "symbol")
        .join(company_esg_risk(spark, data_dir), "symbol")
    )
    return join_skewed(profiles, company_rating(spark, data_dir), ["company_name_key"])


def with_recommendation(stocks: DataFrame) -> DataFrame:
    """Add ``recommendation``, ``color`` and ``advice`` from trend, annual return and ESG score."""
    recommendation = col("recommendation")
    return stocks.withColumn(
        "recommendation",
        signals.recommendation(
            col("trend"), col("annual_return"), col("esg_risk_score")
        ),
    ).withColumns(
        {
            "color": signals.recommendation_color(recommendation),
            "advice": signals.advice(recommendation, col("trend_pct")),
        }
    )


def build_recommendation_profiles(
    spark: SparkSession,
    data_dir: str,
    latest_year_values: DataFrame,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Build the profile and recommendation of each ticker with complete data.

    Pass ``quotes`` to reuse them if they are already materialized.
    """
    if quotes is None:
        quotes = materialize(read_tracked_quotes(spark, data_dir, *CANDLE_FIELDS))
    values_with_trends = latest_year_values.join(
        compute_member_trends(quotes), "symbol"
    )
    return with_recommendation(
        _build_complete_profiles(spark, data_dir, values_with_trends, quotes)
    )


def full_data_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers with complete data for a detail page, numbered alphabetically."""
    quotes = read_tracked_quotes(spark, data_dir, *CANDLE_FIELDS)
    fact_columns = ["company_name", "annual_return", "esg_risk_score", "rating"]
    profiles = _build_complete_profiles(
        spark, data_dir, _read_latest_returns(spark, data_dir), quotes
    )
    numbered = number_rows(
        profiles.select("symbol", *fact_columns), ["symbol"], "list_no"
    )
    return numbered.select("symbol", "list_no", *fact_columns)


def stock_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a buy/hold/avoid signal per quoted index member, even if fundamentals are missing."""
    stocks = (
        price_trend(spark, data_dir)
        .join(_read_latest_returns(spark, data_dir), "symbol", "left")
        .join(company_esg_risk(spark, data_dir), "symbol", "left")
    )
    return with_recommendation(stocks).select(
        "symbol",
        "trend",
        "annual_return",
        "esg_risk_score",
        "recommendation",
        "color",
        "advice",
    )


def stock_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fact sheet for each ticker with complete data.

    Includes the company profile, rating, ESG risk, latest yearly metrics and recommendation.
    """
    return build_fact_sheets(
        build_recommendation_profiles(
            spark, data_dir, read_latest_year_values(spark, data_dir)
        )
    )


def build_fact_sheets(profiles: DataFrame) -> DataFrame:
    """Build ``stock_fact_sheet`` rows from the output of ``build_recommendation_profiles``."""
    return profiles.select(
        "symbol",
        "company_name",
        "sector_name",
        "industry_name",
        "employees",
        "company_description",
        "rating",
        score_text("rating").alias("rating_text"),
        "rating_band",
        "esg_risk_score",
        score_text("esg_risk_score").alias("esg_text"),
        "esg_band",
        "year",
        "annual_return",
        "year_high",
        "year_low",
        price_text("year_high").alias("year_high_text"),
        price_text("year_low").alias("year_low_text"),
        "trend",
        "recommendation",
        "color",
        "advice",
    )


def signal_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation adjusted for news sentiment for each ticker with complete data."""
    profiles = build_recommendation_profiles(
        spark, data_dir, _read_latest_returns(spark, data_dir)
    )
    return build_signal_sheets(profiles, sentiment_share(spark, data_dir))


def build_signal_sheets(profiles: DataFrame, sentiment_shares: DataFrame) -> DataFrame:
    """Build ``signal_sheet`` from ``build_recommendation_profiles`` and ``sentiment_share``."""
    base_recommendation = col("base_recommendation")
    recommendation = col("recommendation")
    positive_pct = col("positive_pct")
    return (
        profiles.join(
            sentiment_shares.withColumnRenamed("ticker", "symbol"), "symbol", "left"
        )
        .withColumnRenamed("recommendation", "base_recommendation")
        .withColumn(
            "recommendation",
            signals.adjusted_for_news(base_recommendation, positive_pct),
        )
        .select(
            "symbol",
            "trend",
            "annual_return",
            percent_text("annual_return").alias("return_text"),
            signals.return_band(col("annual_return")).alias("return_band"),
            "esg_risk_score",
            "esg_band",
            *SENTIMENT_SHARE_LABELS,
            base_recommendation,
            recommendation,
            signals.recommendation_color(recommendation).alias("color"),
            signals.news_advice(
                recommendation != base_recommendation, positive_pct, col("advice")
            ).alias("advice"),
        )
    )
