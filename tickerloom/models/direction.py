"""Predict whether each stock will rise next month, as an alternative to the traffic-light signal.

A logistic regression uses point-in-time features at each month end: trend, monthly and annual
returns, ESG score, news sentiment, and commodity returns weighted by the stock's historical
sensitivity. Probabilities are shrunk toward the base rate by a factor estimated on the later
training months.
"""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    first,
    isnull,
    last_day,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import NEGATIVE, POSITIVE
from tickerloom.models.features import clip_feature, feature_vector, missing_indicator
from tickerloom.operators.windows import series_window
from tickerloom.plans.analysis.backtest import compute_month_end_signals
from tickerloom.plans.cleaning.feeds import get_distinct_labelled_headlines
from tickerloom.plans.cleaning.prices import read_commodity_prices
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import read_table

TEST_START_DATE = date(2024, 7, 1)
REG_PARAM = 0.01
MAX_ITERATIONS = 20
VALIDATION_SHARE = 1 / 3
# Shrinks commodity sensitivity toward 0, equivalent to 12 months of 5% moves with no stock response.
_SENSITIVITY_PRIOR = 12 * 5.0**2

_MONTH_KEY = ["symbol", "month_start"]


def _with_monthly_returns(signals: DataFrame) -> DataFrame:
    """Add ``month_return`` for the current month and ``next_return`` for the following month."""

    def get_close_at_offset(month_offset: int) -> Column:
        window = series_window("symbol")
        is_consecutive = lead("month_start", month_offset).over(window) == add_months(
            "month_start", month_offset
        )
        return when(is_consecutive, lead("adj_close", month_offset).over(window))

    return signals.withColumns(
        {
            "month_return": percent_change(get_close_at_offset(-1), "adj_close"),
            "next_return": percent_change("adj_close", get_close_at_offset(1)),
        }
    )


def _compute_net_sentiment(
    monthly_df: DataFrame, news_headlines: DataFrame
) -> DataFrame:
    """Compute monthly net sentiment in [-1, 1] from headlines dated before the month-end date."""
    polarity = (
        when(col("label") == POSITIVE, 1)
        .when(col("label") == NEGATIVE, -1)
        .otherwise(0)
    )
    daily_sentiment = (
        get_distinct_labelled_headlines(news_headlines)
        .groupBy(col("ticker").alias("symbol"), col("date").alias("news_date"))
        .agg(F.sum(polarity).alias("tone"), count("*").alias("headlines"))
        .withColumn("month_start", trunc("news_date", "month"))
    )
    return (
        monthly_df.join(daily_sentiment, _MONTH_KEY)
        .filter(col("news_date") < col("date"))
        .groupBy(*_MONTH_KEY)
        .agg((F.sum("tone") / (F.sum("headlines") + 1)).alias("news_balance"))
    )


def _compute_commodity_impact(monthly_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Sum each month's commodity returns, weighted by the stock's sensitivity in prior months."""
    month_window = Window.partitionBy("commodity", trunc("date", "month")).orderBy(
        "date"
    )
    mtd_return = clip_feature(
        percent_change(first("price").over(month_window), "price"), -50, 50
    )
    # Forward-fill each price until the next observation or the end of its month.
    valid_until = coalesce(
        date_sub(lead("date").over(month_window), 1), last_day("date")
    )
    commodity_returns = prices.withColumns(
        {"move": mtd_return, "until": valid_until}
    ).select("commodity", explode(sequence("date", "until")).alias("date"), "move")
    history_window = series_window("symbol", "commodity").rowsBetween(
        Window.unboundedPreceding, -1
    )
    x = col("move")
    y = clip_feature("month_return", -50, 50)
    sensitivity = F.sum(x * y).over(history_window) / (
        F.sum(x * x).over(history_window) + _SENSITIVITY_PRIOR
    )
    return (
        monthly_df.repartition("symbol")
        .join(commodity_returns, "date")
        .withColumn("push", sensitivity * x)
        .groupBy(*_MONTH_KEY)
        .agg(F.sum("push").alias("commodity_push"))
    )


def _build_features() -> Column:
    return feature_vector(
        clip_feature("trend_pct", -50, 50),
        clip_feature("month_return", -50, 50),
        clip_feature("annual_return", -100, 100),
        clip_feature("esg_risk_score", 0, 100),
        missing_indicator("esg_risk_score"),
        clip_feature("news_balance", -1, 1),
        clip_feature("commodity_push", -20, 20),
    )


def _with_base_rate_deviation(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add its ``base_rate`` and the predicted deviation (``lean``) to ``df``."""
    base_rate = train_df.agg(avg("label")).first()[0]
    deviation = lit(0.0)
    if base_rate not in (None, 0, 1):
        df = (
            LogisticRegression(regParam=REG_PARAM, maxIter=MAX_ITERATIONS)
            .fit(train_df)
            .transform(df)
        )
        deviation = vector_to_array(col("probability"))[1] - base_rate
    base_rate = lit(0.5 if base_rate is None else base_rate)
    return df.withColumns({"base_rate": base_rate, "lean": deviation})


def _estimate_shrinkage_factor(train_df: DataFrame) -> float:
    """Estimate a shrinkage factor in [0, 1] for ``lean`` using a chronological validation split.

    Returns the factor that minimizes the validation Brier score, minus two standard errors. Stock
    returns are correlated, so standard errors are clustered by month.
    """
    months = sorted(
        row[0] for row in train_df.select("month_start").distinct().collect()
    )
    n_validation_months = int(len(months) * VALIDATION_SHARE)
    if n_validation_months < 2:
        return 0.0
    is_validation = col("month_start") >= months[-n_validation_months]
    deviation = col("lean")
    monthly_sums = (
        _with_base_rate_deviation(
            train_df.filter(~is_validation), train_df.filter(is_validation)
        )
        .groupBy("month_start")
        .agg(
            F.sum(deviation * (col("label") - col("base_rate"))),
            F.sum(deviation * deviation),
        )
    )
    cross_products, squared_deviations = np.array(
        [row[1:] for row in sorted(monthly_sums.collect())]
    ).T
    if not squared_deviations.any():
        return 0.0
    slope = cross_products.sum() / squared_deviations.sum()
    std_error = (
        np.linalg.norm(cross_products - slope * squared_deviations)
        / squared_deviations.sum()
    )
    return float(np.clip(slope - 2 * std_error, 0, 1))


def price_direction_forecast(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict, for each stock and month, the probability that the next month closes higher.

    Training uses only months whose outcome was known before ``test_from``. For comparison, each
    row also includes the traffic-light ``recommendation`` and the actual outcome (``rose``).
    """
    monthly_df = materialize(
        _with_monthly_returns(compute_month_end_signals(spark, data_dir))
    )
    sentiment_df = _compute_net_sentiment(
        monthly_df, read_table(spark, data_dir, "news_headlines")
    )
    commodity_impact_df = _compute_commodity_impact(
        monthly_df, read_commodity_prices(spark, data_dir)
    )
    time_split = when(add_months("month_start", 2) <= test_from, "train").otherwise(
        "test"
    )
    features_df = materialize(
        monthly_df.join(sentiment_df, _MONTH_KEY, "left")
        .join(commodity_impact_df, _MONTH_KEY, "left")
        .withColumn("rose", col("next_return") > 0)
        .withColumn("split", when(isnull("rose"), "open").otherwise(time_split))
    ).withColumns({"features": _build_features(), "label": col("rose").cast("double")})

    train_df = features_df.filter(col("split") == "train")
    probability = col("base_rate") + _estimate_shrinkage_factor(train_df) * col("lean")
    return _with_base_rate_deviation(train_df, features_df).select(
        *_MONTH_KEY,
        "split",
        "trend_pct",
        "esg_risk_score",
        "news_balance",
        "commodity_push",
        "recommendation",
        probability.alias("rise_probability"),
        "rose",
    )
