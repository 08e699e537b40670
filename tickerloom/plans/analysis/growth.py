"""Sustained growth and top-performing stocks over the most recent years of price data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, max_by, min_by, when

from tickerloom.functions.numbers import percent_change
from tickerloom.functions.text import clean_text
from tickerloom.operators.rows import top_per_group
from tickerloom.plans.cleaning.companies import read_companies
from tickerloom.plans.cleaning.prices import read_annual_returns
from tickerloom.sources.scratch import materialize


def read_recent_returns(spark: SparkSession, data_dir: str, years: int) -> DataFrame:
    """Read annual returns for the last ``years`` years. ``years_back`` is 1 in the latest year."""
    annual_returns = materialize(read_annual_returns(spark, data_dir))
    years_back = annual_returns.select(F.max("year")).scalar() - col("year") + 1
    return annual_returns.withColumn("years_back", years_back).filter(
        col("years_back") <= years
    )


def _with_company_name(df: DataFrame, data_dir: str) -> DataFrame:
    companies = read_companies(df.sparkSession, data_dir, "company_name")
    company_names = companies.select(
        "symbol", clean_text("company_name").alias("company_name")
    )
    return df.join(company_names, "symbol", "left")


def sustained_growth_companies(
    spark: SparkSession, data_dir: str, years: int = 3
) -> DataFrame:
    """Find companies with a positive annual return in each of the last ``years`` years."""
    sustained_growth = (
        read_recent_returns(spark, data_dir, years)
        .filter(col("annual_return") > 0)
        .groupBy("symbol")
        .agg(
            count("*").alias("good_years"),
            F.min("annual_return").alias("worst_return"),
            avg("annual_return").alias("mean_return"),
            min_by("first_close", "year").alias("first_close"),
            max_by("last_close", "year").alias("last_close"),
        )
        .filter(col("good_years") == years)
        .withColumn("total_return", percent_change("first_close", "last_close"))
    )
    return _with_company_name(sustained_growth, data_dir).select(
        "symbol", "company_name", "worst_return", "mean_return", "total_return"
    )


def top_growth_last_years(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 3, 5), limit: int = 5
) -> DataFrame:
    """Return the top stocks by growth per span, among those traded in its first and last years."""
    in_latest_year = col("years_back") == 1
    latest_cols = {
        name: F.max(when(in_latest_year, col(name))).over(Window.partitionBy("symbol"))
        for name in ("last_date", "last_close")
    }
    candidates = (
        read_recent_returns(spark, data_dir, max(spans))
        .withColumns(latest_cols)
        .withColumnRenamed("years_back", "years")
        .filter(col("years").isin(*spans) & (col("first_date") < col("last_date")))
        .withColumn("growth_pct", percent_change("first_close", "last_close"))
    )
    top_stocks = top_per_group(
        candidates, ["years"], [desc("growth_pct"), "symbol"], limit
    )
    return _with_company_name(top_stocks, data_dir).select(
        "years",
        "rank_no",
        "symbol",
        "company_name",
        "first_date",
        "last_date",
        "growth_pct",
    )
