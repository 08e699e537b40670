"""Rank stocks, industries and sectors by annual return."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, min_by, struct

from tickerloom.functions.numbers import positive
from tickerloom.functions.text import title_or_unknown
from tickerloom.operators.rows import (
    explode_named_values,
    filter_last_group,
    top_per_group,
)
from tickerloom.plans.cleaning.companies import read_companies
from tickerloom.plans.cleaning.prices import read_annual_returns
from tickerloom.sources.scratch import materialize

TOP_N = 5
GROUP_LEVELS = ("sector", "industry")


def compute_group_returns(
    annual_returns: DataFrame, companies: DataFrame, *levels: str
) -> DataFrame:
    """Compute the unweighted mean annual return per ``level``, ``year`` and group ``name``.

    Symbols with no matching company are excluded.
    """
    symbol_groups = companies.select(
        "symbol", *[title_or_unknown(level).alias(level) for level in levels]
    )
    exploded_groups = explode_named_values({level: col(level) for level in levels})
    annual_return = col("annual_return")
    return (
        annual_returns.join(symbol_groups, "symbol")
        .select("symbol", "year", annual_return, exploded_groups.alias("level", "name"))
        .groupBy("level", "year", "name")
        .agg(
            count("*").alias("companies"),
            count_if(annual_return > 0).alias("gainers"),
            avg(annual_return).alias("annual_return"),
            min_by("symbol", struct(-annual_return, "symbol")).alias("best_symbol"),
        )
    )


def _read_group_returns(spark: SparkSession, data_dir: str, *levels: str) -> DataFrame:
    annual_returns = read_annual_returns(spark, data_dir)
    return compute_group_returns(
        annual_returns, read_companies(spark, data_dir, *levels), *levels
    )


def _rank_latest_year(returns: DataFrame, name_column: str, limit: int) -> DataFrame:
    """Rank all years, then filter to the latest to avoid a separate scan for the maximum year."""
    ranking = top_per_group(
        returns, ["year"], [desc("annual_return"), name_column], limit
    )
    return filter_last_group(ranking, "year").select("rank_no", *returns.columns)


def _get_top_groups(
    spark: SparkSession, data_dir: str, level: str, limit: int
) -> DataFrame:
    returns = _read_group_returns(spark, data_dir, level).select(
        "year", col("name").alias(level), "companies", "annual_return"
    )
    return _rank_latest_year(returns, level, limit)


def top_five_stocks_latest_year(
    spark: SparkSession, data_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return the latest year's top stocks by annual return, even those with no company record."""
    returns = read_annual_returns(spark, data_dir).select(
        "year", "symbol", "annual_return"
    )
    return _rank_latest_year(returns, "symbol", limit)


def top_five_industries_latest_year(
    spark: SparkSession, data_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return the latest year's top industries, with a pie chart share for each positive return."""
    positive_return = positive("annual_return")
    return _get_top_groups(spark, data_dir, "industry", limit).withColumn(
        "share_pct",
        positive_return / F.sum(positive_return).over(Window.partitionBy("year")) * 100,
    )


def top_five_sectors_latest_year(
    spark: SparkSession, data_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return the latest year's top sectors by mean annual return."""
    return _get_top_groups(spark, data_dir, "sector", limit)


def sector_industry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean annual return and top stock of each sector and industry per year."""
    return _read_group_returns(spark, data_dir, *GROUP_LEVELS)


def build_yearly_rankings(
    annual_returns: DataFrame, companies: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Rank the top stocks, industries and sectors per year. Scans ``annual_returns`` twice."""
    stock_returns = annual_returns.select(
        lit("stock").alias("level"),
        "year",
        col("symbol").alias("name"),
        "annual_return",
    )
    group_returns = compute_group_returns(
        annual_returns, companies, *GROUP_LEVELS
    ).select(*stock_returns.columns)
    order_by = [desc("annual_return"), "name"]
    ranking = top_per_group(
        stock_returns.unionByName(group_returns), ["level", "year"], order_by, limit
    )
    return ranking.select("level", "year", "rank_no", "name", "annual_return")


def top_five_per_year(
    spark: SparkSession, data_dir: str, limit: int = TOP_N
) -> DataFrame:
    """Return the top stocks, industries and sectors for every year in the data."""
    annual_returns = read_annual_returns(spark, data_dir).select(
        "symbol", "year", "annual_return"
    )
    companies = read_companies(spark, data_dir, *GROUP_LEVELS)
    return build_yearly_rankings(materialize(annual_returns), companies, limit)
