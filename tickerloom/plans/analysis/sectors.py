"""Benchmark companies against their sector, their industry and the index.

Sectors are skewed (one may hold a third of all companies), so these jobs avoid windows over a
sector's companies: means are aggregated and joined back, and ranks and medians use a range sort.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    make_date,
    max_by,
    min_by,
    product,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    year,
)

from tickerloom.functions.numbers import number, percent_change, relative_change
from tickerloom.functions.signals import HIGH_RISK_SCORE
from tickerloom.functions.statistics import slope
from tickerloom.functions.text import UNKNOWN, title_case, title_or_unknown
from tickerloom.operators.correlation import find_most_correlated
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.numbering import (
    exact_median,
    number_within_groups,
    rank_within_groups,
)
from tickerloom.operators.rows import drop_missing
from tickerloom.operators.windows import cumulative_window
from tickerloom.plans.analysis.growth import read_recent_returns
from tickerloom.plans.cleaning.companies import (
    companies_with_name_key,
    get_rated_reviews,
    read_companies,
)
from tickerloom.plans.cleaning.prices import (
    compute_daily_growth,
    read_bars,
    read_latest_year_bars,
    read_index_levels,
    with_previous_bar,
    aggregate_yearly_bars,
)
from tickerloom.plans.report.fundamentals import company_esg_risk
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import read_table

MIN_BETA_OBSERVATIONS = 20
MIN_PEER_OBSERVATIONS = 40
# Sentinel for subtotal rows. It cannot collide with a title-cased name.
ALL = "ALL"
# Matches one category rating on a review page, such as 'Balance': '4.1'.
_RATING_ENTRY_PATTERN = "'[^']*+': '[^']*+'"


def _build_index_calendar(levels: DataFrame) -> DataFrame:
    """Expand index levels to one row per day, from each year's first observation to year end.

    ``latest_level`` is forward-filled; ``level`` is null on dates with no observation.
    """
    year_window = Window.partitionBy(year("date")).orderBy("date")
    year_end = make_date(year("date"), lit(12), lit(31))
    fill_end_date = coalesce(date_sub(lead("date").over(year_window), 1), year_end)
    return (
        levels.withColumn("days_held", datediff(fill_end_date, "date"))
        .withColumn("age", explode(sequence(lit(0), "days_held")))
        .select(
            date_add("date", "age").alias("date"),
            col("value").alias("latest_level"),
            when(col("age") == 0, col("value")).alias("level"),
        )
    )


def _year_end_levels(levels: DataFrame) -> Column:
    """Return a scalar subquery with an array of each ``year`` and its last index ``level``."""
    year_ends = levels.groupBy(year("date").alias("year")).agg(max_by("value", "date"))
    return year_ends.toDF("year", "level").select(collect_list(struct("*"))).scalar()


def _compute_annual_returns_and_beta(bars: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute ``annual_return``, ``index_return`` and ``beta`` per symbol and year."""
    year_window = Window.partitionBy("symbol", year("date")).orderBy("date")
    return_cols = {
        "stock_change": relative_change(
            lag("adj_close").over(year_window), "adj_close"
        ),
        "index_change": relative_change(lag("level").over(year_window), "level"),
    }
    # The calendar has one row per date, so it is small enough to broadcast.
    joined = bars.join(
        broadcast(_build_index_calendar(levels)), "date", "left"
    ).withColumns(return_cols)
    has_min_observations = count("index_change") >= MIN_BETA_OBSERVATIONS
    annual_returns = aggregate_yearly_bars(
        joined,
        min_by("latest_level", "date").alias("first_level"),
        max_by("latest_level", "date").alias("last_level"),
        when(
            has_min_observations, slope(col("stock_change"), col("index_change"))
        ).alias("beta"),
    )
    prior_year_end = array_max(F.filter("year_ends", lambda x: x["year"] < col("year")))
    index_return = percent_change(
        coalesce("first_level", prior_year_end["level"]),
        coalesce("last_level", prior_year_end["level"]),
    )
    return annual_returns.withColumn("year_ends", _year_end_levels(levels)).select(
        "symbol", "year", "annual_return", index_return.alias("index_return"), "beta"
    )


def stock_vs_index_and_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's annual return with its sector and with the index over the same dates."""
    sectors = read_companies(spark, data_dir, "sector").select(
        "symbol", title_or_unknown("sector").alias("sector_name")
    )
    annual_returns = _compute_annual_returns_and_beta(
        read_bars(spark, data_dir), read_index_levels(spark, data_dir)
    )
    group_cols = ["sector_name", "year"]
    ranked = rank_within_groups(
        annual_returns.join(sectors, "symbol"),
        group_cols,
        "annual_return",
        "symbol",
        "sector_rank",
    )
    sector_means = ranked.groupBy(*group_cols).agg(
        avg("annual_return").alias("sector_return")
    )
    return join_skewed(ranked, sector_means, group_cols).select(
        "symbol",
        "year",
        "sector_name",
        "annual_return",
        "index_return",
        "sector_return",
        "sector_rank",
        "beta",
    )


def sector_cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily market-cap-weighted index per sector, with a base value of 100."""
    companies = read_companies(spark, data_dir, "sector", "marketcap").select(
        "symbol",
        title_or_unknown("sector").alias("sector"),
        number("marketcap").alias("weight"),
    )
    weighted_return = F.sum((col("growth") - 1) * col("weight")) / F.sum("weight")
    cumulative_growth = product(1 + col("return_pct") / 100).over(
        cumulative_window("sector")
    )
    return (
        compute_daily_growth(read_bars(spark, data_dir))
        .join(companies.filter(col("weight") > 0), "symbol")
        .groupBy("sector", "date")
        .agg(count("*").alias("companies"), (100 * weighted_return).alias("return_pct"))
        .withColumn("index_level", 100 * cumulative_growth)
    )


def esg_level_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest year's returns by sector and ESG risk level, with cube subtotals."""
    group_cols = ["sector", "esg_level"]
    stocks = (
        company_esg_risk(spark, data_dir)
        .join(read_recent_returns(spark, data_dir, years=1), "symbol")
        .select("symbol", "esg_risk_score", "annual_return", *group_cols)
        .fillna({"esg_level": UNKNOWN})
    )
    for name in group_cols:
        stocks = stocks.withColumn(name, explode(array(name, lit(ALL))))
    return (
        number_within_groups(stocks, group_cols, ["annual_return", "symbol"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("companies"),
            count_if(col("esg_risk_score") > HIGH_RISK_SCORE).alias("high_risk"),
            avg("esg_risk_score").alias("mean_esg"),
            avg("annual_return").alias("mean_return"),
            exact_median("annual_return").alias("median_return"),
        )
    )


def _aggregate_category_scores(company_reviews: DataFrame) -> DataFrame:
    """Compute ``entries`` and ``mean_score`` per employer ``name_key`` and rating ``category``."""
    matches = regexp_extract_all("ratings", lit(_RATING_ENTRY_PATTERN), 0)
    parts = split("entry", "'")
    entries = (
        get_rated_reviews(company_reviews, "ratings")
        .select("name_key", explode(matches).alias("entry"))
        .select("name_key", parts[1].alias("category"), parts[3].alias("score"))
        .withColumns({"category": title_case("category"), "score": number("score")})
    )
    return (
        drop_missing(entries, "category", "score")
        .groupBy("name_key", "category")
        .agg(count("*").alias("entries"), avg("score").alias("mean_score"))
    )


def review_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's employee ratings per category with its sector's mean.

    Reviews are pre-aggregated by name before joining to listings to avoid per-review fan-out.
    """
    sector = title_or_unknown("sector").alias("sector")
    listings = companies_with_name_key(
        read_table(spark, data_dir, "company_info"), sector
    )
    scores_by_name = _aggregate_category_scores(
        read_table(spark, data_dir, "company_reviews")
    )
    scores = materialize(
        join_skewed(listings, scores_by_name, ["name_key"]).drop("name_key")
    )
    sector_means = scores.groupBy("sector", "category").agg(
        avg("mean_score").alias("sector_score")
    )
    return join_skewed(scores, sector_means, ["sector", "category"]).select(
        "company_id", "category", "sector", "entries", "mean_score", "sector_score"
    )


def correlated_peers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Find each stock's top industry peers by daily return correlation in the latest year."""
    industries = read_companies(spark, data_dir, "industry").select(
        "symbol", title_case("industry").alias("industry")
    )
    # Two returns are comparable only if they share the same start and end dates.
    interval_key = dayofyear("date").cast("bigint") * 1_000 + dayofyear("previous_date")
    returns = (
        with_previous_bar(read_latest_year_bars(spark, data_dir))
        .filter(isnotnull("previous_date"))
        .join(drop_missing(industries, "industry"), "symbol")
        .select(
            "industry",
            "symbol",
            interval_key,
            relative_change("previous_adj_close", "adj_close"),
        )
        .toDF("group", "series", "slot", "value")
    )
    return find_most_correlated(returns, limit, MIN_PEER_OBSERVATIONS).select(
        col("series").alias("symbol"),
        "rank_no",
        col("partner").alias("peer"),
        col("group").alias("industry"),
        "observations",
        "correlation",
    )
