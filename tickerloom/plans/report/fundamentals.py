"""Company fundamentals for the report: profile, employer rating, ESG risk and yearly metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tickerloom.functions.numbers import count_or_zero
from tickerloom.functions.signals import esg_band, rating_band
from tickerloom.functions.text import (
    clean_text,
    lower_key,
    title_case,
    title_or_unknown,
)
from tickerloom.operators.joins import join_skewed
from tickerloom.plans.cleaning.companies import (
    deduplicate_listings,
    companies_with_name_key,
    get_latest_assessments,
    get_rated_reviews,
    clean_assessments,
)
from tickerloom.plans.cleaning.prices import (
    read_bars,
    year_range_aggregates,
    aggregate_yearly_bars,
)
from tickerloom.sources.tables import read_table


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per ticker, taking all columns from the listing with the lowest id."""
    return build_company_overview(read_table(spark, data_dir, "company_info"))


def build_company_overview(listings: DataFrame) -> DataFrame:
    """Build the ``company_overview`` table from listings with their raw column names."""
    columns = ["company_name", "sector", "industry", "employees", "description"]
    return deduplicate_listings(listings, *columns).select(
        "symbol",
        col("id").alias("company_id"),
        clean_text("company_name").alias("company_name"),
        lower_key("company_name").alias("company_name_key"),
        title_or_unknown("sector").alias("sector_name"),
        title_or_unknown("industry").alias("industry_name"),
        count_or_zero("employees").alias("employees"),
        clean_text("description").alias("company_description"),
    )


def company_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean employer rating and rating band per company name.

    Every matching (review page, listing) pair counts toward the mean. Both sides are pre-aggregated
    by name key, which avoids a many-to-many join.
    """
    review_totals = (
        get_rated_reviews(read_table(spark, data_dir, "company_reviews"))
        .groupBy("name_key")
        .agg(count("*").alias("pages"), F.sum("rating").alias("points"))
    )
    company_name_key = lower_key("company_name").alias("company_name_key")
    listing_counts = (
        companies_with_name_key(
            read_table(spark, data_dir, "company_info"), company_name_key
        )
        .filter(isnotnull("company_name_key"))
        .groupBy("name_key", "company_name_key")
        .agg(count("*").alias("listings"))
    )
    review_count = F.sum(col("pages") * col("listings"))
    rating_sum = F.sum(col("points") * col("listings"))
    return mean_ratings(
        join_skewed(listing_counts, review_totals, ["name_key"]),
        review_count,
        rating_sum,
    )


def mean_ratings(ratings: DataFrame, review_count: Column, points: Column) -> DataFrame:
    """Build ``company_rating`` from aggregates for the review count and rating sum (``points``)."""
    return (
        ratings.groupBy("company_name_key")
        .agg(
            review_count.alias("review_count"),
            F.round(points / review_count, 6).alias("rating"),
        )
        .withColumn("rating_band", rating_band(col("rating")))
    )


def company_esg_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid ESG assessment per symbol, ignoring any newer invalid ones."""
    raw = read_table(spark, data_dir, "company_risk_analysis")
    assessments = clean_assessments(raw, "loaded_at", "esg_risk_level").drop("industry")
    return get_latest_assessments(assessments).select(
        "symbol",
        title_case("sector").alias("sector"),
        "esg_risk_score",
        title_case("esg_risk_level").alias("esg_level"),
        esg_band(col("esg_risk_score")).alias("esg_band"),
        "loaded_at",
    )


def company_value_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high, low and return per symbol and calendar year, the input to all rankings.

    The return is the percentage change from the year's first adjusted close to its last.
    """
    return build_company_value_year(read_bars(spark, data_dir, "high", "low"))


def build_company_value_year(bars: DataFrame) -> DataFrame:
    """The rows of ``company_value_year``, from bars with their high and low."""
    return aggregate_yearly_bars(bars, *year_range_aggregates()).drop(
        "first_close", "last_close"
    )
