"""Clean company listings, employer reviews and ESG assessments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, isnotnull

from tickerloom.functions.names import review_name_key, short_name_key
from tickerloom.functions.numbers import number
from tickerloom.functions.text import clean_text, upper_key
from tickerloom.operators.rows import drop_missing, first_per_key, last_per_key
from tickerloom.sources.tables import read_table


def deduplicate_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Return ``symbol``, ``id`` and the given columns of each ticker's lowest-id listing."""
    normalized = listings.select(
        upper_key("company_ticker").alias("symbol"), "id", *columns
    )
    return first_per_key(drop_missing(normalized, "symbol"), ["symbol"], ["id"])


def read_companies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw company listings and apply ``deduplicate_listings``."""
    return deduplicate_listings(read_table(spark, data_dir, "company_info"), *columns)


def companies_with_name_key(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``name_key``, ``company_id`` and the given columns of listings joinable to reviews."""
    return raw.filter(isnotnull("shortname")).select(
        short_name_key("shortname").alias("name_key"),
        col("id").alias("company_id"),
        *columns
    )


def count_companies_per_key(raw: DataFrame) -> DataFrame:
    """Return the listing count (``matches``) and the lowest ``company_id`` per ``name_key``."""
    return (
        companies_with_name_key(raw)
        .groupBy("name_key")
        .agg(count("*").alias("matches"), F.min("company_id").alias("company_id"))
    )


def reviews_with_name_key(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ``name_key`` join key and the given columns of every review page."""
    return raw.select(review_name_key("name").alias("name_key"), *columns)


def get_rated_reviews(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``name_key``, ``rating`` and ``columns`` of reviews with a name and numeric rating."""
    reviews = reviews_with_name_key(raw, number("rating").alias("rating"), *columns)
    return drop_missing(reviews, "name_key", "rating")


def required_assessment_fields() -> dict[str, Column]:
    """Return the parsing expressions for the required fields of an ESG assessment."""
    return {
        "symbol": upper_key("symbol"),
        "score": number("total_esg_risk_score"),
        "sector": clean_text("sector"),
        "industry": clean_text("industry"),
    }


def clean_assessments(raw: DataFrame, *columns: Column | str) -> DataFrame:
    """Return valid rows with ``esg_risk_score``, trimmed sector and industry, and ``columns``."""
    required = required_assessment_fields()
    parsed = raw.select(
        "row_id", *[expr.alias(name) for name, expr in required.items()], *columns
    )
    return drop_missing(parsed, *required).withColumnRenamed("score", "esg_risk_score")


def get_latest_assessments(
    assessments: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the most recently loaded assessment per key, breaking ties by lowest ``row_id``."""
    return last_per_key(assessments, keys, ["loaded_at", bitwise_not("row_id")])
