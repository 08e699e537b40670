"""Entity resolution: match review pages to company listings, and listings to each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    min_by,
    when,
)

from tickerloom.functions.text import lower_key, upper_key
from tickerloom.operators.components import connected_components
from tickerloom.operators.edit_distance import find_fuzzy_matches
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import first_per_key
from tickerloom.plans.cleaning.companies import (
    count_companies_per_key,
    reviews_with_name_key,
)
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import read_table

# At an edit distance of two, shorter names would match almost anything.
MIN_FUZZY_LENGTH = 6


def review_name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each review page's name key matches zero, one or multiple listings."""
    reviews = reviews_with_name_key(
        read_table(spark, data_dir, "company_reviews"), "row_id"
    )
    companies = count_companies_per_key(read_table(spark, data_dir, "company_info"))
    matches = coalesce("matches", lit(0))
    status = (
        when(matches == 0, "unmatched")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
    )
    return join_skewed(reviews, companies, ["name_key"], "left").select(
        "row_id",
        "name_key",
        matches.alias("matches"),
        "company_id",
        status.alias("status"),
    )


def review_fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest company within edit distance two for review pages with no exact match.

    ``candidates`` counts the listings tied at the minimum distance; ties are broken by lowest id.
    Names are deduplicated on both sides before matching, so each is searched only once.
    """
    meets_min_length = length("name_key") >= MIN_FUZZY_LENGTH
    reviews = reviews_with_name_key(
        read_table(spark, data_dir, "company_reviews"), "row_id"
    )
    companies = materialize(
        count_companies_per_key(read_table(spark, data_dir, "company_info")).filter(
            meets_min_length
        )
    )
    unmatched_names = reviews.select("name_key").filter(meets_min_length).distinct()
    unmatched_names = materialize(
        unmatched_names.join(companies, "name_key", "left_anti")
    )
    matches_by_distance = (
        find_fuzzy_matches(unmatched_names, companies.select("name_key"))
        .toDF("name_key", "company_key", "distance")
        .join(companies.withColumnRenamed("name_key", "company_key"), "company_key")
        .groupBy("name_key", "distance")
        .agg(
            F.min("company_id").alias("company_id"),
            min_by("company_key", "company_id").alias("company_key"),
            F.sum("matches").alias("candidates"),
        )
    )
    best_matches = first_per_key(matches_by_distance, ["name_key"], ["distance"])
    return join_skewed(reviews, best_matches, ["name_key"]).select(
        "row_id", "name_key", "company_id", "company_key", "distance", "candidates"
    )


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same company across renames, ticker changes and share classes.

    Listings that share a ticker, an ISIN or a name are linked transitively. Each is linked only to
    the lowest id with the same value, so a frequent value does not cause a quadratic number of edges.
    """
    listings = materialize(
        read_table(spark, data_dir, "company_info").select(
            col("id").alias("company_id"),
            upper_key("company_ticker").alias("symbol"),
            upper_key("isin").alias("isin"),
            lower_key("company_name").alias("name"),
        )
    )
    match_keys = listings.unpivot(
        "company_id", ["symbol", "isin", "name"], "kind", "value"
    ).dropna()
    min_ids = match_keys.groupBy("kind", "value").agg(
        F.min("company_id").alias("first_id")
    )
    edges = (
        join_skewed(match_keys, min_ids, ["kind", "value"])
        .filter(col("company_id") != col("first_id"))
        .select("company_id", "first_id")
    )
    components = connected_components(edges).toDF("company_id", "root")
    resolved_listings = listings.join(components, "company_id", "left").select(
        "company_id", "symbol", coalesce("root", "company_id").alias("entity_id")
    )
    entity_stats = resolved_listings.groupBy("entity_id").agg(
        count("*").alias("entity_size"),
        count_distinct("symbol").alias("entity_tickers"),
    )
    return join_skewed(resolved_listings, entity_stats, ["entity_id"]).select(
        "company_id", "symbol", "entity_id", "entity_size", "entity_tickers"
    )
