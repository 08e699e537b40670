"""End-to-end pipelines from source files. Each stage reads the previous stage's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct

from tickerloom.functions.numbers import integer
from tickerloom.functions.signals import esg_band
from tickerloom.functions.text import lower_key
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.numbering import number_rows, number_within_groups
from tickerloom.operators.rows import last_per_key
from tickerloom.operators.star import FlatRows, Star, read_star_or_empty
from tickerloom.plans.cleaning.companies import deduplicate_listings
from tickerloom.plans.cleaning.prices import bars_of
from tickerloom.plans.ingest.bronze import load_all, load_raw_table
from tickerloom.plans.ingest.deliveries import RAW_TABLES
from tickerloom.plans.ingest.landing import land_current_files, read_landed_files
from tickerloom.plans.report.fundamentals import (
    mean_ratings,
    build_company_overview,
    build_company_value_year,
)
from tickerloom.plans.report.views import ReportTables, publish_views
from tickerloom.plans.warehouse import stars
from tickerloom.plans.warehouse.silver import Warehouse
from tickerloom.sources.published import TableSet, empty_table
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.tables import SCHEMAS, read_table


def _with_arrival_row_id(bronze_tables: TableSet, source_type: str) -> DataFrame:
    """Read a raw table with a ``row_id`` that sorts by file, then by line number."""
    return bronze_tables.read(RAW_TABLES[source_type]).withColumn(
        "row_id", struct("file_id", "line_no")
    )


def price_files_to_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest the price files, build their star schema and publish the yearly ranking."""
    root = resolve_output_folder(spark, output_root)
    manifest = land_current_files(
        read_table(spark, data_dir, "source_files"), root, "stocks"
    )
    bronze_tables = load_raw_table(
        read_landed_files(manifest, root, "stocks"), "stocks", root
    )
    raw_prices = _with_arrival_row_id(bronze_tables, "stocks")
    prices = Warehouse(spark, root).publish(
        stars.PRICE_STAR, stars.price_rows(raw_prices)
    )

    yearly_metrics = build_company_value_year(
        bars_of(prices, arrival=stars.PRICE_STAR.key)
    ).select("symbol", "year", "days", "year_high", "year_low", "annual_return")
    with Scratch(spark) as scratch, TableSet(
        spark, f"{root}/report/prices"
    ).update() as draft:
        ranked = number_within_groups(
            yearly_metrics, ["year"], [desc("annual_return"), "symbol"], scratch
        )
        report = ranked.select(
            *yearly_metrics.columns, col("position").alias("rank_no")
        )
        return draft.replace("yearly_ranking", report)


def with_unique_company_ids(listings: DataFrame, scratch: Scratch) -> DataFrame:
    """Make ``id`` a valid primary key for listings combined from multiple files.

    No rows are dropped. The first listing to arrive with a given ID keeps it. Later duplicates and
    listings with a null ID get sequential IDs after the current maximum, in arrival order.
    """
    typed_listings = listings.withColumn("id", integer("id"))
    first_occurrences = (
        typed_listings.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("row_id").alias("row_id"))
    )
    first_occurrences = scratch.table(first_occurrences)
    max_id = max(first_occurrences.agg(F.max("id")).first()[0] or 0, 0)
    renumbered = number_rows(
        typed_listings.join(first_occurrences, "row_id", "left_anti"),
        ["row_id"],
        "id",
        scratch,
    )
    unchanged = typed_listings.join(first_occurrences, "row_id", "left_semi")
    return unchanged.unionByName(renumbered.withColumn("id", col("id") + max_id))


def files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build the silver warehouse from the source files and return an audit of its 21 tables."""
    root = resolve_output_folder(spark, output_root)
    manifest = land_current_files(read_table(spark, data_dir, "source_files"), root)
    raw_tables = {
        RAW_TABLES[source_type]: _with_arrival_row_id(bronze_tables, source_type)
        for source_type, bronze_tables in load_all(manifest, root).items()
    }
    warehouse = Warehouse(spark, root, run_id)
    with Scratch(spark) as scratch:
        raw_tables["company_info"] = with_unique_company_ids(
            raw_tables["company_info"], scratch
        )
        warehouse.refresh(raw_tables.__getitem__)
    return warehouse.audit()


def read_report_tables(warehouse: Warehouse) -> ReportTables:
    """Build the report tables from the published star schemas without reparsing raw data.

    An unpublished star schema is treated as empty. The risk schema preserves row order but not
    load timestamps, so each symbol's last assessment is used and ``loaded_at`` is null.
    """

    def read_published_star(
        star: Star, clean_fn: Callable[..., FlatRows], *raw_table_names: str
    ) -> DataFrame:
        template = clean_fn(
            *(empty_table(warehouse.spark, SCHEMAS[name]) for name in raw_table_names)
        )
        return read_star_or_empty(star, warehouse.table_set(star.name), template)

    companies = read_published_star(
        stars.COMPANY_STAR, stars.company_rows, "company_info"
    )
    reviews = read_published_star(
        stars.REVIEW_STAR, stars.review_rows, "company_reviews", "company_info"
    )
    risk = read_published_star(
        stars.RISK_STAR, stars.risk_rows, "company_risk_analysis"
    )
    prices = read_published_star(stars.PRICE_STAR, stars.price_rows, "company_stocks")

    listings = companies.withColumnsRenamed(
        {"company_id": "id", "symbol": "company_ticker"}
    )
    listings = listings.withColumn("employees", col("employees").cast("string"))
    name_keys = companies.select(
        "company_id", lower_key("company_name").alias("company_name_key")
    )
    company_ratings = join_skewed(
        reviews.select("company_id", "rating"), name_keys.dropna(), ["company_id"]
    )
    risk_scores = risk.select(
        "symbol", "risk_id", "sector", "esg_risk_score", "esg_level"
    )
    extra_risk_columns = {
        "esg_band": esg_band(col("esg_risk_score")),
        "loaded_at": lit(None).cast("timestamp"),
    }
    return ReportTables(
        overview=build_company_overview(listings),
        ratings=mean_ratings(company_ratings, count("*"), F.sum("rating")),
        risk=last_per_key(risk_scores, ["symbol"], ["risk_id"])
        .drop("risk_id")
        .withColumns(extra_risk_columns),
        years=build_company_value_year(bars_of(prices, arrival=stars.PRICE_STAR.key)),
        groups=deduplicate_listings(listings, "sector", "industry"),
    )


def files_to_report_views(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_id: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse and the seven report views from source files, and return view metrics."""
    root = resolve_output_folder(spark, output_root)
    files_to_warehouse(spark, data_dir, root, run_id)
    return publish_views(read_report_tables(Warehouse(spark, root)), root, database)
