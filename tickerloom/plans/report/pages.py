"""Precompute and publish ticker detail pages so that a lookup does not recompute every page.

Each page is a single row with nested columns for both sheets, both charts and the headlines. Row
size is bounded by the chart and headline limits. Pages are bucketed by symbol, so a lookup reads
only one bucket.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tickerloom.functions.text import upper_key
from tickerloom.operators.joins import join_skewed
from tickerloom.plans.cleaning.feeds import CANDLE_FIELDS
from tickerloom.plans.report import charts, sheets
from tickerloom.plans.report.news import recent_headlines, sentiment_share
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.stored import key_bucket
from tickerloom.sources.tables import read_table

PAGES_TABLE = "ticker_pages"
MIN_BUCKETS = 8
PAGES_PER_BUCKET = 20_000


def _page_store(spark: SparkSession, output_root: str) -> TableSet:
    return TableSet(spark, f"{output_root}/report/pages")


def _struct_without_symbol(df: DataFrame) -> Column:
    return struct(*[name for name in df.columns if name != "symbol"])


def _collect_section(df: DataFrame, section_name: str) -> DataFrame:
    """Collect each symbol's rows into an array of structs, sorted by the first struct field."""
    sorted_rows = sort_array(collect_list(_struct_without_symbol(df)))
    return df.groupBy("symbol").agg(sorted_rows.alias(section_name))


def publish_ticker_pages(
    spark: SparkSession, data_dir: str, output_root: str
) -> DataFrame:
    """Atomically overwrite and return the pages of all tickers with complete data."""
    with Scratch(spark) as scratch, _page_store(spark, output_root).update() as draft:
        quotes = scratch.table(
            charts.read_tracked_quotes(spark, data_dir, *CANDLE_FIELDS)
        )
        latest_year_values = sheets.read_latest_year_values(spark, data_dir)
        profiles = scratch.table(
            sheets.build_recommendation_profiles(
                spark, data_dir, latest_year_values, quotes
            )
        )
        fact_sheets = sheets.build_fact_sheets(profiles)
        signal_sheets = sheets.build_signal_sheets(
            profiles, sentiment_share(spark, data_dir)
        )
        pages = fact_sheets.select(
            "symbol", _struct_without_symbol(fact_sheets).alias("fact_sheet")
        ).join(
            signal_sheets.select(
                "symbol", _struct_without_symbol(signal_sheets).alias("signal_sheet")
            ),
            "symbol",
        )
        sections = {
            "year_chart": charts.build_last_year_price_series(quotes),
            "candles": charts.candles(quotes),
            "headlines": recent_headlines(spark, data_dir).withColumnRenamed(
                "ticker", "symbol"
            ),
        }
        for name, section_df in sections.items():
            pages = pages.join(_collect_section(section_df, name), "symbol", "left")
            pages = pages.withColumn(name, coalesce(name, array()))
        draft.notes["buckets"] = max(MIN_BUCKETS, profiles.count() // PAGES_PER_BUCKET)
        draft.drop(PAGES_TABLE)
        return draft.append(
            PAGES_TABLE, pages, key_bucket(draft.notes["buckets"], "symbol")
        )


def read_ticker_page(
    spark: SparkSession, output_root: str, ticker: str | None
) -> DataFrame:
    """Return a ticker's published page, or no rows if it has none. Ignores case and padding."""
    store = _page_store(spark, output_root)
    symbol = upper_key(lit(ticker).cast("string"))
    bucket = (
        spark.sql("VALUES 0")
        .select(key_bucket(store.notes.get("buckets", 1), symbol))
        .first()
    )
    return store.read(PAGES_TABLE, list(bucket)).filter(col("symbol") == symbol)


def ticker_page_lookup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish all ticker pages, then look up each distinct raw symbol in ``index_members``."""
    pages = publish_ticker_pages(
        spark, data_dir, resolve_output_folder(spark, output_root)
    )
    requests = (
        read_table(spark, data_dir, "index_members")
        .select(col("symbol").alias("request"))
        .dropna()
        .distinct()
        .withColumn("symbol", upper_key("request"))
    )
    has_page = isnotnull("fact_sheet")
    fact_columns = [
        "company_name",
        "rating",
        "esg_risk_score",
        "annual_return",
        "year_high",
        "year_low",
    ]
    size_columns = {
        "chart_days": "year_chart",
        "candles": "candles",
        "headlines": "headlines",
    }
    return join_skewed(requests, pages, ["symbol"], "left").select(
        "request",
        "symbol",
        has_page.alias("found"),
        *[f"fact_sheet.{name}" for name in fact_columns],
        "signal_sheet.base_recommendation",
        "signal_sheet.recommendation",
        *[
            when(has_page, size(section)).alias(name)
            for name, section in size_columns.items()
        ],
        try_element_at("year_chart.close", lit(-1)).alias("last_close"),
        get("headlines.headline_id", 0).alias("latest_headline_id"),
    )
