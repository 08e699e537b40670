"""Data mart of monthly stock metrics, enriched with company, index, ESG risk and news data.

Each of its three layers reads the previous layer's files: staging cleans the sources, the
intermediate layer aggregates them by month, and the mart joins them into a small star schema.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    quarter,
    struct,
    trunc,
    when,
    year,
)

from tickerloom.functions.dates import year_month_key, utc_day
from tickerloom.functions.numbers import percent_change, positive
from tickerloom.functions.signals import POSITIVE
from tickerloom.operators.integrity import Key, KeyViolation, require_keys, unsound_keys
from tickerloom.operators.joins import join_as_of
from tickerloom.operators.numbering import number_rows
from tickerloom.plans.cleaning.companies import (
    get_latest_assessments,
    clean_assessments,
)
from tickerloom.plans.cleaning.feeds import get_distinct_labelled_headlines
from tickerloom.plans.cleaning.prices import read_bars, read_index_levels
from tickerloom.plans.report import fundamentals
from tickerloom.sources.published import Snapshot, TableSet
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.sql_names import create_sql_views
from tickerloom.sources.tables import read_table
from tickerloom.steps import run_concurrently

FACT = "fact_company_month"
SYMBOLS = "dim_mart_symbol"
MONTHS = "dim_mart_month"
DICTIONARY_TABLE = "mart_dictionary"

KEY_CONSTRAINTS = (
    Key(SYMBOLS, "symbol_id"),
    Key(MONTHS, "month_id"),
    Key(FACT, "symbol_id", parent=SYMBOLS),
    Key(FACT, "month_id", parent=MONTHS),
)
NATURAL_KEYS = {FACT: ["symbol_id", "month_id"], SYMBOLS: ["symbol"]}

TABLE_DESCRIPTIONS = {
    FACT: "One row for each symbol and calendar month in which it has a price.",
    SYMBOLS: "One row for each symbol that has a price, with its first listing.",
    MONTHS: "One row for each calendar month in which any symbol has a price.",
    DICTIONARY_TABLE: "What each table and column of the mart holds.",
}
# Also defines the mart's output columns and their order, so every column is documented.
COLUMN_DESCRIPTIONS = {
    FACT: {
        "symbol_id": f"The symbol, in {SYMBOLS}.",
        "month_id": f"The month, in {MONTHS}.",
        "days": "The days of the month with a positive adjusted close.",
        "adj_close": "The adjusted close on the last of those days.",
        "month_high": "The highest positive daily high; null without one.",
        "month_low": "The lowest positive daily low; null without one.",
        "volume": "The sum of the daily volumes that are not negative; null without one.",
        "return_pct": "The change of adj_close since the calendar month before, in percent.",
        "esg_risk_score": "The newest ESG risk score that was loaded by the month's end.",
        "headlines": "The month's headlines that an editor has labelled.",
        "positive_headlines": "Those of them that are labelled positive.",
    },
    SYMBOLS: {
        "symbol_id": "The symbol's place in alphabetical order, from 1.",
        "symbol": "The ticker, trimmed and in upper case.",
        "company_id": "The lowest id among the ticker's listings; null if it has none.",
        "sector_name": "That listing's sector, or Unknown.",
        "industry_name": "That listing's industry, or Unknown.",
    },
    MONTHS: {
        "month_id": "The month as a number such as 202401.",
        "month_start": "The month's first day.",
        "year": "The calendar year.",
        "quarter": "The quarter of that year, from 1.",
        "index_return_pct": "The change of the index since the calendar month before, in percent.",
    },
    DICTIONARY_TABLE: {
        "table_name": "The table that is described.",
        "column_name": "The column that is described; null for the table as a whole.",
        "description": "What it holds.",
    },
}

_MONTH_KEY = ["symbol", "month_start"]


def _read_staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    read_raw = partial(read_table, spark, data_dir)
    headlines = get_distinct_labelled_headlines(read_raw("news_headlines"))
    return {
        "bars": read_bars(spark, data_dir, "high", "low", "volume"),
        "levels": read_index_levels(spark, data_dir),
        "companies": fundamentals.company_overview(spark, data_dir).select(
            "symbol", "company_id", "sector_name", "industry_name"
        ),
        "assessments": clean_assessments(
            read_raw("company_risk_analysis"), "loaded_at"
        ).select("symbol", "loaded_at", "row_id", "esg_risk_score"),
        "headlines": headlines.withColumnRenamed("ticker", "symbol"),
    }


def _monthly_return(series_col: str, value_col: str) -> Column:
    window = Window.partitionBy(series_col).orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    return when(
        is_consecutive_month, percent_change(lag(value_col).over(window), value_col)
    )


def _build_intermediate_tables(staging: Snapshot) -> dict[str, DataFrame]:
    month_start = trunc("date", "month").alias("month_start")
    prices_by_month = staging.read("bars").groupBy("symbol", month_start)
    levels_by_month = staging.read("levels").groupBy("series", month_start)
    headlines_by_month = staging.read("headlines").groupBy("symbol", month_start)
    load_month = trunc(utc_day("loaded_at"), "month")
    return {
        "stock_months": prices_by_month.agg(
            count("*").alias("days"),
            max_by("adj_close", "date").alias("adj_close"),
            F.max(positive("high")).alias("month_high"),
            F.min(positive("low")).alias("month_low"),
            F.sum(when(col("volume") >= 0, col("volume"))).alias("volume"),
        ).withColumn("return_pct", _monthly_return("symbol", "adj_close")),
        "index_months": levels_by_month.agg(
            max_by("value", "date").alias("value")
        ).select(
            "month_start", _monthly_return("series", "value").alias("index_return_pct")
        ),
        "news_months": headlines_by_month.agg(
            count("*").alias("headlines"),
            count_if(col("label") == POSITIVE).alias("positive_headlines"),
        ),
        "risk_months": get_latest_assessments(
            staging.read("assessments").withColumn("month_start", load_month),
            _MONTH_KEY,
        ),
        "priced_companies": staging.read("bars")
        .select("symbol")
        .distinct()
        .join(staging.read("companies"), "symbol", "left")
        .fillna("Unknown", ["sector_name", "industry_name"]),
    }


def _build_data_dictionary(spark: SparkSession) -> DataFrame:
    entries = [
        struct(lit(table), lit(column).cast("string"), lit(description))
        for table, columns in COLUMN_DESCRIPTIONS.items()
        for column, description in {None: TABLE_DESCRIPTIONS[table], **columns}.items()
    ]
    df = spark.range(1, numPartitions=1).select(inline(array(*entries)))
    return df.toDF(*COLUMN_DESCRIPTIONS[DICTIONARY_TABLE])


def _build_mart_tables(
    intermediate: Snapshot, scratch: Scratch
) -> dict[str, DataFrame]:
    stocks = intermediate.read("stock_months").withColumn(
        "month_id", year_month_key("month_start")
    )
    symbols = number_rows(
        intermediate.read("priced_companies"), ["symbol"], "symbol_id", scratch
    )
    stocks_with_esg = join_as_of(
        stocks, intermediate.read("risk_months"), *_MONTH_KEY, "esg_risk_score"
    )
    tables = {
        FACT: stocks_with_esg.join(symbols, "symbol")
        .join(intermediate.read("news_months"), _MONTH_KEY, "left")
        .fillna(0, ["headlines", "positive_headlines"]),
        SYMBOLS: symbols,
        MONTHS: stocks.select("month_id", "month_start")
        .distinct()
        .join(intermediate.read("index_months"), "month_start", "left")
        .withColumns({"year": year("month_start"), "quarter": quarter("month_start")}),
        DICTIONARY_TABLE: _build_data_dictionary(intermediate.spark),
    }
    return {name: df.select(*COLUMN_DESCRIPTIONS[name]) for name, df in tables.items()}


def _validate_keys(mart: Snapshot) -> None:
    require_keys(
        {name: mart.read(name) for name in (FACT, SYMBOLS, MONTHS)}, KEY_CONSTRAINTS
    )
    for name, key_columns in NATURAL_KEYS.items():
        if not unsound_keys(mart.read(name), key_columns).isEmpty():
            raise KeyViolation(f"{name} has an empty or repeated key")


def company_month_mart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build, validate and publish the monthly mart, and return its denormalized fact table.

    Tables are written as Parquet and registered as SQL views, in the catalog ``database`` if given
    or in the current session otherwise. If key validation fails, the previous mart is retained.
    """
    root = resolve_output_folder(spark, output_root)

    def publish_layer(layer: str, tables: Mapping[str, DataFrame]) -> TableSet:
        target = TableSet(spark, f"{root}/mart/{layer}")
        with target.update() as draft:
            write_tasks = {
                name: partial(draft.replace, name, df) for name, df in tables.items()
            }
            run_concurrently(spark, write_tasks)
            if FACT in draft:
                _validate_keys(draft)
        return target

    intermediate = publish_layer(
        "intermediate",
        _build_intermediate_tables(
            publish_layer("staging", _read_staging_tables(spark, data_dir))
        ),
    )
    with Scratch(spark) as scratch:
        mart = publish_layer("company_month", _build_mart_tables(intermediate, scratch))
    create_sql_views(mart, database)
    measures = list(COLUMN_DESCRIPTIONS[FACT])[2:]
    measures.insert(measures.index("return_pct") + 1, "index_return_pct")
    return (
        mart.read(FACT)
        .join(mart.read(SYMBOLS), "symbol_id")
        .join(mart.read(MONTHS), "month_id")
        .select(*_MONTH_KEY, "company_id", "sector_name", "industry_name", *measures)
    )
