"""Primary and foreign key checks on the natural keys of the raw tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from tickerloom.functions.dates import parse_date
from tickerloom.functions.text import upper_key
from tickerloom.operators.integrity import unsound_keys
from tickerloom.operators.rows import drop_missing, union_all
from tickerloom.plans.cleaning.feeds import INDEX_TICKER
from tickerloom.sources.tables import read_table

NATURAL_KEYS = {
    "company_info": ["company_ticker"],
    "company_index": ["date"],
    "company_stocks": ["symbol", "date"],
    "company_risk_analysis": ["symbol"],
    "index_members": ["symbol"],
    "market_quotes": ["quote_id"],
}
# Parent columns that define the valid tickers and dates, and the foreign keys that reference them.
PARENT_COLUMNS = {"company_info": ["company_ticker"], "company_index": ["date"]}
FOREIGN_KEY_COLUMNS = {
    "company_stocks": ["symbol", "date"],
    "company_risk_analysis": ["symbol"],
    "index_members": ["symbol"],
    "market_quotes": ["ticker"],
    "news_headlines": ["ticker"],
}
# Parsers by key column. Any other key column is normalized as a ticker.
_KEY_PARSERS: dict[str, Callable[[str], Column]] = {"date": parse_date, "quote_id": col}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the raw tables that are duplicated or have a null component."""

    def find_violations(table: str, key_cols: list[str]) -> DataFrame:
        parsed_cols = [
            _KEY_PARSERS.get(column, upper_key)(column).alias(column)
            for column in key_cols
        ]
        key_parts = [
            coalesce(col(column).cast("string"), lit("")) for column in key_cols
        ]
        return unsound_keys(
            read_table(spark, data_dir, table).select(*parsed_cols), key_cols
        ).select(
            lit(table).alias("table_name"),
            concat_ws("|", *key_parts).alias("key_value"),
            "problem",
            "row_count",
        )

    return union_all(
        find_violations(table, key_cols) for table, key_cols in NATURAL_KEYS.items()
    )


def _value_counts(
    spark: SparkSession, data_dir: str, columns_by_table: dict[str, list[str]]
) -> DataFrame:
    """Count rows per table, column and raw value, then normalize each distinct value only once."""

    def unpivot_columns(table: str, columns: list[str]) -> DataFrame:
        unpivoted = read_table(spark, data_dir, table).unpivot(
            [], columns, "column_name", "spelling"
        )
        return unpivoted.withColumn("table_name", lit(table))

    is_date = col("column_name") == "date"
    value = when(is_date, parse_date("spelling").cast("string")).otherwise(
        upper_key("spelling")
    )
    return (
        union_all(
            unpivot_columns(table, columns)
            for table, columns in columns_by_table.items()
        )
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("rows"))
        .select(
            "table_name",
            "column_name",
            is_date.alias("is_date"),
            value.alias("value"),
            "rows",
        )
        .transform(drop_missing, "value")
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with no company listing and price dates missing from the index table."""
    return (
        _value_counts(spark, data_dir, FOREIGN_KEY_COLUMNS)
        .filter(col("value") != INDEX_TICKER)
        .join(
            _value_counts(spark, data_dir, PARENT_COLUMNS),
            ["is_date", "value"],
            "left_anti",
        )
        .groupBy("table_name", "column_name", col("value").alias("orphan_value"))
        .agg(F.sum("rows").alias("row_count"))
    )
