"""Select the latest delivery of each source file and parse it according to its kind."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    lit,
    map_values,
    size,
    to_json,
    try_element_at,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickerloom.functions.headers import index_column, snake_case
from tickerloom.sources.csv_files import read_columns, read_documents
from tickerloom.sources.tables import read_table, source_columns

# Maps each file kind to its target raw table.
RAW_TABLES = {
    "companies": "company_info",
    "index": "company_index",
    "stocks": "company_stocks",
    "historical": "company_historical_stocks",
    "reviews": "company_reviews",
    "risk": "company_risk_analysis",
}
FILE_IDENTITY = ("dataset", "file_name")


def get_latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = FILE_IDENTITY
) -> DataFrame:
    """Return the latest delivery of each file. Only the ids are aggregated, not the contents."""
    latest_ids = deliveries.groupBy(*keys).agg(F.max("file_id").alias("file_id"))
    return deliveries.join(latest_ids.select("file_id"), "file_id", "left_semi")


def read_current_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read ``file_id``, ``kind`` and ``content`` of the latest deliveries of the given kinds."""
    latest = get_latest_deliveries(read_table(spark, data_dir, "source_files"))
    return latest.filter(col("kind").isin(*kinds)).select("file_id", "kind", "content")


def raw_columns(kind: str) -> list[str]:
    """Return the raw column names for the given file kind, excluding ``file_id``."""
    if kind == "historical":
        return ["date_text", "key_count", "filled_count", "data"]
    return source_columns(RAW_TABLES[kind])


def get_header_normalizer(table: str) -> Callable[[Column], Column]:
    """Return the function that normalizes file headers to the raw table's column names."""
    return index_column if table == "company_index" else snake_case


def read_records(files: DataFrame, kind: str) -> DataFrame:
    """Parse files of one kind into records, with ``raw_columns`` added as unmodified strings.

    History files have a column per ticker, so each of their records becomes a JSON document.
    """
    if kind != "historical":
        schema = StructType(
            [StructField(name, StringType()) for name in raw_columns(kind)]
        )
        return read_columns(files, schema, get_header_normalizer(RAW_TABLES[kind]))
    return read_documents(files).withColumns(
        {
            "date_text": try_element_at("document", lit("Date")),
            "key_count": size("document"),
            "filled_count": size(array_compact(map_values("document"))),
            "data": to_json("document"),
        }
    )
