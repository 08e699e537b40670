"""Schemas and readers for the raw tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_NUMBER = DoubleType()
_DAY = DateType()
_INSTANT = TimestampType()


def _build_schema(columns: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string."""
    return StructType(
        [StructField(c, types.get(c, StringType())) for c in columns.split()]
    )


SCHEMAS = {
    "company_info": _build_schema(
        "id company_ticker company_name shortname ceo founded employees description isin sector"
        " industry location exchange marketcap",
        id=_ID,
    ),
    "company_index": _build_schema(
        "row_id date index_value dividend earnings", row_id=_ID
    ),
    "company_stocks": _build_schema(
        "row_id date symbol adj_close close high low open volume loaded_at",
        row_id=_ID,
        loaded_at=_INSTANT,
    ),
    "company_historical_stocks": _build_schema("row_id data", row_id=_ID),
    "company_reviews": _build_schema(
        "row_id name rating reviews ceo_count ceo_approval interview_count interview_experience"
        " interview_difficulty interview_duration salary description happiness ratings locations"
        " roles employees revenue website industry headquarters",
        row_id=_ID,
    ),
    "company_risk_analysis": _build_schema(
        "row_id symbol name sector industry full_time_employees total_esg_risk_score"
        " environment_risk_score governance_risk_score social_risk_score esg_risk_percentile"
        " esg_risk_level controversy_score controversy_level loaded_at",
        row_id=_ID,
        loaded_at=_INSTANT,
    ),
    "index_members": _build_schema("symbol security_name"),
    "market_quotes": _build_schema(
        "quote_id ticker quote_time open high low close volume received_at",
        quote_id=_ID,
        quote_time=_INSTANT,
        open=_NUMBER,
        high=_NUMBER,
        low=_NUMBER,
        close=_NUMBER,
        volume=LongType(),
        received_at=_INSTANT,
    ),
    "news_headlines": _build_schema(
        "headline_id ticker published_at title label received_at",
        headline_id=_ID,
        published_at=_INSTANT,
        received_at=_INSTANT,
    ),
    "crisis_periods": _build_schema(
        "crisis_name kind start_date end_date", start_date=_DAY, end_date=_DAY
    ),
    "commodity_prices": _build_schema(
        "row_id commodity price_date price", row_id=_ID, price_date=_DAY, price=_NUMBER
    ),
    "source_files": _build_schema(
        "file_id dataset file_name kind content delivered_at",
        file_id=_ID,
        delivered_at=_INSTANT,
    ),
}


def source_columns(name: str) -> list[str]:
    """Return a table's source columns, excluding the metadata columns added at load time."""
    return [c for c in SCHEMAS[name].fieldNames() if c not in ("row_id", "loaded_at")]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a raw table as a file stream."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )
