"""Clean the live quote and headline feeds, and select the index members tracked by the report.

Both feeds redeliver some rows; rows with the same id are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import finite
from tickerloom.functions.signals import SENTIMENTS
from tickerloom.functions.text import upper_key
from tickerloom.operators.rows import drop_missing, last_per_key

# The ticker of the index itself, and the share classes excluded from the report.
INDEX_TICKER = "^GSPC"
EXCLUDED_MEMBERS = ("BRK.B", "BF.B")

CANDLE_FIELDS = ("open", "high", "low")


def clean_quotes(raw: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return quotes that have a ticker and a close, with a UTC ``date`` and the given fields."""
    parsed = raw.select(
        upper_key("ticker").alias("ticker"),
        utc_day("quote_time").alias("date"),
        "quote_id",
        "quote_time",
        finite("close").alias("close"),
        *[
            finite(field).alias(field) if field in CANDLE_FIELDS else field
            for field in fields
        ],
    )
    return drop_missing(parsed, "ticker", "close")


def daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per ticker and day. Corrections have a higher id and so win ties."""
    return last_per_key(quotes, ["ticker", "date"], ["quote_time", "quote_id"])


def get_member_symbols(raw: DataFrame) -> DataFrame:
    """Return the distinct ``symbol`` values of the index members eligible for the report."""
    symbols = raw.select(upper_key("symbol").alias("symbol"))
    return symbols.filter(
        ~col("symbol").isin(INDEX_TICKER, *EXCLUDED_MEMBERS)
    ).distinct()


def get_tracked_symbols(raw: DataFrame) -> DataFrame:
    """Return the ``symbol`` of each eligible index member and of the index itself."""
    index_symbol = raw.sparkSession.range(1).select(lit(INDEX_TICKER).alias("symbol"))
    return get_member_symbols(raw).unionByName(index_symbol)


def clean_headlines(raw: DataFrame) -> DataFrame:
    """Return ``headline_id``, ``ticker``, ``published_at`` and ``label`` of rows with a ticker."""
    parsed = raw.select(
        "headline_id", upper_key("ticker").alias("ticker"), "published_at", "label"
    )
    return drop_missing(parsed, "ticker")


def get_labelled_headlines(raw: DataFrame) -> DataFrame:
    """Return headlines that have a ticker and an editor's sentiment label, with a UTC ``date``."""
    labelled = clean_headlines(raw.filter(col("label").isin(*SENTIMENTS)))
    return labelled.withColumn("date", utc_day("published_at")).drop("published_at")


def get_distinct_labelled_headlines(raw: DataFrame) -> DataFrame:
    """Return the deduplicated result of ``get_labelled_headlines``."""
    return get_labelled_headlines(raw).distinct()
