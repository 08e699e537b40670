"""Locations and readers for the cleaned (silver) price tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tickerloom.sources.published import TableSet

PRICES = "stock_prices"
PRICE_HISTORY = "price_history"


class DataDir(str):
    """A job's ``data_dir``, with optional roots of silver tables to read instead of raw ones.

    ``prices_root`` holds the bars from ``stock_prices_upsert``, and ``history_root`` holds the
    daily quotes from ``price_downloads_refresh``. Both are already parsed and deduplicated.
    """

    prices_root: str | None
    history_root: str | None

    def __new__(
        cls, path: str, prices_root: str | None = None, history_root: str | None = None
    ) -> DataDir:
        data_dir = super().__new__(cls, path)
        data_dir.prices_root, data_dir.history_root = prices_root, history_root
        return data_dir


def price_store(spark: SparkSession, output_root: str) -> TableSet:
    """Open the table set of price bars under an output root."""
    return TableSet(spark, f"{output_root}/silver/current_prices")


def history_store(spark: SparkSession, output_root: str) -> TableSet:
    """Open the table set of daily quotes and downloads under an output root."""
    return TableSet(spark, f"{output_root}/silver/price_history")


def read_stored_bars(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame | None:
    """Read the stored bars with the given extra fields, or return None if no prices root is set."""
    if not isinstance(data_dir, DataDir) or not data_dir.prices_root:
        return None
    prices = price_store(spark, data_dir.prices_root).read(PRICES)
    return prices.select("symbol", "date", "row_id", "adj_close", *fields)


def read_stored_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the stored daily quotes per ticker, or return None if no history root is set."""
    if not isinstance(data_dir, DataDir) or not data_dir.history_root:
        return None
    return history_store(spark, data_dir.history_root).read(PRICE_HISTORY)


def key_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Return a partition expression that hashes the keys into ``num_buckets`` buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))
