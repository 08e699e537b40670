"""Clean daily stock prices, index levels, packed price history and commodity prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bitwise_not,
    coalesce,
    col,
    count,
    datediff,
    from_json,
    get,
    inline,
    lag,
    length,
    lit,
    map_entries,
    max_by,
    min_by,
    reverse,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    try_variant_get,
    when,
    year,
)

from tickerloom.functions.arrays import deduplicate_sorted_array, sort_with_index
from tickerloom.functions.dates import parse_date
from tickerloom.functions.numbers import finite, number, percent_change, positive
from tickerloom.functions.text import upper_key
from tickerloom.operators.rows import (
    drop_missing,
    prevent_filter_pushdown,
    last_per_key,
)
from tickerloom.operators.windows import series_window
from tickerloom.sources.stored import read_stored_bars
from tickerloom.sources.tables import read_table

# Numeric fields of a price row, other than the required adjusted close.
PRICE_FIELDS = ("close", "high", "low", "open", "volume")
# Numeric fields of a trading day, in the order they appear in a packed history entry.
OHLCV = ("open", "high", "low", "close", "volume")
# Series name of the index. Stock symbols are upper case, so none can collide with it.
INDEX_SERIES = "index"
# No daily return is computed between bars further apart than this.
MAX_RETURN_GAP_DAYS = 7


def required_price_fields() -> dict[str, Column]:
    """Return the parsing expressions for the required fields of a raw price row."""
    return {
        "date": parse_date("date"),
        "symbol": upper_key("symbol"),
        "adj_close": number("adj_close"),
    }


def parse_prices(
    raw: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Parse the date, symbol, adjusted close and given fields of every raw price row."""
    field_exprs = {
        **required_price_fields(),
        **{field: number(field) for field in fields},
    }
    return raw.select(*keep, *[expr.alias(name) for name, expr in field_exprs.items()])


def clean_prices(
    raw: DataFrame, fields: Sequence[str] = (), keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return prices with all required fields, keeping duplicate dates and non-positive values."""
    return drop_missing(parse_prices(raw, fields, keep), "date", "symbol", "adj_close")


def loaded_prices(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return cleaned prices with a positive adjusted close, including their load timestamp."""
    return clean_prices(raw, fields, ["row_id", "loaded_at"]).filter(
        col("adj_close") > 0
    )


def read_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw prices with a positive adjusted close, keeping duplicate dates."""
    return clean_prices(read_table(spark, data_dir, "company_stocks")).filter(
        col("adj_close") > 0
    )


def bars_of(prices: DataFrame, arrival: str = "row_id") -> DataFrame:
    """Return one bar per symbol and date: the last row to arrive with a positive adjusted close."""
    return last_per_key(
        prices.filter(col("adj_close") > 0), ["symbol", "date"], [arrival]
    )


def read_bars(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the daily price bars with the adjusted close and the given fields."""
    if (stored := read_stored_bars(spark, data_dir, *fields)) is not None:
        return stored
    return bars_of(clean_prices(read_table(spark, data_dir, "company_stocks"), fields))


def count_price_rows(spark: SparkSession, data_dir: str) -> int:
    """Count the input rows of ``read_bars`` to get an upper bound on the bars without parsing."""
    stored = read_stored_bars(spark, data_dir)
    return (
        read_table(spark, data_dir, "company_stocks") if stored is None else stored
    ).count()


def read_latest_year_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars of the latest year with data, filtering out earlier rows before the shuffle."""
    stored = read_stored_bars(spark, data_dir)
    prices = read_positive_prices(spark, data_dir) if stored is None else stored
    return bars_of(
        prices.filter(year("date") == prices.select(year(F.max("date"))).scalar())
    )


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_adj_close``, both null for a symbol's first bar."""
    return bars.withColumns(
        {
            f"previous_{name}": lag(name).over(series_window("symbol"))
            for name in ("date", "adj_close")
        }
    )


def is_within_return_gap() -> Column:
    """Return whether a bar is at most ``MAX_RETURN_GAP_DAYS`` after the previous one."""
    return datediff("date", "previous_date") <= MAX_RETURN_GAP_DAYS


def compute_daily_growth(bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and ``growth`` (ratio to the prior bar), skipping long gaps."""
    growth = (col("adj_close") / col("previous_adj_close")).alias("growth")
    return (
        with_previous_bar(bars)
        .filter(is_within_return_gap())
        .select("symbol", "date", growth)
    )


def aggregate_yearly_bars(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute bar count, first and last bar, return and ``extra_aggs`` per symbol and year."""
    return (
        bars.groupBy("symbol", year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("adj_close", "date").alias("first_close"),
            max_by("adj_close", "date").alias("last_close"),
            *extra_aggs,
        )
        .withColumn("annual_return", percent_change("first_close", "last_close"))
    )


def read_annual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``aggregate_yearly_bars`` without ``days``, using one pre-aggregated shuffle.

    A year's first and last bar can be selected from the raw rows without deduplicating every day.
    """
    if (stored := read_stored_bars(spark, data_dir)) is not None:
        return aggregate_yearly_bars(stored).drop("days")
    first_bar = F.min(struct("date", bitwise_not("row_id"), "adj_close"))
    last_bar = F.max(struct("date", "row_id", "adj_close"))
    return (
        read_positive_prices(spark, data_dir)
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            first_bar["date"].alias("first_date"),
            last_bar["date"].alias("last_date"),
            first_bar["adj_close"].alias("first_close"),
            last_bar["adj_close"].alias("last_close"),
        )
        .withColumn("annual_return", percent_change("first_close", "last_close"))
    )


def year_range_aggregates() -> list[Column]:
    """Return the ``year_high`` and ``year_low`` aggregates, which ignore non-positive prices."""
    return [
        F.max(positive("high")).alias("year_high"),
        F.min(positive("low")).alias("year_low"),
    ]


def required_index_fields() -> dict[str, Column]:
    """Return the parsing expressions for the required fields of a raw index row."""
    return {"date": parse_date("date"), "index_value": number("index_value")}


def clean_index(raw: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return valid index rows, keeping duplicate dates and non-positive values."""
    field_exprs = {
        **required_index_fields(),
        **{field: number(field) for field in fields},
    }
    parsed = raw.select(
        "row_id", *[expr.alias(name) for name, expr in field_exprs.items()]
    )
    return drop_missing(parsed, "date", "index_value")


def read_index_levels(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read each day's latest positive index level as ``series``, ``date``, ``value`` and fields.

    The result has one row per date, so its size is bounded by the date range.
    """
    index_rows = clean_index(read_table(spark, data_dir, "company_index"), fields)
    levels = last_per_key(
        index_rows.filter(col("index_value") > 0), ["date"], ["row_id"]
    )
    return levels.select(
        lit(INDEX_SERIES).alias("series"),
        "date",
        col("index_value").alias("value"),
        *fields,
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all adjusted closes and index levels as ``series``, ``date`` and ``value``."""
    stocks = read_bars(spark, data_dir).select(
        col("symbol").alias("series"), "date", col("adj_close").alias("value")
    )
    return stocks.unionByName(read_index_levels(spark, data_dir))


def read_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest positive ``price`` per ``commodity`` and ``date``."""
    raw = read_table(spark, data_dir, "commodity_prices").filter(finite("price") > 0)
    latest = last_per_key(raw, ["commodity", "price_date"], ["row_id"])
    return latest.select("commodity", col("price_date").alias("date"), "price")


def unnest_history(raw: DataFrame) -> DataFrame:
    """Explode the daily JSON into ``row_id``, ``trade_date``, ``key`` and ``packed`` per entry.

    Documents that are not objects or have no parseable ``Date`` are dropped. For duplicate keys,
    the last value is kept. Values are read as variants to distinguish strings from nested JSON.
    """
    parsed = from_json("data", "map<string, variant>", {"allowSingleQuotes": "false"})
    # The parser would silently ignore trailing content after the object.
    ends_with_object = col("data").endswith("}") | col("data").rlike(r"\}[ \t\r\n]++\z")
    keys = col("entries.key")
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    unique_keys = deduplicate_sorted_array("places", "name")
    deduplicated_entries = transform(
        unique_keys, lambda key: get("entries", key["index"])
    )
    date_entry = get("entries", array_position(keys, "Date").cast("int") - 1)
    documents = (
        raw.filter(ends_with_object)
        .select("row_id", reverse(map_entries(parsed)).alias("entries"))
        .withColumn("places", when(has_duplicate_keys, sort_with_index(keys)))
        .withColumn("date_text", try_variant_get(date_entry["value"], "$", "string"))
        .select(
            "row_id",
            parse_date("date_text").alias("trade_date"),
            coalesce(deduplicated_entries, "entries").alias("entries"),
        )
    )
    return (
        drop_missing(documents, "trade_date")
        .select("row_id", "trade_date", inline("entries"))
        .filter((col("key") != "Date") & (schema_of_variant("value") == "STRING"))
        .select(
            "row_id", "trade_date", "key", col("value").cast("string").alias("packed")
        )
    )


def clean_history(
    raw: DataFrame, fields: Sequence[str] = OHLCV, min_key_length: int = 2
) -> DataFrame:
    """Return one row per history entry with a ticker and close; ``fields`` must include the close.

    Each entry contains at least open, high, low and close, delimited by ``//``.
    """
    entries = unnest_history(raw).filter(length("key") >= min_key_length)
    split_entries = prevent_filter_pushdown(
        entries.withColumn("packed", split("packed", "//"))
    )
    parsed = split_entries.filter(size("packed") >= 4).select(
        "row_id",
        "key",
        "trade_date",
        upper_key("key").alias("ticker"),
        *[number(get("packed", OHLCV.index(field))).alias(field) for field in fields],
    )
    return drop_missing(parsed, "ticker", "close")


def read_history_days(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the fields of the latest entry with a positive close per ``symbol`` and ``date``."""
    entries = clean_history(
        read_table(spark, data_dir, "company_historical_stocks"), fields
    )
    latest = last_per_key(
        entries.filter(col("close") > 0), ["ticker", "trade_date"], ["row_id", "key"]
    )
    return latest.select(
        col("ticker").alias("symbol"), col("trade_date").alias("date"), *fields
    )
