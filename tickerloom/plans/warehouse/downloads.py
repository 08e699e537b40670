"""Maintain the price history used by the charts: daily quotes, overridden by price downloads.

Each file is parsed once, and its rows are retained even when superseded. A redelivery can therefore
cause a fallback to an older download or the daily quote. Each run overwrites only the monthly
partitions whose files, quotes or index members have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    col,
    collect_set,
    explode,
    get,
    lit,
    xxhash64,
)

from tickerloom.functions.dates import year_month_key, parse_date, utc_day
from tickerloom.functions.numbers import number
from tickerloom.operators.rows import drop_missing, last_per_key
from tickerloom.plans.cleaning.feeds import (
    CANDLE_FIELDS,
    INDEX_TICKER,
    clean_quotes,
    daily_quotes,
    get_tracked_symbols,
)
from tickerloom.plans.cleaning.prices import OHLCV
from tickerloom.plans.ingest.deliveries import read_current_files
from tickerloom.plans.ingest.reshaping import unpivot_ticker_prices
from tickerloom.sources.csv_files import (
    explode_records,
    field_at,
    split_fields,
    with_header,
)
from tickerloom.sources.published import Draft, collect_partitions
from tickerloom.sources.scratch import Scratch, resolve_output_folder
from tickerloom.sources.stored import PRICE_HISTORY, history_store
from tickerloom.sources.tables import read_table

DOWNLOADED_DAYS = "downloaded_days"
MERGED_FILES = "merged_files"


def parse_downloaded_prices(files: DataFrame) -> DataFrame:
    """Parse downloads into daily prices with ``file_id``, ``line_no``, ``date`` and ``ticker``.

    Rows missing a date or close are dropped. A file without a second header row of tickers is
    treated as containing only index prices.
    """
    files = with_header(files)
    has_ticker_header = get(split_fields(get("lines", 1)), 0).eqNullSafe("Ticker")
    index_prices = (
        explode_records(files.filter(~has_ticker_header))
        .filter(~col("too_long"))
        .select(
            "file_id",
            "line_no",
            parse_date(get("fields", 0)).alias("date"),
            lit(INDEX_TICKER).alias("ticker"),
            number(field_at(array_position("header", "Close") - 1)).alias("close"),
        )
    )
    prices = unpivot_ticker_prices(files.filter(has_ticker_header)).unionByName(
        index_prices, allowMissingColumns=True
    )
    return drop_missing(prices, "date", "close")


def _merge_files(files: DataFrame, draft: Draft, scratch: Scratch) -> set[int]:
    """Insert rows from new files, delete rows from replaced files, and return affected months."""
    month = year_month_key("date")
    file_entries = files.select("file_id", array().cast("ARRAY<INT>").alias("months"))
    current_files = scratch.table(file_entries)
    merged_files = draft.read_or_empty(MERGED_FILES, like=file_entries)
    new_files = current_files.join(merged_files, "file_id", "left_anti").select(
        "file_id"
    )
    new_prices = scratch.table(
        parse_downloaded_prices(files.join(new_files, "file_id", "left_semi"))
    )
    replaced_files = merged_files.join(current_files, "file_id", "left_anti")
    affected_months = {
        *collect_partitions(new_prices, month),
        *collect_partitions(replaced_files, explode("months")),
    }

    existing_prices = draft.read_or_empty(DOWNLOADED_DAYS, new_prices, affected_months)
    retained_prices = existing_prices.join(current_files, "file_id", "left_semi")
    draft.replace_partitions(
        DOWNLOADED_DAYS, new_prices.unionByName(retained_prices), month, affected_months
    )
    new_entries = (
        new_files.join(new_prices, "file_id", "left")
        .groupBy("file_id")
        .agg(collect_set(month))
    )
    draft.replace(
        MERGED_FILES,
        merged_files.join(current_files, "file_id", "left_semi").union(new_entries),
    )
    return affected_months


def _get_changed_months(
    raw_quotes: DataFrame, tracked_tickers: DataFrame, draft: Draft
) -> set[int]:
    """Return months whose quote count changed since the last run, or all if membership changed."""
    count_rows = (
        raw_quotes.groupBy(year_month_key(utc_day("quote_time"))).count().collect()
    )
    current_counts = {str(month): quote_count for month, quote_count in count_rows}
    members_hash = tracked_tickers.agg(bit_xor(xxhash64("ticker"))).first()[0]
    previous_counts = draft.notes.get("quotes_by_month", {})
    changed_months = {
        int(month) for month, _ in current_counts.items() ^ previous_counts.items()
    }
    if members_hash != draft.notes.get("members", members_hash):
        downloaded_months = collect_partitions(
            draft.read(MERGED_FILES), explode("months")
        )
        changed_months |= {*map(int, current_counts), *downloaded_months}
    draft.notes.update(quotes_by_month=current_counts, members=members_hash)
    return changed_months


def price_downloads_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Merge the delivered price downloads into the stored history of the index and its members.

    For each ticker and date, downloads take precedence over daily quotes, later files over earlier
    files, and later records over earlier records. All prices come from the selected record,
    including nulls.
    """
    target = history_store(spark, resolve_output_folder(spark, output_root))
    raw_quotes = read_table(spark, data_dir, "market_quotes")
    tracked_tickers = get_tracked_symbols(
        read_table(spark, data_dir, "index_members")
    ).toDF("ticker")
    with Scratch(spark) as scratch, target.update() as draft:
        affected_months = _merge_files(
            read_current_files(spark, data_dir, "download"), draft, scratch
        )
        affected_months |= _get_changed_months(raw_quotes, tracked_tickers, draft)
        affected_quotes = raw_quotes.filter(
            year_month_key(utc_day("quote_time")).isin(list(affected_months))
        )
        quotes = daily_quotes(clean_quotes(affected_quotes, [*CANDLE_FIELDS, "volume"]))
        candidates = draft.read(DOWNLOADED_DAYS, affected_months).unionByName(
            quotes.select("ticker", "date", *OHLCV), allowMissingColumns=True
        )
        history = (
            last_per_key(candidates, ["ticker", "date"], ["file_id", "line_no"])
            .join(tracked_tickers, "ticker", "left_semi")
            .select("ticker", "date", "file_id", *OHLCV)
        )
        draft.replace_partitions(
            PRICE_HISTORY, history, year_month_key("date"), affected_months
        )
    return target.read(PRICE_HISTORY)
