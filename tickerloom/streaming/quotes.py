"""Live tables from the quote feed: daily bars, hourly candles, trends and price alerts.

Every micro-batch is pre-aggregated before the shuffle to avoid data skew from hot tickers.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    flatten,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tickerloom.functions.arrays import deduplicate_sorted_array
from tickerloom.functions.dates import utc_day, truncate_to_utc_hour
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import TREND_WINDOW_SIZE, trend_columns
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import first_per_key, top_per_group
from tickerloom.operators.windows import series_window
from tickerloom.plans.cleaning.feeds import CANDLE_FIELDS, clean_quotes, daily_quotes
from tickerloom.plans.cleaning.prices import MAX_RETURN_GAP_DAYS, OHLCV, read_bars
from tickerloom.sources.published import Draft, collect_partitions
from tickerloom.sources.scratch import Scratch
from tickerloom.streaming.batches import (
    Pace,
    run_stream,
    key_partition,
    append_new_rows,
    read_feed,
    time_partition,
)

DAILY_BARS_TABLE = "daily_bars"
HOURLY_STATS = "hourly_quote_stats"
SEEN_QUOTES = "seen_quotes"
LIVE_TRENDS_TABLE = "live_trends"
PRICE_ALERTS_TABLE = "price_alerts"

LATE_AFTER_SECONDS = 600
ALERT_MOVE_PCT = 5


def merge_daily_bars(quotes: DataFrame, draft: Draft) -> None:
    """Upsert daily bars, keeping the latest snapshot per ticker and day."""
    draft.merge(DAILY_BARS_TABLE, quotes, time_partition(draft, "date"), daily_quotes)


def stream_daily_bars(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily bars per ticker; a late-arriving snapshot never overwrites a newer one."""
    feed = read_feed(spark, data_dir, "market_quotes", pace)
    quotes = clean_quotes(feed, [*CANDLE_FIELDS, "volume"]).select(
        "ticker", "date", "quote_id", "quote_time", *OHLCV
    )
    return run_stream(quotes, merge_daily_bars, DAILY_BARS_TABLE, output_root, pace)


def _combine_hourly_stats(hours: DataFrame) -> DataFrame:
    return hours.groupBy("ticker", "hour_start").agg(
        F.sum("quotes").alias("quotes"),
        F.sum("late_quotes").alias("late_quotes"),
        F.min("first_quote").alias("first_quote"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("last_quote").alias("last_quote"),
    )


def merge_hourly_stats(quotes: DataFrame, draft: Draft) -> None:
    """Deduplicate quotes across batches and merge the new ones into the hourly candles."""
    delay_micros = unix_micros("received_at") - unix_micros("quote_time")
    sortable_quote = struct("quote_time", "quote_id", "close")
    new_stats = append_new_rows(draft, SEEN_QUOTES, quotes, "quote_id").select(
        "ticker",
        truncate_to_utc_hour("quote_time").alias("hour_start"),
        lit(1).alias("quotes"),
        (delay_micros > LATE_AFTER_SECONDS * 1_000_000)
        .cast("int")
        .alias("late_quotes"),
        sortable_quote.alias("first_quote"),
        col("close").alias("high_price"),
        col("close").alias("low_price"),
        sortable_quote.alias("last_quote"),
    )
    partition = time_partition(draft, utc_day("hour_start"))
    draft.merge(HOURLY_STATS, new_stats, partition, _combine_hourly_stats)


def stream_hourly_quote_stats(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain hourly candles per ticker, including a count of late-arriving quotes."""
    quotes = clean_quotes(
        read_feed(spark, data_dir, "market_quotes", pace), ["received_at"]
    )
    valid_quotes = quotes.filter(col("close") > 0)
    return run_stream(
        valid_quotes, merge_hourly_stats, HOURLY_STATS, output_root, pace
    ).select(
        "ticker",
        "hour_start",
        "quotes",
        "late_quotes",
        col("first_quote.close").alias("first_price"),
        "high_price",
        "low_price",
        col("last_quote.close").alias("last_price"),
    )


def _with_trend(tickers: DataFrame) -> DataFrame:
    """Add trend columns from each ticker's ``recent`` daily quotes, ordered newest first."""
    oldest = element_at("recent", -1)
    latest = element_at("recent", 1)
    return tickers.withColumns(
        {
            "days": size("recent"),
            "first_date": oldest["date"],
            "first_close": oldest["close"],
            "last_date": latest["date"],
            "last_close": latest["close"],
            **trend_columns(size("recent"), oldest["close"], latest["close"]),
        }
    )


def _combine_trends(trends: DataFrame) -> DataFrame:
    """Merge each ticker's stored and incoming rows (at most one of each)."""
    sorted_quotes = sort_array(flatten(collect_list("recent")), asc=False)
    merged = trends.groupBy("ticker").agg(sorted_quotes.alias("recent"))
    latest_quotes = F.slice(
        deduplicate_sorted_array("recent", "date"), 1, TREND_WINDOW_SIZE
    )
    return _with_trend(merged.withColumn("recent", latest_quotes))


def merge_live_trends(quotes: DataFrame, draft: Draft) -> None:
    """Upsert the batch's trends. Days are never deleted, so only the trend window is retained."""
    latest_quotes = top_per_group(
        daily_quotes(quotes), ["ticker"], [desc("date")], TREND_WINDOW_SIZE
    )
    recent = collect_list(struct("date", "quote_time", "quote_id", "close"))
    updates = _with_trend(latest_quotes.groupBy("ticker").agg(recent.alias("recent")))
    bucket = key_partition(draft, "ticker")
    affected_partitions = (
        collect_partitions(quotes, bucket) if LIVE_TRENDS_TABLE in draft else None
    )
    draft.merge(
        LIVE_TRENDS_TABLE, updates, bucket, _combine_trends, affected_partitions
    )


def stream_live_trend(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each ticker's trend over its latest 60 daily quotes."""
    quotes = clean_quotes(read_feed(spark, data_dir, "market_quotes", pace))
    return run_stream(
        quotes, merge_live_trends, LIVE_TRENDS_TABLE, output_root, pace
    ).drop("recent")


def _forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill each close over the days on which it is the ticker's previous close."""
    days_to_next = datediff(lead("date").over(series_window("ticker")), "date")
    return (
        closes.withColumn("days_valid", least(days_to_next, lit(MAX_RETURN_GAP_DAYS)))
        .withColumn("age", explode(sequence(lit(1), "days_valid")))
        .select("ticker", date_add("date", "age").alias("date"), "previous_close")
    )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return first_per_key(
        alerts, ["ticker", "date", "direction"], ["quote_time", "quote_id"]
    )


def merge_price_alerts(quotes: DataFrame, closes: DataFrame, draft: Draft) -> None:
    """Upsert alerts for large price moves, keeping the earliest per ticker, day and direction."""
    partition = time_partition(draft, "date")
    affected_partitions = collect_partitions(quotes, partition)
    last_valid_partition = time_partition(draft, date_add("date", MAX_RETURN_GAP_DAYS))
    overlaps_batch = (last_valid_partition >= min(affected_partitions, default=0)) & (
        partition <= max(affected_partitions, default=0)
    )
    previous_closes = _forward_fill_closes(closes.filter(overlaps_batch))
    move_pct = percent_change("previous_close", "close")
    direction = when(move_pct >= ALERT_MOVE_PCT, "up").when(
        move_pct <= -ALERT_MOVE_PCT, "down"
    )
    alerts = (
        join_skewed(quotes, previous_closes, ["ticker", "date"])
        .withColumns({"move_pct": move_pct, "direction": direction})
        .filter(isnotnull("direction"))
    )
    draft.merge(
        PRICE_ALERTS_TABLE, alerts, partition, _deduplicate_alerts, affected_partitions
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert once per ticker, day and direction on a move of 5% or more from the previous close.

    The stored closes are cleaned once and cached until the price table's files change.
    """
    quotes = clean_quotes(read_feed(spark, data_dir, "market_quotes", pace))
    with Scratch(spark) as scratch:

        @lru_cache(maxsize=1)
        def load_closes(_price_files: frozenset[str]) -> DataFrame:
            bars = read_bars(spark, data_dir, "close").filter(col("close") > 0)
            closes = bars.select("symbol", "date", "close").toDF(
                "ticker", "date", "previous_close"
            )
            return scratch.table(closes.sortWithinPartitions("date"))

        def apply_batch(batch: DataFrame, draft: Draft) -> None:
            price_files = read_bars(spark, data_dir).inputFiles()
            merge_price_alerts(batch, load_closes(frozenset(price_files)), draft)

        valid_quotes = quotes.filter(col("close") > 0)
        return run_stream(
            valid_quotes, apply_batch, PRICE_ALERTS_TABLE, output_root, pace
        )
