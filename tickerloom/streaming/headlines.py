"""Streaming news jobs: sliding-window sentiment and the first quote after each headline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from tickerloom.functions.dates import epoch_hour, utc_day
from tickerloom.functions.signals import NEGATIVE, POSITIVE, news_alert
from tickerloom.operators.joins import join_skewed
from tickerloom.operators.rows import first_per_key
from tickerloom.plans.cleaning.feeds import (
    clean_headlines,
    clean_quotes,
    get_labelled_headlines,
)
from tickerloom.sources.published import Draft, collect_partitions
from tickerloom.sources.scratch import Scratch
from tickerloom.streaming.batches import (
    Pace,
    run_stream,
    append_new_rows,
    read_feed,
    time_partition,
)

SENTIMENT_WINDOWS = "sentiment_windows"
SEEN_HEADLINES = "seen_headlines"
NEXT_QUOTES = "headline_next_quotes"
QUOTE_LOG = "quote_log"

WINDOW_DAYS = 7

_HEADLINE_COLUMNS = ("headline_id", "ticker", "published_at", "label")
# Order matters: candidate quotes for a headline are compared as structs of these columns.
_QUOTE_COLUMNS = ("quote_time", "quote_id", "close")


def _combine_windows(windows: DataFrame) -> DataFrame:
    return (
        windows.groupBy("ticker", "window_start")
        .agg(
            *[F.sum(name).alias(name) for name in ("headlines", "positive", "negative")]
        )
        .withColumn("positive_pct", 100 * col("positive") / col("headlines"))
        .withColumn("alert", news_alert(col("positive_pct")))
    )


def merge_sentiment_windows(headlines: DataFrame, draft: Draft) -> None:
    """Count new headlines per ticker and day, and add the counts to that day's sliding windows."""
    window_increments = (
        append_new_rows(draft, SEEN_HEADLINES, headlines, "headline_id")
        .groupBy("ticker", "date")
        .agg(
            count("*").alias("headlines"),
            count_if(col("label") == POSITIVE).alias("positive"),
            count_if(col("label") == NEGATIVE).alias("negative"),
        )
        .withColumn("age", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
        .withColumn("window_start", date_sub("date", "age"))
    )
    partition_expr = time_partition(draft, "window_start")
    draft.merge(SENTIMENT_WINDOWS, window_increments, partition_expr, _combine_windows)


def stream_sentiment_windows(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain news sentiment per ticker over sliding seven-day windows, with alerts on extremes."""
    headlines = get_labelled_headlines(
        read_feed(spark, data_dir, "news_headlines", pace)
    )
    return run_stream(
        headlines, merge_sentiment_windows, SENTIMENT_WINDOWS, output_root, pace
    )


def _add_hours(timestamp_col: str, hours: int) -> Column:
    return col(timestamp_col) + make_dt_interval(hours=lit(hours))


def _get_nearby_partitions(
    draft: Draft, rows: DataFrame, timestamp_col: str, hours: int
) -> list[int]:
    """Return the partitions of the rows' timestamps, both unshifted and shifted by ``hours``."""
    partition_exprs = [
        time_partition(draft, utc_day(_add_hours(timestamp_col, offset)))
        for offset in (0, hours)
    ]
    return collect_partitions(rows, explode(array(*partition_exprs)))


def _epoch_minute(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / 60)


def _backfill_next_quote(timeline: DataFrame, bucket_col: str) -> DataFrame:
    """Backfill the first ``quote`` at or after each ``published_at``, per ticker and time bucket.

    A window in descending time order avoids a range join. Of the quote rows, which have a null
    ``published_at``, only the earliest in each bucket is kept.
    """
    event_time = coalesce("published_at", "quote.quote_time")
    desc_window = Window.partitionBy("ticker", bucket_col).orderBy(event_time.desc())
    at_or_after_window = desc_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = col("quote.quote_time") == F.min("quote.quote_time").over(full_window)
    return (
        timeline.withColumns(
            {"quote": F.min("quote").over(at_or_after_window), "is_first": is_first}
        )
        .filter(isnotnull("published_at") | col("is_first"))
        .drop("is_first")
    )


def _find_next_quote_candidates(
    headline_times: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return up to two candidates for the ``next`` quote per ``ticker`` and ``published_at``.

    Each timestamp is matched to the first quote in the rest of its minute. If there is none, it is
    matched to the first later quote in the same clock hour and in the next, considering only each
    minute's first quote. This bounds skew: no window holds more than a minute of raw quotes, even
    for a high-volume ticker.
    """
    headline_events = headline_times.withColumn("minute", _epoch_minute("published_at"))
    quote_events = quotes.select(
        "ticker",
        _epoch_minute("quote_time").alias("minute"),
        struct(*_QUOTE_COLUMNS).alias("quote"),
    )
    minute_matches = _backfill_next_quote(
        headline_events.unionByName(quote_events, allowMissingColumns=True), "minute"
    )

    hour = floor(col("minute") / 60)
    hour_buckets = when(isnull("quote"), array(hour, hour + 1)).otherwise(array(hour))
    return (
        _backfill_next_quote(
            minute_matches.withColumn("hour", explode(hour_buckets)), "hour"
        )
        .filter(col("quote.quote_time") <= _add_hours("published_at", 1))
        .select(*headline_times.columns, col("quote").alias("next"))
    )


def _get_logged_quotes(headlines: DataFrame, quote_log: DataFrame) -> DataFrame:
    """Filter quotes to the headlines' tickers and hours. The time bounds enable data skipping."""
    time_bounds = headlines.agg(
        *[unix_micros(agg_fn("published_at")) for agg_fn in (F.min, F.max)]
    ).first()
    min_time, max_time = (timestamp_micros(lit(bound)) for bound in time_bounds)
    # Add the next hour after deduplicating: Spark does not split a skewed hour in a join that
    # shares its partitioning with an aggregate.
    headline_hours = headlines.select(
        "ticker", epoch_hour("published_at").alias("hour")
    ).distinct()
    hour_buckets = explode(array("hour", col("hour") + 1))
    lookup_keys = headline_hours.select(
        col("ticker").alias("wanted"), hour_buckets.alias("hour")
    )
    join_condition = (col("ticker") == col("wanted")) & (
        epoch_hour("quote_time") == col("hour")
    )
    in_time_range = col("quote_time").between(
        min_time, max_time + make_dt_interval(hours=lit(1))
    )
    return quote_log.filter(in_time_range).join(
        lookup_keys, join_condition, "left_semi"
    )


def with_next_quote(headlines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per headline with the earliest of its existing and newly matched quotes."""
    join_keys = ["ticker", "published_at"]
    candidates = _find_next_quote_candidates(
        headlines.select(*join_keys).distinct(), quotes
    )
    existing_match = when(isnotnull("quote_id"), struct(*_QUOTE_COLUMNS))
    return (
        join_skewed(headlines, candidates, join_keys, "left")
        .groupBy(*_HEADLINE_COLUMNS)
        .agg(F.min(least(existing_match, "next")).alias("match"))
        .select(*_HEADLINE_COLUMNS, "match.quote_id", "match.quote_time", "match.close")
    )


def merge_next_quotes(arrivals: DataFrame, draft: Draft) -> None:
    """Match new headlines against the logged quotes, and stored headlines against new quotes."""
    new_quotes = arrivals.filter(isnull("headline_id")).select(
        "ticker", *_QUOTE_COLUMNS
    )
    new_quotes = first_per_key(new_quotes, ["ticker", "quote_time"], ["quote_id"])
    with Scratch(draft.spark) as scratch:
        headlines = scratch.table(arrivals.filter(isnotnull("headline_id")))
        quotes = draft.append(
            QUOTE_LOG, new_quotes, time_partition(draft, utc_day("quote_time"))
        )
        if NEXT_QUOTES in draft:
            lookahead_parts = _get_nearby_partitions(
                draft, headlines, "published_at", 1
            )
            affected_parts = {
                *lookahead_parts,
                *_get_nearby_partitions(draft, quotes, "quote_time", -1),
            }
            existing_headlines = draft.read(NEXT_QUOTES, affected_parts)
            new_headline_quotes = _get_logged_quotes(
                headlines, draft.read(QUOTE_LOG, lookahead_parts)
            )
            quotes = _get_logged_quotes(existing_headlines, quotes).unionByName(
                new_headline_quotes
            )
            headlines = headlines.unionByName(existing_headlines)
        else:
            affected_parts, quotes = set(), _get_logged_quotes(headlines, quotes)
        partition_expr = time_partition(draft, utc_day("published_at"))
        matched_df = with_next_quote(headlines, quotes)
        draft.replace_partitions(
            NEXT_QUOTES, matched_df, partition_expr, affected_parts
        )


def stream_headline_next_quote(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Left-join each headline to the first quote within an hour after it, in any arrival order."""
    headlines = clean_headlines(read_feed(spark, data_dir, "news_headlines", pace))
    quotes = clean_quotes(read_feed(spark, data_dir, "market_quotes", pace))
    arrivals = headlines.unionByName(
        quotes.filter(col("close") > 0).drop("date"), allowMissingColumns=True
    )
    return run_stream(arrivals, merge_next_quotes, NEXT_QUOTES, output_root, pace)
