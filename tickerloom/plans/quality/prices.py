"""Daily price checks: anomalies, gaps, source reconciliation, load audits and stock splits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tickerloom.operators.joins import join_intervals
from tickerloom.operators.windows import series_window
from tickerloom.plans.cleaning.prices import (
    OHLCV,
    PRICE_FIELDS,
    is_within_return_gap,
    loaded_prices,
    read_bars,
    read_history_days,
    read_index_levels,
    with_previous_bar,
)
from tickerloom.sources.tables import read_table

# Ratios to the previous bar beyond which a move is more likely an error or an unadjusted split.
JUMP_UP, JUMP_DOWN = 1.25, 0.8
# Closing prices within half a cent of each other are treated as equal.
CLOSE_TOLERANCE = 0.005
# Thresholds for changes in close / adj_close: minimum split (above dividends) and rounding tolerance.
SMALLEST_SPLIT, STEADY_WITHIN = 1.15, 0.03


def price_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bar and anomaly: missing, invalid or inconsistent prices, and jumps."""
    open_price, high, low, close, volume = map(col, OHLCV)
    price_ratio = col("adj_close") / col("previous_adj_close")
    is_outside_range = (least(open_price, close) < low) | (
        greatest(open_price, close) > high
    )
    checks = {
        "missing_field": array_contains(array(*map(isnull, OHLCV)), True),
        "not_positive": (least(open_price, high, low, close) <= 0) | (volume < 0),
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_outside_range,
        "jump": is_within_return_gap() & ~price_ratio.between(JUMP_DOWN, JUMP_UP),
    }
    anomalies = array(*[when(condition, name) for name, condition in checks.items()])
    return (
        with_previous_bar(read_bars(spark, data_dir, *OHLCV))
        .select("symbol", "date", explode(anomalies).alias("problem"), "row_id")
        .filter(isnotnull("problem"))
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of index trading days missing between consecutive bars of a symbol."""
    calendar_gaps = (
        with_previous_bar(read_bars(spark, data_dir))
        .filter(datediff("date", "previous_date") > 1)
        .select(
            "symbol",
            col("previous_date").alias("last_seen"),
            col("date").alias("next_seen"),
            date_add("previous_date", 1).alias("pause_start"),
            date_sub("date", 1).alias("pause_end"),
        )
    )
    # There is only one row per date, so this is small enough to broadcast.
    trading_days = broadcast(
        read_index_levels(spark, data_dir).select(col("date").alias("day"))
    )
    return (
        join_intervals(trading_days, "day", calendar_gaps, "pause_start", "pause_end")
        .groupBy("symbol", "last_seen", "next_seen")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .select(
            "symbol", "gap_start", "gap_end", "missing_days", "last_seen", "next_seen"
        )
    )


def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile date coverage and closes between the price table and the history, per symbol."""
    stocks = read_bars(spark, data_dir, "close").filter(col("close") > 0)
    history = read_history_days(spark, data_dir, "close").withColumnRenamed(
        "close", "other_close"
    )
    difference = F.abs(col("close") - col("other_close"))
    is_mismatch = difference > CLOSE_TOLERANCE
    return (
        stocks.join(history, ["symbol", "date"], "full")
        .groupBy("symbol")
        .agg(
            count(difference).alias("both_days"),
            count_if(isnull("other_close")).alias("only_stocks_days"),
            count_if(isnull("close")).alias("only_historical_days"),
            count_if(is_mismatch).alias("mismatch_days"),
            F.max(difference).alias("max_difference"),
            F.min(when(is_mismatch, col("date"))).alias("first_mismatch"),
        )
    )


def price_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, corrected, repeated, superseded and unusable rows in each price load.

    A symbol's day is corrected if any of its six numeric fields differs from the previous load
    containing it. A row is superseded if a later row in the same load has the same symbol and date.
    The five counts sum to ``raw_rows``.
    """
    raw = read_table(spark, data_dir, "company_stocks")
    fields = ["adj_close", *PRICE_FIELDS]
    current_values = struct(*fields)
    previous_values = col("before")
    load_window = Window.partitionBy("symbol", "date").orderBy("loaded_at")
    load_stats = (
        loaded_prices(raw, PRICE_FIELDS)
        .groupBy("symbol", "date", "loaded_at")
        .agg(
            count("*").alias("rows"),
            *[max_by(name, "row_id").alias(name) for name in fields]
        )
        .withColumn("before", lag(current_values).over(load_window))
        .groupBy("loaded_at")
        .agg(
            F.sum("rows").alias("usable_rows"),
            (F.sum("rows") - count("*")).alias("superseded_rows"),
            count_if(previous_values.isNull()).alias("new_days"),
            count_if(current_values != previous_values).alias("corrected_days"),
            count_if(current_values == previous_values).alias("repeated_days"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
        )
    )
    unusable_count = (col("raw_rows") - col("usable_rows")).alias("unusable_rows")
    return (
        raw.groupBy("loaded_at")
        .agg(count("*").alias("raw_rows"))
        .join(load_stats, "loaded_at", "left")
        .fillna(0)
        .select("loaded_at", "raw_rows", unusable_count, *load_stats.columns[2:])
    )


def stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock split dates, across which unadjusted highs and lows are not comparable.

    A split permanently shifts the ratio of close to adjusted close by more than a dividend does;
    after a single bad price the ratio reverts. ``split_ratio`` is the number of new shares per old
    share. A split is ``confirmed`` once the ratio is stable on both sides, so a split on the second
    or the latest bar of a series is unconfirmed.
    """

    def factor_change(offset: int) -> Column:
        factors = [
            lead("factor", n).over(series_window("symbol"))
            for n in (offset - 1, offset)
        ]
        return try_divide(*factors)

    def is_stable(ratio: Column) -> Column:
        return coalesce(F.abs(ratio - 1) <= STEADY_WITHIN, lit(False))

    previous_ratio, ratio, next_ratio = map(
        col, ("step_before", "split_ratio", "step_after")
    )
    is_confirmed = (is_stable(previous_ratio) & is_stable(next_ratio)).alias(
        "confirmed"
    )
    return (
        read_bars(spark, data_dir, "close")
        .filter(col("close") > 0)
        .withColumn("factor", col("close") / col("adj_close"))
        .withColumns(
            {
                "step_before": factor_change(-1),
                "split_ratio": factor_change(0),
                "step_after": factor_change(1),
            }
        )
        .filter(~ratio.between(1 / SMALLEST_SPLIT, SMALLEST_SPLIT))
        .filter(~is_stable(ratio * previous_ratio) & ~is_stable(ratio * next_ratio))
        .select("symbol", "date", ratio, "close", is_confirmed)
    )
