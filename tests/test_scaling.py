"""Scalability tests: scan pruning, early aggregation and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    price_rows,
    weekdays,
    write_tables,
)
from tickerloom.catalog import JOBS
from tickerloom.operators import windows
from tickerloom.operators.joins import join_skewed


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("top_five_stocks_latest_year", "row_id date symbol adj_close", 2),
        ("company_value_year", "row_id date symbol adj_close high low", 2),
        ("rolling_52_week_range", "row_id date symbol adj_close high low", 2),
        ("drawdown_episodes", "row_id date symbol adj_close index_value", 3),
        ("trend_regimes", "row_id date symbol adj_close index_value", 3),
        ("bull_bear_phases", "row_id date symbol adj_close index_value", 3),
        ("approx_most_mentioned_tickers", "ticker published_at", 1),
    ],
)
def test_jobs_prune_columns_and_avoid_extra_shuffles(
    spark, sample_dir, name, columns, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    scanned_columns = re.findall(
        r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    )
    assert set(scanned_columns) == set(columns.split())
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize("symbols", [400, 2_000])
def test_rolling_range_rows_per_task_stay_bounded_as_table_grows(
    spark, tmp_path, monkeypatch, symbols
):
    monkeypatch.setattr(windows, "RANGE_ROWS_PER_TASK", 200, raising=False)
    closes = [
        (f"S{n}", day, 1) for n in range(symbols) for day in weekdays("2024-01-01", 3)
    ]
    rows = [
        row | {"high": str(row["row_id"] % 7), "low": "1"} for row in price_rows(closes)
    ]
    data_dir = write_tables(tmp_path, company_stocks=rows)
    ranges_df = JOBS["rolling_52_week_range"](spark, data_dir)
    by_task = ranges_df.select(spark_partition_id().alias("task"), "high_52w").groupBy(
        "task"
    )
    assert (
        max(bar_count for _, bar_count in by_task.agg(count("high_52w")).collect())
        < 400
    )
    assert_matches_sql(ranges_df, data_dir, SQL_STATEMENTS["rolling_52_week_range"])


def test_crisis_fall_and_recovery_reuses_price_exchange(spark, sample_dir):
    result_df = JOBS["crisis_fall_and_recovery"](spark, sample_dir)
    result_df.collect()
    assert re.search(
        r"ReusedExchange.*hashpartitioning\(series", get_physical_plan(result_df)
    )


def test_label_filter_is_pushed_down(spark, sample_dir):
    assert "PushedFilters: [In(label" in get_physical_plan(
        JOBS["sentiment_share"](spark, sample_dir)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["recent_headlines"](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_is_applied_between_two_aggregations(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000).alias("key")
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    min_df = skewed_df.groupBy("key").agg(F.min("payload").alias("lowest"))
    counts_df = (
        join_skewed(skewed_df, min_df, ["key"])
        .groupBy("key")
        .agg(count_if(col("payload") > col("lowest")))
    )
    assert_rows(counts_df, [(-1, 19_999), *((key, 39) for key in range(1_000))])
    assert "skew=true" in get_physical_plan(counts_df)
