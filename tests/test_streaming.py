"""The live tables end up the same however the feeds are cut into batches, stopped or replayed."""

import itertools
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.awkward_tables import make_source_file_rows
from tests.support import (
    SQL_STATEMENTS,
    append_rows,
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    get_physical_plan,
    price_rows,
    raw_rows,
    count_shuffled_rows,
    collect_tuples,
    write_tables,
)
from tickerloom.catalog import AREAS
from tickerloom.sources.folders import Folder
from tickerloom.sources.published import TableSet
from tickerloom.streaming import headlines, price_files, quotes
from tickerloom.streaming.batches import Pace

FEEDS = ("market_quotes", "news_headlines", "source_files")
ONE_FILE_PER_BATCH = Pace(max_batch_bytes=1)


def assert_matches_reference(job, result, data_dir):
    if job is price_files.stream_stock_file_ingest:
        assert_rows(result, plain.read_price_records(data_dir))
    else:
        assert_matches_sql(result, data_dir, SQL_STATEMENTS[job.__name__])


@pytest.mark.parametrize("job", AREAS["streaming"], ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_replay_change_nothing(
    spark, awkward_dir, tmp_path, root, monkeypatch, job
):
    data_dir = str(tmp_path / "raw")
    append_rows(data_dir, "company_stocks", raw_rows(awkward_dir, "company_stocks"))

    def deliver(third):
        for feed in FEEDS:
            rows = raw_rows(awkward_dir, feed)
            random.Random(5).shuffle(rows)
            append_rows(data_dir, feed, rows[third::3])

    create_text = Folder.create_text
    publications = itertools.count(1)

    def stop_before_spark_commits_the_second_batch(*args, **kwargs):
        create_text(*args, **kwargs)
        if next(publications) == 2:
            raise OSError("stopped")

    monkeypatch.setattr(
        Folder, "create_text", stop_before_spark_commits_the_second_batch
    )
    deliver(0)
    deliver(1)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, data_dir, root, ONE_FILE_PER_BATCH)
    deliver(2)
    other_partitions = replace(ONE_FILE_PER_BATCH, partition_days=30)
    assert_matches_reference(
        job, job(spark, data_dir, root, other_partitions), awkward_dir
    )
    assert next(publications) == 5


@pytest.mark.parametrize("direction", [1, -1], ids=["headline first", "quote first"])
def test_a_headline_finds_its_quote_in_the_next_partition(
    spark, tmp_path, root, direction
):
    data_dir = write_tables(tmp_path / "raw")
    arrivals = [
        (
            "news_headlines",
            {"headline_id": 1, "published_at": utc_timestamp("2024-01-01T23:30")},
        ),
        (
            "market_quotes",
            {
                "quote_id": 2,
                "quote_time": utc_timestamp("2024-01-02T00:30"),
                "close": 1.0,
            },
        ),
    ]
    for feed, row in arrivals[::direction]:
        append_rows(data_dir, feed, [{"ticker": "AAA", **row}])
        joined = headlines.stream_headline_next_quote(
            spark, data_dir, root, Pace(partition_days=1)
        )
    assert_rows(joined.select("headline_id", "quote_id"), [(1, 2)])


def test_a_running_stream_picks_up_new_quotes_and_new_closes(spark, tmp_path, root):
    data_dir = write_tables(tmp_path / "raw")

    def alerts_after(day, close, quote):
        bar = ("AAA", date(2024, 1, day), close)
        append_rows(data_dir, "company_stocks", price_rows([bar], first_id=day))
        row = {
            "quote_id": day,
            "ticker": "AAA",
            "quote_time": utc_timestamp(f"2024-01-{day + 1}"),
        }
        append_rows(data_dir, "market_quotes", [{**row, "close": quote}])
        query.processAllAvailable()
        alerts = TableSet(spark, f"{root}/live/price_alerts").read(
            quotes.PRICE_ALERTS_TABLE
        )
        return alerts.select("direction", "previous_close")

    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            quotes.stream_price_alerts, spark, data_dir, root, Pace(1)
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            assert_rows(alerts_after(10, close=100, quote=110.0), [("up", 100.0)])
            assert_rows(
                alerts_after(11, close=200, quote=110.0),
                [("up", 100.0), ("down", 200.0)],
            )
        finally:
            query.stop()
    assert running.result().count() == 2


def test_a_small_batch_leaves_most_stored_trends_alone(spark, tmp_path, root):
    data_dir, folders = write_tables(tmp_path), []
    for day, tickers in ((1, 200), (2, 12)):
        quote = {
            "quote_id": day,
            "quote_time": utc_timestamp(f"2024-01-0{day}"),
            "close": float(day),
        }
        append_rows(
            data_dir,
            "market_quotes",
            [{"ticker": f"T{n}", **quote} for n in range(tickers)],
        )
        trends = quotes.stream_live_trend(spark, data_dir, root)
        folders.append(set(trends.inputFiles()))
    assert len(folders[0] - folders[1]) <= 12 < len(folders[0]) / 4
    assert trends.filter("trend = 'ALCISTA'").count() == 12


def test_a_new_file_is_parsed_once_and_leaves_the_rest_alone(
    spark, tmp_path, root, written_plans
):
    content = "Date,Symbol,Adj Close\n2024-01-02,AAA,1\nbad,AAA,1\n"
    files = make_source_file_rows(
        [("a/b", f"{n}.csv", "stocks", content) for n in range(20)]
    )
    data_dir, folders = write_tables(tmp_path), []
    for arrival in (files[:-1], files[-1:]):
        written_plans.clear()
        append_rows(data_dir, "source_files", arrival)
        prices = price_files.stream_stock_file_ingest(spark, data_dir, root)
        stored = TableSet(spark, f"{root}/live/file_prices")
        folders.append(
            {folder for name in stored.table_names for folder in stored.locations(name)}
        )
        assert sum("regexp_extract_all" in plan for plan in written_plans) == 1
    assert len(folders[0] - folders[1]) <= 1
    assert prices.count() == 20


def test_a_busy_hour_is_sorted_minute_by_minute(spark, tmp_path, root, written_plans):
    start = utc_timestamp("2024-01-01T10:00")
    chance = random.Random(1)
    quoted = sorted(chance.sample(range(3_600), 2_000) + [7_300, 7_300, 12_000])
    asked = [*range(-3_700, 12_100, 97), 3_699, 3_700, 7_300]

    def rows(key, time, seconds):
        common = {"ticker": "^GSPC", "close": 1.0}
        return [
            {key: n, time: start + timedelta(0, s), **common}
            for n, s in enumerate(seconds)
        ]

    data_dir = write_tables(
        tmp_path,
        market_quotes=rows("quote_id", "quote_time", quoted),
        news_headlines=rows("headline_id", "published_at", asked),
    )
    joined = headlines.stream_headline_next_quote(spark, data_dir, root)
    firsts = [
        next((n for n, s in enumerate(quoted) if 0 <= s - at <= 3_600), None)
        for at in asked
    ]
    assert_rows(joined.select("headline_id", "quote_id"), list(enumerate(firsts)))
    assert re.search(r"Window .*\[ticker#\d+, minute#", written_plans[-1])


@pytest.mark.usefixtures("as_if_large")
def test_quotes_far_from_any_headline_are_not_matched(
    spark, tmp_path, root, monkeypatch
):
    """Such a quote is shuffled twice on its way into the log, and once to be ruled out."""
    merge, shuffled = headlines.merge_next_quotes, []

    def measured_merge(*arguments):
        shuffled.append(count_shuffled_rows(spark, lambda: merge(*arguments)))

    monkeypatch.setattr(headlines, "merge_next_quotes", measured_merge)
    data_dir = write_tables(tmp_path)
    start = utc_timestamp("2024-01-01")
    size = 3_000
    for first in (0, size):
        times = {
            n: start + timedelta(minutes=10 * n) for n in range(first, first + size)
        }
        quoted = [
            {"quote_id": n, "quote_time": at, "close": 1.0} for n, at in times.items()
        ]
        headline = {"headline_id": first, "published_at": times[first + 9]}
        append_rows(
            data_dir, "market_quotes", [{"ticker": "AAA", **row} for row in quoted]
        )
        append_rows(data_dir, "news_headlines", [{"ticker": "AAA", **headline}])
        joined = headlines.stream_headline_next_quote(spark, data_dir, root)
    assert_rows(joined.select("headline_id", "quote_id"), [(0, 9), (size, size + 9)])
    assert len(shuffled) == 2 and all(0 < rows < 3.1 * size for rows in shuffled)


@pytest.mark.usefixtures("as_if_large")
def test_a_busy_hour_is_split_among_tasks_when_the_log_is_searched(spark):
    log = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "'AAA' AS ticker",
        "timestamp_seconds(if(id % 3 = 0, id % 3600, id * 7200)) AS quote_time",
        "xxhash64(id) AS quote_id",
    )
    asked = [("AAA", utc_timestamp("1970-01-01")), ("BBB", utc_timestamp("2024-01-01"))]
    asked = spark.createDataFrame(asked, "ticker STRING, published_at TIMESTAMP")
    found = headlines._get_logged_quotes(asked, log)
    assert len(found.collect()) == 20_000
    assert "skew=true" in get_physical_plan(found)


@pytest.mark.parametrize(
    "pace", [Pace(), ONE_FILE_PER_BATCH], ids=["one batch", "file by file"]
)
def test_repeated_tied_and_unusable_rows_leave_the_right_next_quote(
    spark, tmp_path, root, pace
):
    # These partly broken feeds are made up for the test.
    start = utc_timestamp("2024-01-03T18:00")
    chance = random.Random(2)

    def deliver(feed, key, time, value, choices):
        rows = [
            {
                key: n,
                "ticker": chance.choices(
                    ["AAA", " aaa", "BBB", "CCC", None], [30, 9, 5, 1, 4]
                )[0],
                time: start + timedelta(seconds=20 * chance.randrange(2_000)),
                value: chance.choice(choices),
            }
            for n in range(1_000)
        ]
        for delivery in (rows[600:], rows[:400] * 2, rows[300:700]):
            append_rows(tmp_path, feed, delivery)

    deliver(
        "news_headlines", "headline_id", "published_at", "label", ["Neutro", "", None]
    )
    deliver(
        "market_quotes",
        "quote_id",
        "quote_time",
        "close",
        [1.0, 2.0, 0.0, float("nan"), None],
    )
    joined = headlines.stream_headline_next_quote(
        spark, write_tables(tmp_path), root, pace
    )
    assert_matches_sql(joined, tmp_path, SQL_STATEMENTS["stream_headline_next_quote"])


def test_price_files_are_ingested(spark, data_dir):
    assert_rows(
        price_files.stream_stock_file_ingest(spark, data_dir),
        plain.read_price_records(data_dir),
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["old first", "new first"])
def test_a_redelivery_removes_what_it_replaces(
    spark, awkward_dir, tmp_path, root, direction
):
    deliveries = raw_rows(awkward_dir, "source_files")
    for arrival in [deliveries[:3], deliveries[3:]][::direction]:
        append_rows(tmp_path, "source_files", arrival)
        prices = price_files.stream_stock_file_ingest(spark, str(tmp_path), root)
    assert_rows(prices, plain.read_price_records(awkward_dir))
    set_aside = TableSet(spark, f"{root}/live/file_prices").read(price_files.SET_ASIDE)
    assert sorted(
        reason for (reason,) in collect_tuples(set_aside.select("reason"))
    ) == [
        "no_adj_close",
        "no_date",
        "no_date",
        "no_symbol",
        "too_many_fields",
    ]
