"""Test incremental refresh of the price history as downloads, quotes and index members change."""

from datetime import date

import pytest

from tests.awkward_tables import make_source_file_rows
from tests.support import append_rows, assert_rows, utc_timestamp, write_tables
from tickerloom.plans.report.charts import price_trend
from tickerloom.plans.warehouse.downloads import price_downloads_refresh
from tickerloom.sources.stored import PRICE_HISTORY, DataDir, history_store

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_quote(quote_id, ticker, day, close):
    row = {
        "quote_id": quote_id,
        "ticker": ticker,
        "quote_time": utc_timestamp(str(day)),
    }
    return row | {"open": 1.0, "close": close, "volume": 7}


def test_downloads_take_precedence_over_quotes_until_replaced(spark, tmp_path, root):
    wide_csv = "Price,Close,Close\nTicker,aaa,BBB\n2024-02-01,11,5\n2024-02-01,12,\n2024-01-01,,\n"
    index_csv = (
        "Date,Open,Close,Close\n2024-02-01,3,0,9\n2024-02-02,3,4,5,6\nnever,3,4\n"
    )
    contents = [("wide.csv", wide_csv), ("index.csv", index_csv), ("wide.csv", "")]
    files = make_source_file_rows(
        [("a/b", name, "download", text) for name, text in contents]
    )
    wide_id, index_id, _ = (file["file_id"] for file in files)
    quotes = [make_quote(1, "AAA", JANUARY, 8.0), make_quote(2, "AAA", FEBRUARY, 10.0)]
    data_dir = write_tables(
        tmp_path, market_quotes=quotes, index_members=[{"symbol": "AAA"}]
    )

    def append_and_refresh(table, rows):
        append_rows(data_dir, table, rows)
        return price_downloads_refresh(spark, data_dir, root).drop("high", "low")

    unchanged_rows = [
        ("AAA", JANUARY, None, 1.0, 8.0, 7.0),
        ("^GSPC", FEBRUARY, index_id, None, 0.0, None),
    ]
    expected_with_download = [
        *unchanged_rows,
        ("AAA", FEBRUARY, wide_id, None, 12.0, None),
    ]
    assert_rows(append_and_refresh("source_files", files[:2]), expected_with_download)
    expected_with_download.append(("BBB", FEBRUARY, wide_id, None, 5.0, None))
    assert_rows(
        append_and_refresh("index_members", [{"symbol": "BBB"}]), expected_with_download
    )
    trends_df = price_trend(spark, DataDir(data_dir, history_root=root))
    assert_rows(trends_df.select("symbol", "last_close"), [("AAA", 12.0), ("BBB", 5.0)])

    january_locations = history_store(spark, root).locations(PRICE_HISTORY, [202401])
    expected_with_fallback = [*unchanged_rows, ("AAA", FEBRUARY, None, 1.0, 10.0, 7.0)]
    assert_rows(append_and_refresh("source_files", files[2:]), expected_with_fallback)
    expected_with_fallback.append(("BBB", MARCH, None, 1.0, 2.0, 7.0))
    assert_rows(
        append_and_refresh("market_quotes", [make_quote(3, "BBB", MARCH, 2.0)]),
        expected_with_fallback,
    )
    assert (
        history_store(spark, root).locations(PRICE_HISTORY, [202401])
        == january_locations
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_refresh_is_idempotent_and_keys_are_unique(spark, request, tables, root):
    data_dir = request.getfixturevalue(tables)
    first_df, second_df = (
        price_downloads_refresh(spark, data_dir, root) for _ in range(2)
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    assert (
        first_df.count()
        == first_df.dropna(subset="close").select("ticker", "date").distinct().count()
    )
