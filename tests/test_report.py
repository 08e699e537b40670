"""Tests for report view publishing and price window edge cases."""

import json

import pytest

from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    utc_timestamp,
    run_sql,
    weekdays,
    write_tables,
)
from tickerloom import cli
from tickerloom.catalog import JOBS
from tickerloom.plans.report import fundamentals, pages, views
from tickerloom.sources.published import TableSet
from tickerloom.steps import StepsFailedError


def test_views_are_readable_by_name_and_by_alias(spark, awkward_dir, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS report")
    views.publish_report_views(spark, awkward_dir, root, database="report")
    yearly_df = spark.table("report.v_company_value_year")
    aliases = [alias for names in views.COLUMN_ALIASES.values() for alias in names]
    assert_matches_sql(
        yearly_df.drop(*aliases), awkward_dir, SQL_STATEMENTS["company_value_year"]
    )

    (row,) = views.look_up(yearly_df, " aaa ").collect()
    assert (row.year, row.symbol_key, row.action_name) == (2024, "AAA", "AAA")
    assert row.action_return == row.annual_return_value_key == row.annual_return
    assert views.look_up(
        spark.table("report.v_company_reviews"), "no such name"
    ).isEmpty()


def test_no_view_is_exported_if_any_has_duplicate_keys(
    spark, awkward_dir, root, monkeypatch
):
    overview_df = fundamentals.company_overview(spark, awkward_dir)
    monkeypatch.setattr(
        fundamentals, "company_overview", lambda *_: overview_df.union(overview_df)
    )
    with pytest.raises(StepsFailedError, match="v_company_overview"):
        views.publish_report_views(spark, awkward_dir, root)
    assert TableSet(spark, f"{root}/report/views").table_names == []


def test_ticker_lookup_prunes_files_and_returns_full_page(
    spark, sample_dir, root, monkeypatch, capsys
):
    published_df = pages.publish_ticker_pages(spark, sample_dir, root)
    symbol = published_df.first().symbol
    page_df = pages.read_ticker_page(spark, root, f" {symbol.lower()}\t")
    assert set(page_df.inputFiles()) < set(published_df.inputFiles())
    expected_candles = run_sql(
        sample_dir, f"FROM ({SQL_STATEMENTS['candlestick_series']}) ORDER BY date"
    )
    assert [
        {"symbol": symbol, **candle.asDict()} for candle in page_df.first().candles
    ] == [
        candle for candle in expected_candles.to_pylist() if candle["symbol"] == symbol
    ]
    for unknown_symbol in ("no such ticker", "nan", None):
        assert pages.read_ticker_page(spark, root, unknown_symbol).isEmpty()

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["page", symbol, "--output", root])
    sections = [
        "symbol",
        "fact_sheet",
        "signal_sheet",
        "year_chart",
        "candles",
        "headlines",
    ]
    assert list(json.loads(capsys.readouterr().out)) == sections


DAYS = weekdays("2023-01-02", 260)
QUOTED_DAYS = {
    "more than a year": {"^GSPC": DAYS, "AAA": DAYS},
    "no common day": {"^GSPC": DAYS[:3], "AAA": DAYS[3:6]},
    "one common day and no index": {"AAA": DAYS[:3], "BBB": DAYS[2:5]},
    "a start at zero": {"AAA": DAYS[:3]},
}


@pytest.mark.parametrize("case", QUOTED_DAYS)
def test_price_window_edge_cases(spark, tmp_path, case):
    ticker_days = [
        (ticker, day) for ticker, days in QUOTED_DAYS[case].items() for day in days
    ]
    quotes = [
        {
            "quote_id": n,
            "ticker": ticker,
            "quote_time": utc_timestamp(str(day)),
            "close": DAYS.index(day),
        }
        for n, (ticker, day) in enumerate(ticker_days)
    ]
    members = [{"symbol": "AAA"}, {"symbol": "BBB"}]
    data_dir = write_tables(tmp_path, market_quotes=quotes, index_members=members)
    for job_name in ("price_trend", "last_year_price_series", "index_history_series"):
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), data_dir, SQL_STATEMENTS[job_name]
        )
