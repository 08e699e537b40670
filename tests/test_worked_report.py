"""Tests for the report tables and streaming windows, using small hand-computed examples."""

from datetime import timedelta
from math import nan

from tests.support import assert_rows, utc_timestamp
from tests.worked import (
    make_esg_rows,
    make_closing_quotes,
    make_daily_prices,
    day_of_2024,
    make_company_rows,
    make_constituent_rows,
)


def test_group_returns_exclude_unlisted_symbols_and_break_ties_by_name(run):
    tables = {
        "company_stocks": make_daily_prices(
            B=[4, 6], A=[4, 6], C=[4, 3], D=[4, 5], E=[4], LOOSE=[4, 8]
        ),
        "company_info": make_company_rows(
            "sector", B="oil", A="OIL", C="Oil", D=None, E="gas"
        ),
    }
    assert_rows(
        run("top_five_sectors_latest_year", **tables),
        [
            (1, 2024, "Oil", 3, 25.0),
            (2, 2024, "Unknown", 1, 25.0),
            (3, 2024, "Gas", 1, 0.0),
        ],
    )
    assert_rows(
        run("sector_industry_returns", **tables).drop("year"),
        [
            ("sector", "Oil", 3, 2, 25.0, "A"),
            ("sector", "Unknown", 1, 1, 25.0, "D"),
            ("sector", "Gas", 1, 0, 0.0, "E"),
            ("industry", "Unknown", 5, 3, 20.0, "A"),
        ],
    )
    stocks_df = run("top_five_per_year", **tables).filter("level = 'stock'")
    assert_rows(
        stocks_df.select("rank_no", "name"), list(enumerate(["LOOSE", *"ABDE"], 1))
    )


def test_complete_days_depend_only_on_constituents_with_quotes(run):
    quotes = make_closing_quotes(
        A=[1, 0, 3], B=[nan, 5, 6], OTHER=[1], **{"BRK.B": [1]}
    )
    quotes[0] |= {"open": 0, "high": 1}
    quotes[1] |= {"low": 1}
    quotes[4] |= {"open": nan, "high": 1, "low": 1}
    tables = {
        "market_quotes": quotes,
        "index_members": make_constituent_rows("a", "A", "B", "SILENT", "BRK.B"),
    }
    assert_rows(
        run("price_universe", **tables),
        [
            ("A", 3, day_of_2024(1), day_of_2024(3), True),
            ("B", 2, day_of_2024(2), day_of_2024(3), False),
        ],
    )
    assert_rows(
        run("aligned_closes", **tables),
        [("A", day_of_2024(2), 0.0), ("A", day_of_2024(3), 3.0)]
        + [("B", day_of_2024(2), 5.0), ("B", day_of_2024(3), 6.0)],
    )


def test_recommendation_esg_thresholds_are_exclusive(run):
    flat = [4, 4]
    rising = [4, 5]
    falling = [4, 3]
    gain = [4, 5]
    loss = [4, 3]
    cases = {
        "A": (flat, gain, 19.9, "COMPRA", "green"),
        "B": (flat, gain, 20, "NEUTRA", "black"),
        "C": (flat, [], 35, "NEUTRA", "black"),
        "D": (flat, gain, 35.1, "EVITAR", "red"),
        "E": (flat, loss, None, "EVITAR", "red"),
        "F": (rising, gain, None, "COMPRA FUERTE", "green"),
        "G": (rising, gain, 30, "MANTENER", "orange"),
        "H": (falling, [], 30.1, "VENTA / EVITAR", "red"),
        "I": (falling, loss, 30, "MANTENER", "orange"),
        "J": (falling, flat, 40, "MANTENER", "orange"),
    }
    quotes, bars, esg_scores = (
        {symbol: case[i] for symbol, case in cases.items()} for i in range(3)
    )
    recommendations_df = run(
        "stock_recommendation",
        index_members=make_constituent_rows(*cases),
        market_quotes=make_closing_quotes(**quotes),
        company_stocks=make_daily_prices(**bars),
        company_risk_analysis=make_esg_rows(**esg_scores),
    )
    assert_rows(
        recommendations_df.select("symbol", "recommendation", "color"),
        [(symbol, *case[3:]) for symbol, case in cases.items()],
    )


def test_fact_sheet_requires_all_sources_and_rounds_half_up(run):
    profile = {
        "company_name": "Tarvo",
        "shortname": "Tarvo",
        "sector": "x",
        "industry": "y",
    }
    candle = {"open": 1, "high": 1, "low": 1}
    bars = make_daily_prices(A=[4], B=[4], C=[4])
    bars[0] |= {"high": "1204.125"}
    tables = {
        "company_info": [
            row | profile for row in make_company_rows("ceo", B=None, A=None, C=None)
        ],
        "company_reviews": [{"row_id": 1, "name": "tarvo", "rating": "4.25"}],
        "company_risk_analysis": make_esg_rows(A=12.25, B=20),
        "company_stocks": bars,
        "index_members": make_constituent_rows(*"ABC"),
        "market_quotes": [
            row | candle for row in make_closing_quotes(A=[1], B=[1], C=[1])
        ],
    }
    assert_rows(
        run("full_data_tickers", **tables),
        [("A", 1, "Tarvo", 0.0, 12.25, 4.25), ("B", 2, "Tarvo", 0.0, 20.0, 4.25)],
    )
    fact_sheets_df = run("stock_fact_sheet", **tables)
    assert_rows(
        fact_sheets_df.select("symbol", "rating_text", "esg_text", "year_high_text"),
        [("A", "4.3", "12.3", "$1204.13"), ("B", "4.3", "20.0", "$N/A")],
    )


def test_page_lookup_normalizes_tickers_and_returns_nulls_when_not_found(run):
    profile = {
        "company_name": "Tarvo",
        "shortname": "Tarvo",
        "sector": "x",
        "industry": "y",
    }
    quotes = make_closing_quotes(A=[4, 4.5, 5], B=[4, None, 3], UNSCORED=[1, 1, 1])
    headlines = [
        {"headline_id": i, "ticker": "a", "title": "Sin cambios", "label": "Neutro"}
        | dict.fromkeys(
            ["published_at", "received_at"], utc_timestamp(str(day_of_2024(9 - i)))
        )
        for i in [1, 1, 2, 3, 4, 5, 6]
    ]
    result_df = run(
        "ticker_page_lookup",
        company_info=[
            row | profile
            for row in make_company_rows("ceo", A=None, B=None, UNSCORED=None)
        ],
        company_reviews=[{"row_id": 1, "name": "tarvo", "rating": "4"}],
        company_risk_analysis=make_esg_rows(A=12, B=40),
        company_stocks=make_daily_prices(A=[4, 5], B=[4, 3], UNSCORED=[4]),
        index_members=make_constituent_rows(
            "A", "A", " a", "B", "UNSCORED", "nan", None
        ),
        market_quotes=[row | {"open": 1, "high": 1, "low": 1} for row in quotes],
        news_headlines=headlines,
    )
    expected_page = ("A", True, "Tarvo", 4.0, 12.0, 25.0, "COMPRA FUERTE", 2, 5, 5.0, 1)
    assert_rows(
        result_df.drop("year_high", "year_low", "recommendation", "candles"),
        [
            ("A", *expected_page),
            (" a", *expected_page),
            (
                "B",
                "B",
                True,
                "Tarvo",
                4.0,
                40.0,
                -25.0,
                "VENTA / EVITAR",
                2,
                0,
                3.0,
                None,
            ),
            ("UNSCORED", "UNSCORED", False, *[None] * 9),
            ("nan", None, False, *[None] * 9),
        ],
    )


def test_hourly_stats_keep_corrections_drop_duplicates_and_count_delays_over_ten_minutes(
    run,
):
    noon = utc_timestamp("2024-01-02T12:00")
    events = [
        (2, 0, 600, 5),
        (1, 0, 601, 4),
        (1, 0, 601, 4),
        (3, 3599, 0, 3),
        (4, 10, 0, 0),
    ]
    quotes = [
        {
            "quote_id": i,
            "ticker": "A",
            "close": close,
            "quote_time": noon + timedelta(0, offset),
        }
        | {"received_at": noon + timedelta(0, offset + delay)}
        for i, offset, delay, close in [*events, (5, 3600, 0, 9)]
    ]
    assert_rows(
        run("stream_hourly_quote_stats", market_quotes=quotes).drop("ticker"),
        [
            (noon, 3, 1, 4.0, 5.0, 3.0, 3.0),
            (noon + timedelta(hours=1), 1, 0, 9.0, 9.0, 9.0, 9.0),
        ],
    )


def test_headline_falls_in_seven_sliding_windows_and_alert_thresholds_are_inclusive(
    run,
):
    labels = [(7, "Positivo")] * 3 + [(8, "Negativo"), (9, "Neutro"), (9, "positivo")]
    rows = [
        {"headline_id": i, "ticker": "A", "label": label}
        | dict.fromkeys(
            ["published_at", "received_at"], utc_timestamp(str(day_of_2024(day)))
        )
        for i, (day, label) in enumerate(labels)
    ]
    assert_rows(
        run("stream_sentiment_windows", news_headlines=rows + rows[:1]).drop("ticker"),
        [(day_of_2024(1), 3, 3, 0, 100.0, "very_positive")]
        + [(day_of_2024(2), 4, 3, 1, 75.0, "very_positive")]
        + [(day_of_2024(day), 5, 3, 1, 60.0, None) for day in range(3, 8)]
        + [(day_of_2024(8), 2, 0, 1, 0.0, "very_negative")]
        + [(day_of_2024(9), 1, 0, 0, 0.0, "very_negative")],
    )
