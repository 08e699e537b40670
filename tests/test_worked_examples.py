"""Tests for job thresholds and tie-breaking, using hand-computed examples."""

from datetime import date

from tests.support import assert_rows, utc_timestamp, price_rows
from tests.worked import (
    make_daily_prices,
    day_of_2024,
    make_index_rows,
    make_company_rows,
    with_column_values,
)
from tickerloom.catalog import JOBS


def test_load_audit_counts_each_row_once(run):
    first_load = make_daily_prices(AAA=[1, 2, 3, 4])
    day_close_pairs = [(1, 1), (2, 2), (3, 9), (3, 3), (5, 5), (6, 0)]
    reloaded_closes = [
        ("AAA", day_of_2024(day), close) for day, close in day_close_pairs
    ]
    second_load = with_column_values(
        price_rows(reloaded_closes, 10, "2025-02-01"), close=[1, 2.5, 9, 3, 5, 0]
    )
    audit_df = run("price_load_audit", company_stocks=first_load + second_load)
    count_columns = (
        "raw_rows unusable_rows superseded_rows new_days corrected_days repeated_days"
    )
    assert_rows(
        audit_df.select(count_columns.split()), [(4, 0, 0, 4, 0, 0), (6, 1, 1, 1, 1, 2)]
    )


def test_load_audit_counts_sum_to_raw_row_count(spark, large_sample_dir):
    audit_rows = JOBS["price_load_audit"](spark, large_sample_dir).collect()
    assert audit_rows and all(sum(row[2:7]) == row.raw_rows for row in audit_rows)


def test_split_detection_ignores_dividends_and_price_errors(run):
    closes = {
        "HALF": [120, 120, 60, 60],
        "FIVE": [75, 75, 60, 60],
        "SIX": [72, 72, 60, 60],
        "REVERSE": [6, 6, 60, 60],
        "NEWEST": [120, 120, 120, 60],
        "SECOND": [120, 60, 60, 60],
        "DIVIDEND": [63, 63, 60, 60],
        "TYPO": [60, 60, 600, 60],
    }
    rows = with_column_values(
        make_daily_prices(**dict.fromkeys(closes, [60] * 4)),
        close=sum(closes.values(), []),
    )
    assert_rows(
        run("stock_splits", company_stocks=rows).drop("close"),
        [
            ("HALF", day_of_2024(3), 2.0, True),
            ("FIVE", day_of_2024(3), 1.25, True),
            ("SIX", day_of_2024(3), 1.2, True),
            ("REVERSE", day_of_2024(3), 0.1, True),
            ("NEWEST", day_of_2024(4), 2.0, False),
            ("SECOND", day_of_2024(2), 2.0, False),
        ],
    )


def test_valuation_skips_zero_dividend_days_and_reports_next_year_return(run):
    index_rows = with_column_values(
        make_index_rows(100, 200), dividend=[2, 0], earnings=[10, 5]
    )
    closes = [("A", "2025-01-02", 8), ("A", "2025-06-02", 12), ("B", "2025-01-02", 5)]
    valuation_df = run(
        "index_valuation", company_index=index_rows, company_stocks=price_rows(closes)
    )
    assert_rows(valuation_df, [(2024, 2, 200.0, 100.0, 2.0, 25.0, 25.0, 50.0)])


def test_market_breadth_skips_gaps_over_one_week(run):
    closes_with_gaps = {"D": [100, 90, *[None] * 6, 80], "E": [1, *[None] * 7, 2]}
    rows = make_daily_prices(
        A=[100, 110], B=[100, 99], C=[100, 100], **closes_with_gaps
    )
    assert_rows(
        run("market_breadth", company_stocks=rows, company_index=make_index_rows(7, 8)),
        [
            (day_of_2024(2), 4, 1, 2, 25.0, 25.0, 8.0),
            (day_of_2024(9), 1, 0, 1, 0.0, 100.0, None),
        ],
    )


def test_crisis_decline_is_measured_from_prior_close_to_earliest_trough(run):
    tables = {
        "company_stocks": make_daily_prices(
            A=[10, 5, 5, 9, 10], B=[8, 6, 4, 1], C=[4, 5, 6], D=[None, 1]
        ),
        "crisis_periods": [
            {
                "crisis_name": "c",
                "start_date": day_of_2024(2),
                "end_date": day_of_2024(3),
            }
        ],
        "company_info": make_company_rows("sector", B="oil", A="OIL", C=None),
    }
    assert_rows(
        run("crisis_fall_and_recovery", **tables),
        [
            ("c", "A", 10.0, day_of_2024(2), 5.0, -50.0, day_of_2024(5), 3),
            ("c", "B", 8.0, day_of_2024(3), 4.0, -50.0, None, None),
            ("c", "C", 4.0, day_of_2024(2), 5.0, 25.0, None, None),
        ],
    )
    assert_rows(
        run("sector_crisis_impact", **tables),
        [
            ("c", "Oil", 2, -50.0, "A", 2, 1, 3.0),
            ("c", "Unknown", 1, 25.0, "C", 0, 0, None),
        ],
    )


def test_rankings_break_ties_by_name_and_compute_share_only_for_gains(run):
    rows = make_daily_prices(F=[4, 5], B=[4, 5], C=[4, 7], D=[4], E=[4, 3], A=[4, 2])
    rows += price_rows([("OLD", "2023-01-02", 1), ("OLD", "2023-12-29", 9)], 100)
    companies = make_company_rows("industry", F="x", B="y", C="y", E=None)
    assert_rows(
        run("top_five_stocks_latest_year", company_stocks=rows).select(
            "rank_no", "symbol"
        ),
        list(enumerate("CBFDE", 1)),
    )
    assert_rows(
        run(
            "top_five_industries_latest_year",
            company_stocks=rows,
            company_info=companies,
        ),
        [
            (1, 2024, "Y", 2, 50.0, 200 / 3),
            (2, 2024, "X", 1, 25.0, 100 / 3),
            (3, 2024, "Unknown", 1, -25.0, None),
        ],
    )


def test_gap_requires_missing_trading_day_between_two_bars(run):
    rows = make_daily_prices(A=[1, None, 1, None, None, None, 1], B=[None, None, 1])
    gaps_df = run(
        "trading_gaps",
        company_stocks=rows,
        company_index=make_index_rows(1, 0, 1, 1, 0, 1, 0, 1),
    )
    assert_rows(
        gaps_df,
        [("A", day_of_2024(4), day_of_2024(6), 2, day_of_2024(3), day_of_2024(7))],
    )


def test_anomalies_are_flagged_only_beyond_thresholds(run):
    rows = with_column_values(
        make_daily_prices(A=[4, 5, 4, 5.01, 5]),
        open=[4, 5, 4, 5, 0],
        high=[4, 5, 3, 5, 5],
        low=[4, 5, 4, 5, None],
        volume=[0, 1, 1, 1, 1],
    )
    assert_rows(
        run("price_bar_anomalies", company_stocks=rows).select("row_id", "problem"),
        [(3, "high_below_low"), (4, "outside_range"), (4, "jump")]
        + [(5, "missing_field"), (5, "not_positive")],
    )


def test_sources_reconcile_within_half_cent_and_primary_source_supplies_entire_row(run):
    historical_rows = [
        {
            "row_id": day,
            "data": f'{{"Date": "{day_of_2024(day)}", "AA": "1//2//3//{close}"}}',
        }
        for day, close in [(2, 5.004), (3, 5.25), (4, 6)]
    ]
    tables = {
        "company_stocks": make_daily_prices(AA=[5, 5, 5]),
        "company_historical_stocks": historical_rows,
    }
    reconciliation_df = run("price_source_reconciliation", **tables)
    assert_rows(reconciliation_df, [("AA", 2, 1, 1, 1, 0.25, day_of_2024(3))])
    assert_rows(
        run("unified_price_history", **tables).select("source", "source_count", "open"),
        [
            ("stocks", 1, None),
            ("stocks", 2, None),
            ("stocks", 2, None),
            ("historical", 1, 1.0),
        ],
    )


def test_drawdown_starts_at_latest_tied_peak_and_ends_on_recovery(run):
    assert_rows(
        run(
            "drawdown_episodes",
            company_stocks=make_daily_prices(A=[8, 8, 6, 7, 6, 8, 7.5, 10, 5]),
        ),
        [
            ("A", day_of_2024(2), 8.0, day_of_2024(3), 6.0, -25.0, 3, day_of_2024(6)),
            ("A", day_of_2024(8), 10.0, day_of_2024(9), 5.0, -50.0, 1, None),
        ],
    )


def test_sustained_growth_requires_three_consecutive_annual_gains(run):
    year_end_closes = {"A": [5, 6, 8], "FLAT": [5, 4, 8], "SHORT": [None, 6, 8]}
    closes = [
        (symbol, date(year, month, 1), close)
        for symbol, symbol_closes in year_end_closes.items()
        for year, year_end_close in enumerate(symbol_closes, 2022)
        for month, close in ((1, 4), (12, year_end_close))
        if year_end_close
    ]
    growth_df = run("sustained_growth_companies", company_stocks=price_rows(closes))
    assert_rows(growth_df, [("A", None, 25.0, 175 / 3, 100.0)])


def test_rating_bands_include_their_lower_bound(run):
    reviews = [
        ("a inc", 4),
        ("A", 5),
        ("b", 3),
        ("c", 2.99),
        ("c Inc", 5),
        ("c", "good"),
    ]
    ratings_df = run(
        "company_rating",
        company_info=[
            {"id": ord(name), "company_name": name, "shortname": name} for name in "ABC"
        ],
        company_reviews=[
            {"name": name, "rating": str(rating)} for name, rating in reviews
        ],
    )
    assert_rows(
        ratings_df,
        [
            ("a", 2, 4.5, "Compra Fuerte"),
            ("b", 1, 3.0, "Mantener"),
            ("c", 1, 2.99, "Venta"),
        ],
    )


def test_esg_risk_uses_first_valid_row_of_latest_load(run):
    scores = [("A", 2022, "50"), ("A", 2023, "30"), ("A", 2023, "9"), ("A", 2024, "?")]
    scores.append(("B", 2022, "30.1"))
    rows = [
        {"row_id": n, "symbol": symbol, "loaded_at": utc_timestamp(f"{year}-01-01")}
        | {"sector": "x", "industry": "y", "total_esg_risk_score": score}
        for n, (symbol, year, score) in enumerate(scores)
    ]
    assert_rows(
        run("company_esg_risk", company_risk_analysis=rows).select(
            "esg_risk_score", "esg_band"
        ),
        [(30.0, "Riesgo Moderado"), (30.1, "Riesgo Alto")],
    )


def test_headlines_are_deduplicated_and_timestamp_ties_are_broken_by_id(run):
    common_fields = {
        "ticker": "A",
        "published_at": utc_timestamp("2024-01-01"),
        "title": "t",
    }
    labels = {
        1: "Positivo",
        2: "Positivo",
        3: "Positivo",
        4: "Negativo",
        5: "positivo",
        6: None,
    }
    rows = [
        {"headline_id": n, "label": labels[n], **common_fields} for n in [*labels, 4, 6]
    ]
    assert_rows(
        run("recent_headlines", news_headlines=rows).select(
            "rank_no", "headline_id", "color"
        ),
        [
            (1, 6, "orange"),
            (2, 5, "orange"),
            (3, 4, "red"),
            (4, 3, "green"),
            (5, 2, "green"),
        ],
    )
    assert_rows(
        run("sentiment_share", news_headlines=rows), [("A", 4, 75.0, 25.0, 0.0)]
    )


def test_trend_requires_five_percent_change_and_uses_corrected_quote(run):
    day_two_closes = [("UP", 90), ("UP", 105), ("FLAT", 104.9), ("DOWN", 95)]
    closes = (
        [(s, 1, 100) for s, _ in day_two_closes]
        + [(s, 2, close) for s, close in day_two_closes]
        + [("UP", 3, 1)]
    )
    quotes = [
        {
            "quote_id": n,
            "ticker": s,
            "quote_time": utc_timestamp(str(day_of_2024(day))),
            "close": close,
        }
        for n, (s, day, close) in enumerate(closes)
    ]
    members = [{"symbol": symbol} for symbol, _ in day_two_closes]
    assert_rows(
        run("price_trend", market_quotes=quotes, index_members=members).select(
            "symbol", "trend"
        ),
        [("UP", "ALCISTA"), ("FLAT", "NEUTRA"), ("DOWN", "BAJISTA")],
    )
