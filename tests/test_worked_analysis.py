"""Tests for thresholds and ties in the market analysis jobs, using hand-computed examples."""

from datetime import date
from itertools import accumulate, cycle, islice
from math import log, sqrt
from operator import mul

from tests.support import assert_rows, utc_timestamp, price_rows
from tests.worked import (
    make_esg_rows,
    make_closing_quotes,
    make_daily_prices,
    day_of_2024,
    make_index_rows,
    make_company_rows,
)


def make_alternating_closes(rate, num_returns):
    """Build closes from 100 with ``num_returns`` returns alternating between ``rate`` and ``-rate``."""
    return list(
        accumulate(islice(cycle([1 + rate, 1 - rate]), num_returns), mul, initial=100.0)
    )


def test_period_ranking_requires_two_index_values_and_breaks_ties_by_date(run):
    index_values = {"01-02": 4, "01-31": 5, "02-01": 8, "02-29": 10, "03-15": 2}
    rows = [
        {"row_id": n, "date": f"2024-{day}", "index_value": str(value)}
        for n, (day, value) in enumerate(index_values.items())
    ]
    periods_df = run("index_best_worst_periods", company_index=rows).drop(
        "first_value", "last_value"
    )
    rankings = [
        ("month", 1, day_of_2024(1), 25.0),
        ("month", 2, date(2024, 2, 1), 25.0),
    ]
    rankings += [
        ("quarter", 1, day_of_2024(1), -50.0),
        ("year", 1, day_of_2024(1), -50.0),
    ]
    assert_rows(
        periods_df,
        [(row[0], side, *row[1:]) for row in rankings for side in ("best", "worst")],
    )


def test_crossovers_start_at_201st_bar_and_treat_equal_averages_as_bearish(run):
    rows = make_daily_prices(A=[10] * 200 + [15, 5, 10], EARLY=[10] * 199 + [15, 15])
    assert_rows(
        run("moving_average_crosses", company_stocks=rows),
        [
            ("A", day_of_2024(201), "ALCISTA", 15.0, 10.1, 10.025),
            ("A", day_of_2024(202), "BAJISTA", 5.0, 10.0, 10.0),
        ],
    )


def test_volatility_requires_two_returns_and_ratio_requires_nonzero_baseline(run):
    rows = make_daily_prices(
        A=[1, 2, 1, 4, 1],
        CALM=[1, 1, 1, 2, 1],
        NEW=[None, 1, 1, 2, 1],
        ONE=[1, 2, 1, 2],
    )
    crisis = {"crisis_name": "c", "start_date": day_of_2024(4)}
    volatility = sqrt(2) * log(2)
    assert_rows(
        run("crisis_volatility", company_stocks=rows, crisis_periods=[crisis]),
        [
            ("c", "A", 2, 2 * volatility, 2, volatility, 2.0),
            ("c", "CALM", 2, volatility, 2, 0.0, None),
            ("c", "NEW", 2, volatility, 1, None, None),
        ],
    )


def test_commodity_sensitivity_requires_thirty_observations(run):
    oil_prices = [
        {"row_id": n, "commodity": "oil", "price_date": day_of_2024(n), "price": price}
        for n, price in enumerate(make_alternating_closes(0.125, 30), 1)
    ]
    rows = make_daily_prices(
        A=make_alternating_closes(-0.25, 30),
        FLAT=make_alternating_closes(0, 30),
        SHORT=make_alternating_closes(0.25, 29),
    )
    assert_rows(
        run("commodity_sensitivity", company_stocks=rows, commodity_prices=oil_prices),
        [("A", "oil", 30, -1.0, -2.0), ("FLAT", "oil", 30, None, 0.0)],
    )


def test_recommendation_history_uses_point_in_time_scores(run):
    days = [date(2024, month, 15) for month in (1, 2, 3)]
    history_df = run(
        "recommendation_history",
        company_stocks=price_rows(zip("AAA", days, [4, 5, 6])),
        company_risk_analysis=make_esg_rows("2024-03-15T23:59", A=30),
    )
    assert_rows(
        history_df,
        [
            ("A", days[0], None, 0.0, None, "NEUTRA"),
            ("A", days[1], "ALCISTA", 25.0, None, "COMPRA FUERTE"),
            ("A", days[2], "ALCISTA", 50.0, 30.0, "MANTENER"),
        ],
    )


def test_backtest_uses_twenty_bar_forward_return(run):
    base_closes = [None] * 30 + [4] * 20
    rows = make_daily_prices(
        A=base_closes + [8, 1],
        B=base_closes + [5],
        C=base_closes + [4],
        D=base_closes + [3],
        SHORT=base_closes,
    )
    backtest_df = run("recommendation_backtest", company_stocks=rows)
    assert_rows(backtest_df, [(2024, "NEUTRA", 4, 4, 2, 25.0, 12.5)])


def test_tied_returns_share_rank_and_beta_requires_twenty_observations(run):
    index_values = make_alternating_closes(0.125, 20)
    beta_two_closes = make_alternating_closes(0.25, 20)
    comparison_df = run(
        "stock_vs_index_and_sector",
        company_stocks=make_daily_prices(
            A=beta_two_closes,
            B=beta_two_closes,
            C=make_alternating_closes(0.5, 20),
            SHORT=index_values[:-1],
        ),
        company_index=make_index_rows(*index_values),
        company_info=make_company_rows("sector", A="x", B="x", C="x", SHORT="x"),
    )
    assert_rows(
        comparison_df.select("symbol", "index_return", "sector_rank", "beta"),
        [
            ("SHORT", index_values[-2] - 100, 1, None),
            ("A", index_values[-1] - 100, 2, 2.0),
            ("B", index_values[-1] - 100, 2, 2.0),
            ("C", index_values[-1] - 100, 4, 4.0),
        ],
    )


def test_sector_index_is_cap_weighted_and_skips_gaps_over_one_week(run):
    rows = make_daily_prices(
        A=[4, 8, *[None] * 6, 4], B=[4, 4, *[None] * 7, 9], C=[1, 9]
    )
    market_caps = make_company_rows("marketcap", A="1", B="3", C="0")
    assert_rows(
        run("sector_cap_weighted_index", company_stocks=rows, company_info=market_caps),
        [
            ("Unknown", day_of_2024(2), 2, 25.0, 125.0),
            ("Unknown", day_of_2024(9), 1, -50.0, 62.5),
        ],
    )


def test_esg_returns_include_subtotals_and_count_scores_above_thirty_as_high_risk(run):
    scores = make_esg_rows(A=30, B=32, C=10, UNTRADED=50)
    scores[2] |= {"esg_risk_level": "low"}
    rows = make_daily_prices(A=[4, 5], B=[4, 6], C=[4, 1])
    expected_by_level = [
        ("Unknown", 2, 1, 31.0, 37.5, 37.5),
        ("Low", 1, 0, 10.0, -75.0, -75.0),
        ("ALL", 3, 1, 24.0, 0.0, 25.0),
    ]
    assert_rows(
        run("esg_level_returns", company_stocks=rows, company_risk_analysis=scores),
        [(sector, *row) for row in expected_by_level for sector in ("X", "ALL")],
    )


def test_sector_scores_weight_companies_equally_and_ignore_truncated_entries(run):
    reviews = [
        ("a", "{'pay': '4', 'PAY': '5', 'Fun': 'n/a'}"),
        ("b", "{'Pay': '1.5', 'Fun': '3"),
    ]
    scores_df = run(
        "review_category_scores",
        company_info=make_company_rows("shortname", A="a", B="b"),
        company_reviews=[
            {"name": name, "rating": "3", "ratings": text} for name, text in reviews
        ],
    )
    assert_rows(
        scores_df,
        [(0, "Pay", "Unknown", 2, 4.5, 3.0), (1, "Pay", "Unknown", 1, 1.5, 3.0)],
    )


def test_price_reaction_excludes_headline_day_and_spans_five_days_each_side(run):
    gap = [None] * 4
    quotes = make_closing_quotes(
        A=[1, 4, *gap, 9, 0, *gap[1:], 5, 1], FAR=[4, None, *gap, 9, 5]
    )
    common_fields = {
        "label": "Neutro",
        "published_at": utc_timestamp("2024-01-07T23:00"),
    }
    id_ticker_pairs = [(1, "A"), (1, "A"), (2, "a"), (3, "FAR")]
    headlines = [
        {"headline_id": n, "ticker": ticker, **common_fields}
        for n, ticker in id_ticker_pairs
    ]
    assert_rows(
        run("headline_price_reaction", market_quotes=quotes, news_headlines=headlines),
        [("A", "Neutro", 2, 2, 25.0)],
    )


def test_peers_require_forty_overlapping_nonconstant_returns_and_break_ties_by_symbol(
    run,
):
    rates = {"A": 0.125, "C": 0.25, "B": 0.0625, "D": -0.125, "E": -0.25, "FLAT": 0}
    closes = {
        symbol: make_alternating_closes(rate, 40) for symbol, rate in rates.items()
    }
    closes["AA"] = make_alternating_closes(0.125, 39)
    companies = make_company_rows("industry", **dict.fromkeys(closes, "x"))
    peers_df = run(
        "correlated_peers",
        company_stocks=make_daily_prices(**closes),
        company_info=companies,
    )
    assert_rows(
        peers_df.filter("symbol IN ('A', 'AA', 'FLAT')").drop("industry"),
        [("A", 1, "B", 40, 1.0), ("A", 2, "C", 40, 1.0), ("A", 3, "D", 40, -1.0)],
    )
