"""Test analyses with no SQL equivalent: market phases and sketch error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_rows,
    utc_timestamp,
    price_rows,
    run_sql,
    collect_tuples,
    weekdays,
    write_tables,
)
from tickerloom.plans.analysis import analysis_sql, cycles, sketches
from tickerloom.plans.cleaning.cleaned_sql import POINTS_CTE


def compute_market_phases(points):
    phases = []
    start = points[0]
    extreme = points[0]
    is_bull = True
    for day, value in points:
        if value <= 0.8 * extreme[1] if is_bull else value >= 1.2 * extreme[1]:
            phases.append(("bull" if is_bull else "bear", *start, *extreme, day))
            start = extreme
            extreme = (day, value)
            is_bull = not is_bull
        elif value > extreme[1] if is_bull else value < extreme[1]:
            extreme = (day, value)
    return [*phases, ("bull" if is_bull else "bear", *start, *points[-1], None)]


def test_market_phases_match_python_reference(spark, data_dir):
    series = defaultdict(list)
    for name, *point in sorted(
        collect_tuples(run_sql(data_dir, f"WITH {POINTS_CTE} SELECT * FROM points"))
    ):
        series[name].append(point)
    assert_rows(
        cycles.bull_bear_phases(spark, data_dir),
        [
            (name, n, *row)
            for name in series
            for n, row in enumerate(compute_market_phases(series[name]), 1)
        ],
    )


def test_market_phases_handle_series_spanning_multiple_batches(spark, tmp_path):
    points = [
        (day, float(n * n % 7 + 1))
        for n, day in enumerate(weekdays("1900-01-01", 30_000))
    ]
    data_dir = write_tables(
        tmp_path, company_stocks=price_rows(("AAA", *p) for p in points)
    )
    expected = [
        ("AAA", n, *row) for n, row in enumerate(compute_market_phases(points), 1)
    ]
    assert_rows(cycles.bull_bear_phases(spark, data_dir), expected)


def test_reversal_of_exactly_twenty_percent_starts_new_phase(spark, tmp_path):
    days = weekdays("2024-01-01", 5)
    closes = [("AAA", day, close) for day, close in zip(days, [100, 80, 80, 96, 90])]
    data_dir = write_tables(tmp_path, company_stocks=price_rows(closes))
    expected = [
        ("AAA", 1, "bull", days[0], 100.0, days[0], 100.0, days[1]),
        ("AAA", 2, "bear", days[0], 100.0, days[1], 80.0, days[3]),
        ("AAA", 3, "bull", days[1], 80.0, days[4], 90.0, None),
    ]
    assert_rows(cycles.bull_bear_phases(spark, data_dir), expected)


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def sketched_dir(request):
    """Return each raw data directory, including one too large for the sketches to be exact."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_quantiles_are_within_rank_error(spark, sketched_dir):
    groups = defaultdict(list)
    for sector, year, value in collect_tuples(
        run_sql(sketched_dir, analysis_sql.DAILY_SECTOR_RETURNS_SQL)
    ):
        groups[sector, year].append(value)
    actual = collect_tuples(sketches.approx_return_quantiles(spark, sketched_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for sector, year, count, *estimates in actual:
        sorted_returns = sorted(groups[sector, year])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                sorted_returns[min_rank - 1] <= estimate <= sorted_returns[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, sketched_dir):
    periods = defaultdict(list)
    for symbol, day in collect_tuples(
        run_sql(sketched_dir, analysis_sql.PRICE_OBSERVATIONS_SQL)
    ):
        for period in (str(day)[:7], str(day)[:4], "all"):
            periods[period].append((symbol, day))
    actual = collect_tuples(sketches.approx_active_symbols(spark, sketched_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (k, len(v)) for k, v in periods.items()
    )
    for period, _, n_symbols, n_symbol_days in actual:
        assert n_symbols == pytest.approx(len(dict(periods[period])), rel=0.05, abs=2)
        assert n_symbol_days == pytest.approx(
            len(set(periods[period])), rel=0.05, abs=2
        )


def assert_frequent_tickers_are_found(spark, data_dir):
    exact_counts = {
        r[:2]: r[2]
        for r in collect_tuples(run_sql(data_dir, analysis_sql.MONTHLY_MENTIONS_SQL))
    }
    totals = Counter()
    for (month, _), mentions in exact_counts.items():
        totals[month] += mentions
    actual = collect_tuples(sketches.approx_most_mentioned_tickers(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        k for k in exact_counts if exact_counts[k] >= 0.002 * totals[k[0]]
    }
    for month, ticker, mentions, total in actual:
        assert total == totals[month]
        assert (
            exact_counts[month, ticker]
            >= 0.001 * total
            >= abs(mentions - exact_counts[month, ticker])
        )


def test_frequent_tickers_are_found(spark, sketched_dir):
    assert_frequent_tickers_are_found(spark, sketched_dir)


def test_frequent_tickers_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    tickers = (
        ["EDGE"] * 121
        + ["HOT"] * 20_000
        + ["RARE"] * 59
        + [f"T{n}" for n in range(40_000)]
    )
    headlines = [
        {
            "headline_id": n,
            "ticker": ticker,
            "published_at": utc_timestamp("2024-01-31T23:59"),
        }
        for n, ticker in enumerate(tickers)
    ]
    assert_frequent_tickers_are_found(
        spark, write_tables(tmp_path, news_headlines=headlines)
    )
