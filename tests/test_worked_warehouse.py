"""Tests for the warehouse's raw-table quality checks, using small hand-computed examples."""

import json

from tests.support import assert_rows, price_rows
from tests.worked import (
    make_closing_quotes,
    make_daily_prices,
    make_index_rows,
    make_company_rows,
    make_constituent_rows,
)


def test_primary_keys_are_compared_after_normalization(run):
    rows = price_rows(
        [("a", "01/02/2024", 1), ("A ", "2024-01-02", 2), ("A", "soon", 3)]
    )
    assert_rows(
        run(
            "primary_key_violations",
            company_stocks=rows,
            index_members=make_constituent_rows("A", "", None),
        ),
        [
            ("company_stocks", "A|2024-01-02", "duplicate", 2),
            ("company_stocks", "A|", "null", 1),
            ("index_members", "", "null", 2),
        ],
    )


def test_foreign_key_check_ignores_nulls_and_index_symbol(run):
    orphans_df = run(
        "foreign_key_violations",
        company_info=make_company_rows("sector", a=None),
        company_index=make_index_rows("?"),
        company_stocks=make_daily_prices(A=[1, 1], B=[1, 1]),
        index_members=make_constituent_rows(None, "^gspc", "A"),
        market_quotes=make_closing_quotes(c=[1]),
    )
    assert_rows(
        orphans_df,
        [
            ("company_stocks", "symbol", "B", 2),
            ("company_stocks", "date", "2024-01-02", 2),
            ("market_quotes", "ticker", "C", 1),
        ],
    )


def test_numeric_profile_assigns_each_value_to_first_matching_category(run):
    ratings = [None, " N/A ", "nan", "+12", "12%", "1,204.50", "-.5", "0x10", "inf"]
    profile_df = run(
        "numeric_text_profile", company_reviews=[{"rating": text} for text in ratings]
    )
    assert_rows(
        profile_df.filter("column_name = 'rating'"),
        [("company_reviews", "rating", 3, 2, 2, 2, -0.5, 1204.5)],
    )


def test_entity_resolution_is_transitive_and_ignores_cross_column_and_null_matches(run):
    listings = [
        ("A", "x1", "Old"),
        ("B", " X1", None),
        ("b", "", "New"),
        (None, None, "NEW "),
    ]
    listings += [("X1", "nan", "a"), (None, "nan", None)]
    rows = [
        {"id": i, "company_ticker": ticker, "isin": isin, "company_name": name}
        for i, (ticker, isin, name) in enumerate(listings)
    ]
    assert_rows(
        run("company_entity_resolution", company_info=rows).drop("symbol"),
        [(i, 0, 4, 2) for i in range(4)] + [(4, 4, 1, 1), (5, 5, 1, 0)],
    )
