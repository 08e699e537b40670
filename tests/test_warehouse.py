"""End-to-end tests for loading source files into the warehouse and reports."""

import itertools

import pytest

from tests import plain
from tests.awkward_tables import make_source_file_rows
from tests.support import assert_rows, collect_tuples, write_tables
from tickerloom.plans.report import views
from tickerloom.plans.warehouse import from_files
from tickerloom.sources.tables import read_table


def test_price_files_produce_ranked_report(spark, data_dir):
    bars = {row[1:3]: row for row in plain.read_price_records(data_dir) if row[3] > 0}
    yearly_stats = []
    for (symbol, year), keys in itertools.groupby(
        sorted(bars), lambda k: (k[0], k[1].year)
    ):
        closes, _, highs, lows = zip(*(bars[key][3:7] for key in keys))
        high = max((price for price in highs if price and price > 0), default=None)
        low = min((price for price in lows if price and price > 0), default=None)
        yearly_stats.append(
            (symbol, year, len(closes), high, low, (closes[-1] / closes[0] - 1) * 100)
        )
    yearly_stats.sort(key=lambda row: (row[1], -row[5], row[0]))
    expected = [
        (*row, rank)
        for _, rows in itertools.groupby(yearly_stats, lambda row: row[1])
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows(from_files.price_files_to_report(spark, data_dir), expected)


def test_files_load_into_warehouse_without_key_violations(spark, awkward_dir):
    audit_rows = collect_tuples(from_files.files_to_warehouse(spark, awkward_dir))
    row_counts = {
        table: row_count
        for table, row_count, violations in audit_rows
        if not violations
    }
    assert len(row_counts) == 21
    assert row_counts["fact_stock_prices"] == len(plain.read_price_records(awkward_dir))
    assert row_counts["fact_company_info"] == len(
        plain.read_valid_records(awkward_dir, "companies")
    )
    assert row_counts["fact_company_reviews"] == row_counts["fact_company_risk"] == 1


def test_report_includes_both_datasets_when_folder_names_collide(spark, tmp_path):
    files = [
        (dataset, "p.csv", "stocks", f"Date,Symbol,Adj Close\n2024-01-02,{symbol},1\n")
        for dataset, symbol in [("a/b", "OLD"), ("a/b", "AAA"), ("a_b", "BBB")]
    ]
    data_dir = write_tables(tmp_path, source_files=make_source_file_rows(files))
    report_df = from_files.price_files_to_report(spark, data_dir)
    assert_rows(report_df.select("symbol", "rank_no"), [("AAA", 1), ("BBB", 2)])


def test_csv_files_load_into_views_and_id_collisions_drop_no_listings(
    spark, tmp_path, root
):
    companies_header = "Id,Company Ticker,Company Name,Shortname,Sector\n"
    contents = [
        (
            "companies",
            companies_header + "1,AAA,Alpha,alpha,tech\n2,BBB,Beta,beta,tech\n",
        ),
        ("companies", companies_header + "1,CCC,Gamma,gamma,oil\n2,DDD,Delta,delta,\n"),
        ("stocks", "Date,Symbol,Adj Close\n2024-01-02,ccc,8\n2024-12-30,ccc,10\n"),
        ("reviews", "Name,Rating\ngamma,4\ngamma,5\nalpha,1\n"),
    ]
    files = [("a/b", f"{n}.csv", *content) for n, content in enumerate(contents)]
    data_dir = write_tables(tmp_path, source_files=make_source_file_rows(files))
    row_counts = dict(
        row[:2]
        for row in collect_tuples(
            from_files.files_to_report_views(spark, data_dir, root)
        )
    )
    assert (row_counts["v_company_risk"], row_counts["v_top5_actions_sector"]) == (0, 1)
    assert_rows(
        spark.table("v_company_overview").select("symbol", "company_id"),
        [("AAA", 1), ("BBB", 2), ("CCC", 3), ("DDD", 4)],
    )
    assert (
        views.look_up(spark.table("v_company_value_year"), " ccc").first().annual_return
        == 25
    )
    assert (
        views.look_up(spark.table("v_company_reviews"), "GAMMA").first().rating == 4.5
    )
