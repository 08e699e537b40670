"""Tests for incremental loads: tables are complete after each load, and loads apply only once."""

import itertools
from datetime import date

import pytest

from tests.support import (
    SQL_STATEMENTS,
    append_rows,
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    price_rows,
    count_scanned_rows,
    count_shuffled_rows,
    weekdays,
    write_tables,
)
from tickerloom.catalog import JOBS
from tickerloom.operators.loads import LEDGER_TABLE, PendingLoads
from tickerloom.plans.report import refresh
from tickerloom.plans.warehouse import incremental
from tickerloom.sources.published import TableSet
from tickerloom.sources.scratch import Scratch
from tickerloom.sources.stored import PRICES, DataDir, price_store
from tickerloom.sources.tables import read_table
from tickerloom.steps import StepsFailedError

DECEMBER = date(2023, 12, 29)
JANUARY = date(2024, 1, 2)
PRICE_LOADS = [
    price_rows([("MMM", DECEMBER, 1), ("MMM", JANUARY, 2)], 10, "2024-02-01"),
    price_rows([("AAA", JANUARY, 3), ("MMM", JANUARY, 4)], 20, "2024-03-01"),
    price_rows([("MMM", JANUARY, 5), ("AAA", "2024-01-03", 0)], 1, "2024-04-01"),
]


@pytest.mark.parametrize(
    ("module", "merge_name", "job", "path"),
    [
        (incremental, "merge_prices", "stock_prices_upsert", "silver/current_prices"),
        (refresh, "refresh_report", "report_refresh_by_load", "report/by_load"),
    ],
)
def test_price_loads_resume_after_failure_and_apply_exactly_once(
    spark, tmp_path, root, monkeypatch, module, merge_name, job, path
):
    data_dir = write_tables(tmp_path, company_stocks=itertools.chain(*PRICE_LOADS))
    original_merge = getattr(module, merge_name)
    call_counter = itertools.count(1)

    def fail_on_second_merge(*args):
        original_merge(*args)
        if next(call_counter) == 2:
            raise OSError("stopped")

    monkeypatch.setattr(module, merge_name, fail_on_second_merge)
    with pytest.raises(StepsFailedError):
        JOBS[job](spark, data_dir, root)
    for _ in range(2):
        assert_matches_sql(
            JOBS[job](spark, data_dir, root), data_dir, SQL_STATEMENTS[job]
        )
    tables = TableSet(spark, f"{root}/{path}")
    assert tables.version == tables.read(LEDGER_TABLE).count() == len(PRICE_LOADS)
    if module is incremental:
        assert_rows(tables.read(incremental.SYMBOL_DIM_TABLE), [(1, "MMM"), (2, "AAA")])


def test_stored_prices_are_complete_after_each_load(spark, tmp_path, root, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_SYMBOL_BUCKET", 30)
    january_closes = [
        (f"S{n}", day, 1.0) for n in range(5) for day in weekdays("2024-01-02", 20)
    ]
    data_dir = write_tables(tmp_path)
    expected = {}
    partition_dirs = []
    batches = [
        ("2024-02-01", 100, [*january_closes, ("S0", DECEMBER, 1.0)]),
        ("2024-03-01", 300, [("S0", JANUARY, 2.0)]),
        # Rows are appended to the last applied load, then an older load arrives out of order.
        ("2024-03-01", 400, [("NEW", JANUARY, 3.0)]),
        ("2024-01-15", 500, [("S1", JANUARY, 4.0)]),
    ]
    for loaded_at, first_id, closes in batches:
        append_rows(data_dir, "company_stocks", price_rows(closes, first_id, loaded_at))
        incremental.stock_prices_upsert(spark, data_dir, root)
        expected |= {row[:2]: row for row in closes}
        tables = price_store(spark, root)
        assert_rows(
            tables.read(PRICES).select("symbol", "date", "adj_close"), expected.values()
        )
        partition_dirs.append(set(tables.locations(PRICES)))
    assert (
        len(partition_dirs[0]) > 2 and len(partition_dirs[0] - partition_dirs[1]) == 1
    )
    assert_rows(
        tables.read(incremental.SYMBOL_DIM_TABLE),
        enumerate("S0 S1 S2 S3 S4 NEW".split(), 1),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["stock_prices_upsert", "report_refresh_by_load"])
def test_sparse_corrections_do_not_shuffle_stored_prices(spark, tmp_path, root, job):
    days = weekdays("2023-10-02", 120)
    closes = [
        (f"S{n}", day, n + i + 1) for n in range(50) for i, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, company_stocks=price_rows(closes, 1, "2024-04-01")
    )
    JOBS[job](spark, data_dir, root)
    corrections = [(f"S{n}", day, 0.5) for n, day in enumerate(days[::10])]
    append_rows(
        data_dir, "company_stocks", price_rows(corrections, 10_000, "2024-05-01")
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: JOBS[job](spark, data_dir, root))
        < len(closes) / 4
    )
    assert_matches_sql(JOBS[job](spark, data_dir, root), data_dir, SQL_STATEMENTS[job])


@pytest.mark.parametrize(
    ("job", "first_scans", "later_scans"),
    [("stock_prices_upsert", 4, 2), ("report_refresh_by_load", 4, 3)],
)
def test_price_loads_avoid_redundant_scans(
    spark, tmp_path, root, job, first_scans, later_scans
):
    """Each run uses one scan to count raw rows per load and detect loads with appended rows."""

    def run_and_count_scans():
        return round(
            count_scanned_rows(spark, lambda: JOBS[job](spark, data_dir, root))
            / len(closes)
        )

    days = weekdays("2023-10-02", 120)
    closes = [
        (f"S{n}", day, n + i + 1) for n in range(50) for i, day in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, company_stocks=price_rows(closes, 1, "2024-04-01")
    )
    assert run_and_count_scans() == first_scans
    corrections = [(f"S{n}", day, 0.5) for n, day in enumerate(days[::10])]
    append_rows(
        data_dir, "company_stocks", price_rows(corrections, 10_000, "2024-05-01")
    )
    assert run_and_count_scans() == later_scans


@pytest.mark.parametrize("job", ["stock_prices_upsert", "report_refresh_by_load"])
def test_invalid_loads_null_keys_and_duplicates_do_not_affect_prices(
    spark, tmp_path, job
):
    # Synthetic invalid rows.
    invalid = [
        (None, JANUARY, 1),
        (" ", JANUARY, 1),
        ("MMM", None, 1),
        ("MMM", JANUARY, None),
    ]
    rows = [
        *price_rows(invalid, 100, "2024-01-15"),
        *itertools.chain(*PRICE_LOADS),
        *price_rows([*invalid, ("MMM", DECEMBER, 7)], 200, "2024-03-01"),
        *price_rows(invalid, 300, "2024-03-15"),
    ]
    baseline_dir = write_tables(tmp_path / "once", company_stocks=rows)
    duplicated_dir = write_tables(tmp_path / "twice", company_stocks=rows * 2)
    assert_matches_sql(
        JOBS[job](spark, duplicated_dir), baseline_dir, SQL_STATEMENTS[job]
    )


def test_long_backlog_is_merged_and_published_one_load_at_a_time(spark, tmp_path, root):
    batches = [
        price_rows([("AAA", JANUARY, n)], n, f"2024-02-{n:02}")
        for n in range(17, 0, -1)
    ]
    raw_df = read_table(
        spark, write_tables(tmp_path, company_stocks=sum(batches, [])), "company_stocks"
    )
    target, merged_ids = TableSet(spark, root), []
    backlog = PendingLoads(raw_df, lambda df: df, target, Scratch(spark))
    backlog.apply(
        lambda load_df, draft: merged_ids.append(
            [row.row_id for row in load_df.collect()]
        )
    )
    assert merged_ids == [[n] for n in range(1, 18)]
    assert target.version == 17


def test_jobs_can_read_bars_from_price_store(spark, tmp_path, root, empty_dir):
    days = weekdays("2024-01-01", 23)
    rows = price_rows(
        (("AAA", day, n + 1) for n, day in enumerate(days)), 1, "2024-02-01"
    )
    rows += price_rows([("AAA", days[-1], 2)], 99, "2024-03-01")
    data_dir = write_tables(tmp_path, company_stocks=rows)
    store_backed_dir = DataDir(empty_dir, root)
    with pytest.raises(FileNotFoundError):
        JOBS["company_value_year"](spark, store_backed_dir)
    incremental.stock_prices_upsert(spark, data_dir, root)
    for name in (
        "company_value_year",
        "top_five_stocks_latest_year",
        "price_bar_anomalies",
    ):
        assert_matches_sql(
            JOBS[name](spark, store_backed_dir), data_dir, SQL_STATEMENTS[name]
        )


def test_esg_history_handles_new_repeated_backdated_and_appended_loads(
    spark, tmp_path, root
):
    data_dir = write_tables(tmp_path)
    partition_dirs_2021 = []
    batches = [
        ("AAA", {2020: "20", 2021: "21", 2023: "21"}),
        ("AAA", {2024: "25"}),
        ("AAA", {}),
        ("AAA", {2022: "30"}),
        ("BBB", {2024: "9"}),
    ]
    for symbol, scores in batches:
        company = {"symbol": symbol, "sector": "x", "industry": "y"}
        rows = [
            {
                "row_id": year,
                "total_esg_risk_score": score,
                "loaded_at": utc_timestamp(f"{year}-06-01"),
            }
            for year, score in scores.items()
        ]
        append_rows(data_dir, "company_risk_analysis", [company | row for row in rows])
        history_df = incremental.esg_score_history(spark, data_dir, root)
        assert_matches_sql(history_df, data_dir, SQL_STATEMENTS["esg_score_history"])
        tables = TableSet(spark, f"{root}/silver/esg_history")
        partition_dirs_2021.append(
            tables.locations(incremental.ESG_HISTORY_TABLE, [2021])
        )
    expected_versions = [*enumerate([20.0, 21.0, 30.0, 21.0, 25.0], 1), (1, 9.0)]
    assert_rows(history_df.select("version_no", "esg_risk_score"), expected_versions)
    assert partition_dirs_2021[0] == partition_dirs_2021[1] != []


def test_change_log_records_restated_values_and_ranks_but_skips_unchanged_rows(
    spark, tmp_path, root
):
    year_end = "2024-12-30"
    closes = [(s, JANUARY, 8) for s in "ABCDEF"] + [(s, year_end, 10) for s in "ABCDEF"]
    rows = price_rows(closes, 1, "2025-01-01")
    rows += price_rows([("A", year_end, 10), ("E", year_end, 9)], 20, "2025-02-01")
    change_log_df = refresh.report_refresh_by_load(
        spark, write_tables(tmp_path, company_stocks=rows), root
    )
    assert_rows(
        change_log_df.drop("loaded_at", "year", "days", "year_high", "year_low"),
        [
            *(
                (s, "added", 25.0, rank, None, None)
                for rank, s in enumerate("ABCDE", 1)
            ),
            ("F", "added", 25.0, None, None, None),
            ("E", "restated", 12.5, None, 25.0, 5),
            ("F", "restated", 25.0, 5, 25.0, None),
        ],
    )
    ranking_df = TableSet(spark, f"{root}/report/by_load").read(refresh.RANKING)
    assert_rows(ranking_df.select("rank_no", "symbol"), list(enumerate("ABCDF", 1)))


@pytest.mark.usefixtures("as_if_large")
def test_large_loads_rewrite_only_affected_years_of_bucketed_report(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(incremental, "ROWS_PER_SYMBOL_BUCKET", 5)
    monkeypatch.setattr(refresh, "MAX_BROADCAST_KEYS", 1)
    data_dir = write_tables(tmp_path)
    partition_dirs_2023 = []
    batches = [
        price_rows(
            [(s, day, 8) for s in "ABCDEF" for day in (DECEMBER, JANUARY)],
            1,
            "2024-02-01",
        ),
        price_rows([("F", "2024-01-03", 9), ("A", "2024-01-03", 7)], 20, "2024-03-01"),
    ]
    for rows in batches:
        append_rows(data_dir, "company_stocks", rows)
        change_log_df = refresh.report_refresh_by_load(spark, data_dir, root)
        tables = TableSet(spark, f"{root}/report/by_load")
        partition_dirs_2023.append(tables.locations(refresh.YEARS, [2023]))
    assert_matches_sql(
        change_log_df, data_dir, SQL_STATEMENTS["report_refresh_by_load"]
    )
    assert partition_dirs_2023[0] == partition_dirs_2023[1] != []
