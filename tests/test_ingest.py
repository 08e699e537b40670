"""Tests for file landing and bronze ingestion, using Python's CSV reader as the reference."""

import hashlib
import json
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests import plain
from tests.awkward_tables import make_source_file_rows
from tests.support import assert_rows, raw_rows, collect_tuples, write_tables
from tickerloom.plans.ingest import bronze, landing, reshaping
from tickerloom.plans.ingest.deliveries import RAW_TABLES
from tickerloom.sources import csv_files, raw_zone
from tickerloom.sources.published import TableSet
from tickerloom.sources.tables import read_table
from tickerloom.steps import StepsFailedError

FLAT_LOADS = {
    "companies": bronze.bronze_load_company_info,
    "index": bronze.bronze_load_index,
    "stocks": bronze.bronze_load_stocks,
    "reviews": bronze.bronze_load_reviews,
    "risk": bronze.bronze_load_risk,
}


def read_file_tree(root):
    paths = (Path(root) / "datasets").rglob("*")
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in paths
        if path.is_file()
    }


def test_landing_preserves_content_and_is_idempotent(spark, data_dir, root):
    source_files = sorted(
        raw_rows(data_dir, "source_files"), key=lambda row: row["file_id"]
    )
    contents = {
        f"datasets/{row['dataset'].replace('/', '_')}/{row['file_name']}": row[
            "content"
        ].encode()
        for row in source_files
    }
    manifest = [
        (path, *path.split("/")[1:], len(content), hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    ]
    for _ in range(2):
        assert_rows(landing.land_source_files(spark, data_dir, root), manifest)
        assert read_file_tree(root) == contents


@pytest.mark.parametrize(
    ("dataset", "name"), [("a/b", "../x.csv"), ("..", "x.csv"), ("a", "/x")]
)
def test_landing_rejects_path_traversal(spark, tmp_path, root, dataset, name):
    data_dir = write_tables(
        tmp_path, source_files=make_source_file_rows([(dataset, name, "stocks", "x")])
    )
    with pytest.raises(Exception, match="Unsafe"):
        landing.land_source_files(spark, data_dir, root)
    assert not list(Path(root).rglob("x*"))


def test_landing_recovers_from_task_failure_after_write(spark, awkward_dir, root):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    files_df = read_table(spark, awkward_dir, "source_files").selectExpr(
        "concat('datasets/', file_id) AS path", "content"
    )
    landed_df = raw_zone.write_files(files_df, f"file:{root}")
    manifest = collect_tuples(
        landed_df.mapInArrow(fail_first_attempt, landed_df.schema).select(
            "path", "size_bytes"
        )
    )
    assert sorted(manifest) == sorted(
        (path, len(data)) for path, data in read_file_tree(root).items()
    )
    assert sum(path.is_file() for path in Path(root).rglob("*")) == files_df.count()


def test_landing_rerun_cleans_up_staged_files_from_failed_run(spark, tmp_path, root):
    files = make_source_file_rows([("a/b", "x.csv", "stocks", "whole")])
    data_dir = write_tables(tmp_path, source_files=files)
    conflicting_dir = Path(root, "datasets/a_b/x.csv")
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(PythonException):
        landing.land_source_files(spark, data_dir, root)
    (staged_file,) = Path(root, "_incoming").iterdir()
    staged_file.write_text("who")
    conflicting_dir.rmdir()
    landing.land_source_files(spark, data_dir, root)
    assert read_file_tree(root) == {"datasets/a_b/x.csv": b"whole"}
    assert not list(staged_file.parent.iterdir())


def test_landing_allows_subdirectory_in_file_name(spark, tmp_path, root):
    files = make_source_file_rows([("a/b", "2025/..x.csv", "stocks", "x")])
    landing.land_source_files(spark, write_tables(tmp_path, source_files=files), root)
    assert read_file_tree(root) == {"datasets/a_b/2025/..x.csv": b"x"}


@pytest.mark.parametrize("kind", FLAT_LOADS)
def test_flat_load_keeps_all_valid_records(spark, data_dir, kind):
    loaded_df = FLAT_LOADS[kind](spark, data_dir)
    expected = [
        (file_id, *map(record.get, loaded_df.columns[1:]))
        for file_id, record in plain.read_valid_records(data_dir, kind)
    ]
    assert_rows(loaded_df, expected)


def test_historical_records_are_serialized_as_json(spark, data_dir):
    actual = collect_tuples(bronze.bronze_load_historical_json(spark, data_dir))
    assert Counter(
        (*row[:4], frozenset(json.loads(row[4]).items())) for row in actual
    ) == Counter(
        (
            file_id,
            r.get("Date"),
            len(r),
            sum(map(bool, r.values())),
            frozenset(r.items()),
        )
        for file_id, r in plain.read_valid_records(data_dir, "historical")
    )


def test_csv_parsing_matches_python_reader_on_fuzzed_input(spark, tmp_path):
    # Randomly generated file contents, including stray and unclosed quotes.
    rng = random.Random(11)
    tokens = [
        "a",
        "📈",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\u2028",
        "#",
        "\x00",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3_000)]
    files = [
        ("a/b", str(n), "companies", f"id,ceo,isin\n{body}")
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, source_files=make_source_file_rows(files))
    assert_rows(
        bronze.bronze_load_company_info(spark, data_dir).select(
            "file_id", "id", "ceo", "isin"
        ),
        [
            (file_id, *record.values())
            for file_id, record in plain.read_valid_records(data_dir, "companies")
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_file_is_split_across_tasks_and_preserves_order(
    spark, tmp_path, root, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", 10)
    content = "\n".join(["symbol", *map(str, range(1, 101))])
    data_dir = write_tables(
        tmp_path, source_files=make_source_file_rows([("a/b", "c", "stocks", content)])
    )
    assert len(bronze.bronze_load_stocks(spark, data_dir, root).inputFiles()) > 2
    loaded_df = TableSet(spark, f"{root}/bronze/company_stocks").read("company_stocks")
    assert_rows(
        loaded_df.select("line_no", "symbol"), [(n, str(n)) for n in range(1, 101)]
    )


def test_long_field_is_not_truncated(spark, tmp_path):
    description = 'a "quoted", line\n' * 30_000
    content = 'id,description\n1,"{}"\n2,short\n'.format(description.replace('"', '""'))
    files = make_source_file_rows([("a/b", "long.csv", "companies", content)])
    loaded_df = bronze.bronze_load_company_info(
        spark, write_tables(tmp_path, source_files=files)
    )
    assert_rows(
        loaded_df.select("id", "description"), [("1", description), ("2", "short")]
    )


def test_load_quarantines_rows_with_extra_fields_and_overwrites_previous_load(
    spark, awkward_dir, empty_dir, root
):
    def read_quarantine():
        tables = TableSet(spark, f"{root}/bronze/company_index")
        return tables.read(bronze.quarantine_table_name("index")).select(
            "line_no", "record"
        )

    bronze.bronze_load_index(spark, awkward_dir, root)
    assert_rows(read_quarantine(), [(2, "1,2,3,4,5")])
    assert bronze.bronze_load_index(spark, empty_dir, root).isEmpty()
    assert read_quarantine().isEmpty()


def load_counts(data_dir):
    counts = []
    for kind, table in RAW_TABLES.items():
        files, valid_count = plain.read_current_files(data_dir, kind), len(
            plain.read_valid_records(data_dir, kind)
        )
        counts.append(
            (
                table,
                len(files),
                valid_count,
                sum(len(f) - 1 for f in files.values()) - valid_count,
            )
        )
    return counts


def test_refresh_counts_reconcile_with_source(spark, data_dir):
    assert_rows(bronze.bronze_refresh_all(spark, data_dir), load_counts(data_dir))


def test_refresh_retries_load_once_before_failing(
    spark, awkward_dir, root, monkeypatch
):
    original_load = bronze.load_raw_table
    failures = [OSError("store unreachable")] * 3

    def flaky_load(files, kind, target):
        if kind == "risk" and failures:
            raise failures.pop()
        return original_load(files, kind, target)

    monkeypatch.setattr(bronze, "load_raw_table", flaky_load)
    with pytest.raises(StepsFailedError) as exc_info:
        bronze.bronze_refresh_all(spark, awkward_dir, root)
    assert list(exc_info.value.errors) == ["risk"]
    assert len(failures) == 1
    assert "company_stocks" in TableSet(spark, f"{root}/bronze/company_stocks")
    assert_rows(
        bronze.bronze_refresh_all(spark, awkward_dir, root), load_counts(awkward_dir)
    )


def test_raw_headers_are_counted_once_per_file(spark, data_dir):
    header_counts = Counter(
        (kind, name)
        for kind in FLAT_LOADS
        for header, *_ in plain.read_current_files(data_dir, kind).values()
        for name in set(header) - {""}
    )
    assert_rows(
        reshaping.header_normalization(spark, data_dir).select(
            "kind", "raw_header", "files"
        ),
        [(*key, file_count) for key, file_count in header_counts.items()],
    )


def test_headers_are_normalized_by_file_kind(spark, awkward_dir):
    assert {
        row[:4]
        for row in collect_tuples(reshaping.header_normalization(spark, awkward_dir))
    } >= {
        ("companies", "Company Ticker", "symbol", "company_ticker"),
        ("index", " Earnings", "_earnings", "earnings"),
        ("index", "A&Z 500", "index_value", "a&z_500"),
        ("risk", "ESG Risk Level", "esg_level", "esg_risk_level"),
        ("stocks", "Adj. Close", "adj_close", "adj._close"),
    }


def test_ids_are_generated_only_for_files_without_ids(spark, data_dir):
    records = plain.read_valid_records(data_dir, "companies")
    files_with_ids = {file_id for file_id, record in records if record.get("id")}
    row_counts, expected = Counter(), []
    for file_id, record in records:
        row_counts[file_id] += 1
        id_match = re.fullmatch(r"\s*[+-]?[0-9]+\s*", record.get("id") or "")
        company_id = (
            (id_match and int(id_match[0]))
            if file_id in files_with_ids
            else row_counts[file_id]
        )
        symbol = plain.ticker(record.get("company_ticker"))
        expected.append(
            (
                file_id,
                row_counts[file_id],
                company_id,
                file_id not in files_with_ids,
                symbol,
            )
        )
    assert_rows(reshaping.company_id_assignment(spark, data_dir), expected)


def test_wide_prices_unpivot_to_one_row_per_ticker_and_day(spark, data_dir):
    expected = []
    for file_id, (fields, *lines) in plain.read_current_files(
        data_dir, "download"
    ).items():
        tickers = [plain.ticker(name) for line in lines[:1] for name in line]
        for record in lines[1:]:
            cells, day = plain.record_to_dict(
                list(zip(fields, tickers)), record
            ), plain.day(record[0])
            for ticker in set(tickers) - {None}:
                ohlcv_columns = ("Open", "High", "Low", "Close", "Volume")
                prices = [
                    plain.number(cells.get((name, ticker))) for name in ohlcv_columns
                ]
                if day and len(record) <= len(fields) and set(prices) != {None}:
                    expected.append((file_id, day, ticker, *prices))
    assert_rows(reshaping.wide_prices_to_long(spark, data_dir), expected)
