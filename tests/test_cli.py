"""End-to-end CLI tests, from CSV ingestion to report output."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, raw_rows
from tickerloom.catalog import JOBS
from tickerloom.cli import main
from tickerloom.sources.published import TableSet


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerloom.cli.build_session", lambda master: spark)
    return lambda *args: main([*map(str, args), "--data", str(tmp_path / "raw")])


def test_every_job_is_listed(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}(" in listing for name in JOBS)


def test_tables_command_separates_current_and_unused_locations(
    spark, command, root, capsys
):
    locations = []
    for _ in range(2):
        with TableSet(spark, root).update() as transaction:
            transaction.replace("numbers", spark.range(1))
        locations.append(transaction.locations("numbers"))
    main(["tables", root])
    listing = json.loads(capsys.readouterr().out)
    assert listing == {"tables": {"numbers": locations[1]}, "unused": locations[0]}


def test_later_import_overrides_earlier_records(command, tmp_path):
    first = tmp_path / "first.csv"
    second = tmp_path / "second.csv"
    first.write_text(
        "\ufeffDate,Symbol,Adj Close\n2024-01-02,AAA,10\n2024-06-03,AAA,11\n"
    )
    second.write_text(
        "symbol,unused,Adj-Close,date\naaa,x,12,06/03/2024\naaa,x,15,06/03/2024\n"
    )
    command("import", "company_stocks", first)
    command("import", "company_stocks", second)
    command("run", "top_five_stocks_latest_year", "--save", tmp_path / "best")
    assert_rows(pq.read_table(tmp_path / "best"), [(1, 2024, "AAA", 50.0)])


def test_wide_history_is_imported_as_json(command, tmp_path):
    (tmp_path / "wide.csv").write_text("Date,AAA,B.B\n2024-01-02,1//2//3//4,\n")
    command("import", "company_historical_stocks", tmp_path / "wide.csv")
    (row,) = raw_rows(tmp_path / "raw", "company_historical_stocks")
    assert json.loads(row["data"]) == {
        "Date": "2024-01-02",
        "AAA": "1//2//3//4",
        "B.B": None,
    }


def test_import_preserves_multiline_descriptions(command, tmp_path):
    (tmp_path / "firms.csv").write_text(
        'Company Ticker,Description\nAAA,"a ""b""\nc\\d"\nBBB,\n'
    )
    command("import", "company_info", tmp_path / "firms.csv")
    rows = raw_rows(tmp_path / "raw", "company_info")
    assert [(row["id"], row["description"]) for row in rows] == [
        (1, 'a "b"\nc\\d'),
        (2, None),
    ]


def test_received_files_land_byte_for_byte(command, tmp_path, capsys):
    content = "\ufeffDate,A&Z 500\r\n2024-01-02,5\r\n".encode()
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "año 1.csv").write_bytes(content)
    command("receive", "index", tmp_path / "inbox", "--dataset", "some/one")
    command("run", "land_source_files", "--output", tmp_path / "lake")
    assert (tmp_path / "lake/datasets/some_one/año 1.csv").read_bytes() == content
    assert "año 1.csv" in capsys.readouterr().out


def test_import_preserves_source_ids_and_rejects_file_with_no_matching_headers(
    command, tmp_path
):
    (tmp_path / "firms.csv").write_text("ID,Company Ticker\n70,AAA\n")
    command("import", "company_info", tmp_path / "firms.csv")
    assert [row["id"] for row in raw_rows(tmp_path / "raw", "company_info")] == [70]
    with pytest.raises(ValueError, match="None of the headers"):
        command("import", "company_stocks", tmp_path / "firms.csv")


def test_computes_price_trend_from_downloads_and_index_members(command, tmp_path):
    (tmp_path / "members.csv").write_text("Symbol\nAAA\n")
    (tmp_path / "wide.csv").write_text(
        "Price,Close\nTicker,AAA\n2024-01-02,8\n2024-01-03,10\n"
    )
    command("import", "index_members", tmp_path / "members.csv")
    command("receive", "download", tmp_path / "wide.csv", "--dataset", "some/feed")
    command("import-downloads")
    command("run", "price_trend", "--save", tmp_path / "trends")
    assert_rows(
        pq.read_table(tmp_path / "trends"), [("AAA", 2, 8.0, 10.0, 25.0, "ALCISTA")]
    )


def test_receive_includes_hidden_files_and_empty_redelivery_overwrites(
    command, tmp_path
):
    inbox = tmp_path / "in box"
    inbox.mkdir()
    for name in ("a.csv", "_2024.csv", ".hidden"):
        (inbox / name).write_text("Date\n")
    command("receive", "index", inbox, "--dataset", "x/y")
    (inbox / "a.csv").write_text("")
    command("receive", "index", inbox / "a.*", "--dataset", "x/y")
    command("run", "land_source_files", "--output", tmp_path / "lake")
    landed_files = {
        path.name: path.read_text()
        for path in (tmp_path / "lake/datasets/x_y").iterdir()
    }
    assert landed_files == {"a.csv": "", "_2024.csv": "Date\n", ".hidden": "Date\n"}


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        ("company_stocks", ["adj_close", "close"]),
        ("company_reviews", ["rating", "name"]),
    ],
)
def test_import_quarantines_records_with_too_many_fields(
    command, tmp_path, table, columns
):
    records = ['"1,204.50",2', "1,204.50,1204.50", "3", "4,5,"]
    (tmp_path / "rows.csv").write_text("\n".join([",".join(columns), *records, ""]))
    command("import", table, tmp_path / "rows.csv")
    loaded = [
        [row[name] for name in columns] for row in raw_rows(tmp_path / "raw", table)
    ]
    assert loaded == [["1,204.50", "2"], ["3", None]]
    quarantined = raw_rows(tmp_path / "raw", f"{table}_set_aside")
    assert [row["record"].strip() for row in quarantined] == records[1::2]
