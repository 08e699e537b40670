"""Pure Python reference parsers, for tests that compute expected results row by row."""

import csv
import io
import math
import re
from datetime import UTC, datetime

from tests.support import raw_rows


def clean_text(value):
    value = (value or "").strip()
    return None if value.lower() in ("", "nan", "none") else value


def ticker(value):
    return clean_text(value) and clean_text(value).upper()


def number(value):
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", clean_text(value) or "", re.ASCII
    ):
        return None
    return float(value) if math.isfinite(float(value)) else None


def day(value):
    value = re.sub(r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\1-\2", clean_text(value) or "")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?)?", value
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).date()


def read_current_files(data_dir, kind):
    """Map file ID to CSV records (header first) for the latest version of each file of a kind."""
    deliveries = sorted(
        raw_rows(data_dir, "source_files"), key=lambda row: row["file_id"]
    )
    latest_by_file = {(row["dataset"], row["file_name"]): row for row in deliveries}
    files = {}
    for row in latest_by_file.values():
        lines = io.StringIO(row["content"].removeprefix("\ufeff"), newline="")
        if row["kind"] == kind:
            files[row["file_id"]] = [
                record for record in csv.reader(lines) if record
            ] or [[]]
    return files


def record_to_dict(names, record):
    """Map column names to field values, using the first occurrence of a duplicate name."""
    fields = [field or None for field in record] + [None] * len(names)
    return {name: fields[names.index(name)] for name in names}


def normalize_column_name(header, kind):
    if kind == "historical":
        return header
    if kind != "index":
        return re.sub("[ -]", "_", header.lower()).replace(".", "")
    if header in ("A&Z 500", "A&Z500"):
        return "index_value"
    return re.sub("[ .-]", "_", header.lower()).replace("&", "")


def read_valid_records(data_dir, kind):
    """Return (file ID, field dict) for each well-formed record of a kind, in ingestion order."""
    return [
        (
            file_id,
            record_to_dict(
                [normalize_column_name(name, kind) for name in header], record
            ),
        )
        for file_id, (header, *records) in sorted(
            read_current_files(data_dir, kind).items()
        )
        for record in records
        if len(record) <= len(header)
    ]


def read_price_records(data_dir):
    """Return the file ID, symbol, date and six numeric fields of each valid price record."""
    fields = ("adj_close", "close", "high", "low", "open", "volume")
    rows = [
        (
            file_id,
            ticker(r.get("symbol")),
            day(r.get("date")),
            *(number(r.get(f)) for f in fields),
        )
        for file_id, r in read_valid_records(data_dir, "stocks")
    ]
    return [row for row in rows if None not in row[:4]]


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
