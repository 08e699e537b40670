"""Test helpers for writing small raw tables and comparing results."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.plans.analysis import analysis_sql
from tickerloom.plans.quality import quality_sql
from tickerloom.plans.report import report_sql
from tickerloom.plans.warehouse import warehouse_sql
from tickerloom.sources.tables import SCHEMAS
from tickerloom.streaming import streaming_sql

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (analysis_sql, quality_sql, report_sql, streaming_sql, warehouse_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def weekdays(start_date, count):
    days = (date.fromisoformat(start_date) + timedelta(n) for n in range(count * 2 + 2))
    return [day for day in days if day.weekday() < 5][:count]


def append_rows(data_dir, table, rows):
    """Append rows to a raw table as one Parquet file. Missing columns are null."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    # Stage and rename so that a running stream never reads a partially written file.
    pq.write_table(arrow_table, path / "_staged")
    (path / "_staged").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_tables(data_dir, **rows):
    """Write all raw tables, empty unless rows are given, and return their directory."""
    for table in SCHEMAS:
        append_rows(data_dir, table, rows.get(table, []))
    return str(data_dir)


def raw_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def price_rows(closes, first_id=1, loaded_at="2025-01-01"):
    """Build raw price rows from (symbol, date, adjusted close) tuples."""
    return [
        {
            "row_id": row_id,
            "symbol": symbol,
            "date": str(day),
            "adj_close": str(close),
            "close": str(close),
            "loaded_at": utc_timestamp(loaded_at),
        }
        for row_id, (symbol, day, close) in enumerate(closes, first_id)
    ]


def run_sql(data_dir, statement, tables=SCHEMAS):
    """Run a DuckDB statement over the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(statement))


def get_physical_plan(rows):
    """Return the physical plan as text. After execution, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _collect_stage_metrics(spark, action):
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark, action):
    """Count the shuffle records written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action):
    """Count the rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _to_arrow_table(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_tuples(result):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow_table(result).columns))
    )


def _sort_key(row):
    def to_canonical_repr(value):
        return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)

    exact_values = [
        to_canonical_repr(value) for value in row if not isinstance(value, float | None)
    ]
    return exact_values, [
        (value is None, value or 0) for value in row if isinstance(value, float | None)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, datetime) and isinstance(right, datetime):
        return left.astimezone(UTC) == right.astimezone(UTC)
    return left == right


def assert_rows(result, expected):
    """Assert that the result equals the expected tuples, in any order and within float tolerance."""
    actual = sorted(collect_tuples(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(result, data_dir, statement, tables=SCHEMAS):
    """Assert that the result matches the DuckDB statement's column names, types and rows."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = _to_arrow_table(result)
    expected = run_sql(data_dir, statement, tables)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows(actual, collect_tuples(expected))
