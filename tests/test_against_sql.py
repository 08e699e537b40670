"""Test that every job with a DuckDB reference query returns the same schema and rows."""

import re

import pytest

from tests.support import SQL_STATEMENTS, assert_matches_sql, get_physical_plan
from tickerloom.catalog import JOBS

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if name in SQL_STATEMENTS]
)

# Matches cross joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


def test_matches_sql_on_edge_case_tables_with_scalable_plan(
    spark, name, awkward_dir, written_plans
):
    result = JOBS[name](spark, awkward_dir).drop("advice")
    assert not re.findall(
        UNSCALABLE_PLAN_PATTERN, "\n".join([*written_plans, get_physical_plan(result)])
    )
    rows = result.toArrow()
    assert len(rows) > 0
    assert_matches_sql(rows, awkward_dir, SQL_STATEMENTS[name])


def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_matches_sql(
        JOBS[name](spark, empty_dir).drop("advice"), empty_dir, SQL_STATEMENTS[name]
    )
