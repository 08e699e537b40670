"""Test loading a SQL database, using Derby embedded in the Spark process."""

import pytest
from tickerloom.plans.warehouse.sql_database import warehouse_database_load


def test_empty_warehouse_loads_no_rows(spark, empty_dir):
    assert warehouse_database_load(spark, empty_dir).isEmpty()
