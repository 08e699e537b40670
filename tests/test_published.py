"""Tests for atomic multi-table publishing and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.support import assert_rows
from tickerloom.sources import published, scratch
from tickerloom.sources.published import TableSet


def test_failed_update_is_rolled_back(spark, root):
    tables = TableSet(spark, root)
    with tables.update() as txn:
        txn.replace("numbers", spark.range(2))
    files_before = set(Path(root).rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), tables.update() as txn:
        txn.replace("numbers", spark.range(5))
        assert TableSet(spark, root).read("numbers").count() == 2
        raise ZeroDivisionError
    assert TableSet(spark, root).read("numbers").count() == 2
    assert set(Path(root).rglob("*.parquet")) == files_before


def test_second_concurrent_writer_fails_to_commit(spark, root):
    first_writer = TableSet(spark, root)
    second_writer = TableSet(spark, root)
    with first_writer.update() as txn:
        txn.notes["writer"] = "first"
    with pytest.raises(FileExistsError), second_writer.update() as txn:
        txn.notes["writer"] = "second"
    assert TableSet(spark, root).notes == {"writer": "first"}


def test_merge_rewrites_only_affected_partitions(spark, root):
    tables = TableSet(spark, root)
    partition_expr = floor(col("id") / 10)
    with tables.update() as txn:
        txn.append("numbers", spark.range(-10, 15), partition_expr)
    unaffected_paths = tables.locations("numbers", [-1, 0])
    with tables.update() as txn:
        txn.merge(
            "numbers", spark.range(12, 22), partition_expr, lambda df: df.distinct()
        )
    assert len(unaffected_paths) == 2
    assert tables.locations("numbers", [-1, 0]) == unaffected_paths
    assert_rows(tables.read("numbers"), list(zip(range(-10, 22))))


def upsert_highest(tables, rows):
    """Upsert (id, value) rows into partitions of ten ids, keeping the maximum value per id."""

    def get_max_per_id(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    updates_df = tables.spark.createDataFrame(rows, "id BIGINT, value BIGINT")
    with tables.update() as txn:
        txn.upsert("values", updates_df, ["id"], floor(col("id") / 10), get_max_per_id)


def test_upsert_loses_no_rows_when_keys_exceed_broadcast_limit(
    spark, root, monkeypatch
):
    monkeypatch.setattr(published, "MAX_BROADCAST_KEYS", 3)
    tables = TableSet(spark, root)
    initial_values = dict.fromkeys(range(-10, 40, 2), 5)
    upsert_highest(tables, list(initial_values.items()))
    unaffected_paths = tables.locations("values", [3])
    expected_updates = {
        -10: 6,
        -9: 1,
        2: 7,
        10: 8,
        11: 8,
        20: 9,
        21: 9,
        22: 9,
        23: 9,
        55: 1,
    }
    upsert_highest(tables, [*expected_updates.items(), (2, 6), (4, 1), (24, 1)])
    assert_rows(tables.read("values"), (initial_values | expected_updates).items())
    assert tables.locations("values", [3]) == unaffected_paths


def test_patch_preserves_previous_version_and_leaves_no_orphan_files(spark, root):
    tables = TableSet(spark, root)
    upsert_highest(tables, [(1, 5), (2, 5), (11, 5)])
    previous_df = tables.read("values")
    upsert_highest(tables, [(1, 6), (1, 6), (3, 1), (11, 4)])
    assert_rows(previous_df, [(1, 5), (2, 5), (11, 5)])
    assert_rows(tables.read("values"), [(1, 6), (2, 5), (3, 1), (11, 5)])
    referenced_files = {*previous_df.inputFiles(), *tables.read("values").inputFiles()}
    assert len(list(Path(root).rglob("*.parquet"))) == len(referenced_files)


def test_partition_over_patch_limit_is_compacted_to_one_file(spark, root, monkeypatch):
    monkeypatch.setattr(published, "MAX_PATCHES", 2)
    tables = TableSet(spark, root)
    for row_id in range(4):
        upsert_highest(tables, [(row_id, 1)])
    assert len(tables.read("values").inputFiles()) == 1
    assert_rows(tables.read("values"), [(row_id, 1) for row_id in range(4)])


def test_many_small_appends_are_compacted(spark, root, monkeypatch):
    monkeypatch.setattr(published, "MAX_PARTITION_FOLDERS", 2)
    tables = TableSet(spark, root)
    for row_id in range(4):
        with tables.update() as txn:
            txn.append("numbers", spark.range(row_id, row_id + 1))
        assert len(tables.locations("numbers")) <= 2
    assert_rows(tables.read("numbers"), list(zip(range(4))))


def test_writer_deletes_only_its_own_expired_folders(spark, root, monkeypatch):
    fake_clock = SimpleNamespace(
        monotonic=iter([0, 1, 2, published.RETENTION_SECONDS + 2]).__next__
    )
    with TableSet(spark, root).update() as txn:
        txn.replace("numbers", spark.range(1))
    second_writer = TableSet(spark, root)
    monkeypatch.setattr(published, "time", fake_clock)
    for _ in range(4):
        with second_writer.update() as txn:
            txn.replace("numbers", spark.range(1))
    versions = sorted(
        path.name.split("-")[0] for path in (Path(root) / "numbers").iterdir()
    )
    assert versions == ["v1", "v3", "v4", "v5"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.Scratch(spark) as scratch_dir:
        path = Path(
            scratch_dir.table(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.exists()
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()
