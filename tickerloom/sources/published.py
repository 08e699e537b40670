"""Atomic commits across multiple Parquet tables.

Overwriting a folder deletes the old table before the new one is complete, and Spark has no
multi-table transactions. Each write therefore goes to a new folder, and a small manifest, written
last, lists the folders that make up each table::

    <path>/<table>/<write id>/[part=<n>/]*.parquet
    <path>/_versions/<version>.json

Readers use the latest manifest, so they never see the partial writes of an interrupted job.
"""

from __future__ import annotations

import copy
import json
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, struct, when
from pyspark.sql.types import StructType

from tickerloom.sources.folders import Folder

# How long a long-running writer retains its superseded folders, so that in-flight reads of an
# older version can finish.
RETENTION_SECONDS = 24 * 3_600
# Writes to at most this many partitions skip the rebalance shuffle.
FEW_PARTITIONS = 4
# Compact a partition once appends have spread it over more than this many folders.
MAX_PARTITION_FOLDERS = 32
# An upsert broadcasts at most this many changed keys at a time.
MAX_BROADCAST_KEYS = 1_000_000
# Each patch adds a small file to its partition, so after this many the partition is rebuilt.
MAX_PATCHES = 32

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_CONTESTED = "contested"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 64


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def collect_partitions(rows: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition values of the rows. Each maps to a folder of the table."""
    return [row[0] for row in rows.select(partition_expr).distinct().collect()]


def _plan_broadcast_batches(key_counts: Mapping[int, int]) -> list[list[int]]:
    """Group partitions into batches whose keys fit in a single broadcast."""
    batches, remaining_capacity = [], 0
    for part, count in sorted(key_counts.items()):
        if count > remaining_capacity:
            batches.append([])
            remaining_capacity = MAX_BROADCAST_KEYS
        batches[-1].append(part)
        remaining_capacity -= count
    return batches


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so tasks need not sort rows by partition."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


class Snapshot:
    """One version of a set of tables, with free-form metadata stored in ``notes``."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    @property
    def version(self) -> int:
        return self.manifest["version"]

    @property
    def notes(self) -> dict:
        return self.manifest["notes"]

    @property
    def table_names(self) -> list[str]:
        return list(self.manifest["schemas"])

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["schemas"]

    def locations(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data folders, optionally limited to the given partitions."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name} is published at {self.folder.uri}"
            )
        return [
            self.folder / location
            for location, partition in self.manifest["folders"][name].items()
            if partitions is None or partition in partitions
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._read(name, self.locations(name, partitions))

    def read_or_empty(
        self, name: str, like: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table if it exists, else return an empty DataFrame with the schema of ``like``."""
        return (
            self.read(name, partitions)
            if name in self
            else empty_table(self.spark, like.schema)
        )

    def _read(self, name: str, locations: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.manifest["schemas"][name])
        if not locations:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*locations)


class Draft(Snapshot):
    """The uncommitted next version of a set of tables. Its writes are visible only to itself.

    Partition values are computed from an integer column expression.
    """

    def __init__(self, base: Snapshot):
        manifest = {**copy.deepcopy(base.manifest), "version": base.version + 1}
        super().__init__(base.spark, base.folder, manifest)
        self.written: list[str] = []

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.drop(name)
        return self.append(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column | None = None,
        affected_parts: Collection[int] = (),
    ) -> DataFrame:
        """Append to a table and return the written rows. Pass ``affected_parts`` if known."""
        return self._read(name, self._add(name, rows, partition_expr, affected_parts))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        affected_parts: Collection[int],
    ) -> None:
        """Overwrite the affected partitions with the given rows."""
        self._drop_partitions(name, affected_parts)
        self._add(name, rows, partition_expr, affected_parts)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        affected_parts: Collection[int] | None = None,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the changes and the existing rows of their partitions.

        Other partitions are neither read nor written. Pass ``affected_parts`` if already known.
        """
        if name in self:
            affected_parts = (
                collect_partitions(changes, partition_expr)
                if affected_parts is None
                else affected_parts
            )
            changes = changes.unionByName(
                self.read(name, affected_parts), allowMissingColumns=True
            )
        self.replace_partitions(
            name, merge_fn(changes), partition_expr, affected_parts or ()
        )

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[int]:
        """Upsert like ``merge``, optimized for sparse changes to a large table with unique keys.

        Existing partitions are patched: the changed keys are broadcast, and unchanged rows are
        copied to new files in one pass without a shuffle or a sort. A partition is rebuilt if it is
        new, has too many changes to broadcast or has reached ``MAX_PATCHES``. The ``keys`` must be
        non-null and must determine a row's partition.

        Returns the partitions that contain the merged rows.
        """
        existing_parts = set(self.manifest["folders"].get(name, {}).values())
        change_counts = (
            dict(changes.groupBy(partition_expr).count().collect())
            if existing_parts
            else {}
        )
        patch_counts = self.manifest.setdefault("patches", {}).setdefault(name, {})
        if not existing_parts:
            patch_counts.clear()
        parts_to_patch = {
            part: change_counts[part]
            for part in existing_parts & change_counts.keys()
            if change_counts[part] <= MAX_BROADCAST_KEYS
            and patch_counts.get(str(part), 0) < MAX_PATCHES
        }
        for part in change_counts:
            patch_counts[str(part)] = (
                patch_counts.get(str(part), 0) + 1 if part in parts_to_patch else 0
            )

        parts_to_rebuild = [
            part for part in change_counts if part not in parts_to_patch
        ]
        candidates = changes.unionByName(
            self.read_or_empty(name, changes, parts_to_rebuild),
            allowMissingColumns=True,
        )
        self._drop_partitions(name, parts_to_rebuild)
        matched_locations = []
        for batch_parts in _plan_broadcast_batches(parts_to_patch):
            changed_keys = changes.filter(partition_expr.isin(batch_parts)).select(
                *keys
            )
            matched_locations += self._take_out(
                name, changed_keys, partition_expr, batch_parts
            )
        if matched_locations:
            matched_df = self._read(
                name, [self.folder / location for location in matched_locations]
            )
            candidates = candidates.unionByName(matched_df)
        affected_parts = self._rewrite(name, merge_fn(candidates), keys, partition_expr)
        for location in matched_locations:
            self.folder.remove(location)
        return affected_parts

    def route(
        self, rows: DataFrame, target_table: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, routing each row by ``target_table``."""
        locations = self._write_parts(
            next(iter(tables)), rows.withColumn(_PARTITION_COLUMN, target_table)
        )
        for name, columns in tables.items():
            self.drop(name)
            folders = {locations[name]: None} if name in locations else {}
            self._register(name, rows.select(*columns).schema, folders)

    def drop(self, name: str) -> None:
        """Remove a table from this version's manifest without deleting its files."""
        self.manifest["schemas"].pop(name, None)
        self.manifest["folders"].pop(name, None)

    def _drop_partitions(self, name: str, partitions: Collection[int]) -> None:
        folders = self.manifest["folders"]
        folders[name] = {
            k: v for k, v in folders.get(name, {}).items() if v not in partitions
        }

    def _take_out(
        self,
        name: str,
        changed_keys: DataFrame,
        partition_expr: Column,
        parts_to_patch: Collection[int],
    ) -> list[str]:
        """Move rows with a changed key out of the partitions and return their staging locations."""
        existing_df = self.read(name, parts_to_patch)
        is_changed = struct(*changed_keys.columns).isin(broadcast(changed_keys))
        output_part = when(is_changed, _CONTESTED).otherwise(
            partition_expr.cast("string")
        )
        with _unsorted_writes(self.spark):
            locations = self._write_parts(
                name, existing_df.withColumn(_PARTITION_COLUMN, output_part), "zstd"
            )
        matched_locations = (
            [locations.pop(_CONTESTED)] if _CONTESTED in locations else []
        )
        self._drop_partitions(name, parts_to_patch)
        self._register(
            name,
            existing_df.schema,
            {path: int(part) for part, path in locations.items()},
        )
        return matched_locations

    def _rewrite(
        self, name: str, merged: DataFrame, keys: Sequence[str], partition_expr: Column
    ) -> list[int]:
        """Write key-sorted, zstd-compressed files to minimize the data that later patches copy."""
        sorted_df = (
            merged.withColumn(_PARTITION_COLUMN, partition_expr)
            .hint("rebalance", _PARTITION_COLUMN)
            .sortWithinPartitions(_PARTITION_COLUMN, *keys)
        )
        locations = self._write_parts(name, sorted_df, "zstd")
        self._register(
            name, merged.schema, {path: int(part) for part, path in locations.items()}
        )
        return [int(part) for part in locations]

    def _add(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column | None,
        affected_parts: Collection[int],
    ) -> list[str]:
        if partition_expr is None:
            new_folders = {self._write(name, rows): None}
        else:
            partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_expr)
            if not affected_parts or len(affected_parts) > FEW_PARTITIONS:
                # Rebalance for even file sizes: coalesce small partitions and split skewed ones.
                partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            new_folders = {
                path: int(part)
                for part, path in self._write_parts(name, partitioned_df).items()
            }
        self._register(name, rows.schema, new_folders)
        folder_counts = Counter(self.manifest["folders"][name].values())
        if parts_to_compact := [
            part for part, n in folder_counts.items() if n > MAX_PARTITION_FOLDERS
        ]:
            self.replace_partitions(
                name,
                self.read(name, parts_to_compact),
                partition_expr,
                parts_to_compact,
            )
        return [self.folder / location for location in new_folders]

    def _register(
        self, name: str, schema: StructType, folders: dict[str, int | None]
    ) -> None:
        self.manifest["schemas"][name] = schema.jsonValue()
        self.manifest["folders"].setdefault(name, {}).update(folders)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        codec: str | None = None,
    ) -> str:
        location = f"{name}/v{self.version}-{uuid4().hex[:12]}"
        self.written.append(location)
        rows.write.parquet(
            self.folder / location, partitionBy=partition_by, compression=codec
        )
        return location

    def _write_parts(
        self, name: str, rows: DataFrame, codec: str | None = None
    ) -> dict[str, str]:
        location = self._write(name, rows, _PARTITION_COLUMN, codec)
        part_dirs = [
            entry
            for entry in self.folder.names(location)
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {entry.partition("=")[2]: f"{location}/{entry}" for entry in part_dirs}


class TableSet(Snapshot):
    """The latest committed version of the tables at a path. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        manifest = {"version": 0, "notes": {}, "schemas": {}, "folders": {}}
        if versions := [
            name for name in folder.names(_VERSIONS_DIR) if name.endswith(".json")
        ]:
            manifest = json.loads(folder.read_text(f"{_VERSIONS_DIR}/{versions[-1]}"))
        super().__init__(spark, folder, manifest)
        self._own_writes: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit its writes atomically, or roll them back if the block raises."""
        draft = Draft(self)
        try:
            yield draft
        except Exception:
            for location in draft.written:
                self.folder.remove(location)
            raise
        self.folder.create_text(
            f"{_VERSIONS_DIR}/{draft.version:010d}.json",
            json.dumps(draft.manifest),
            staged_as=f"{_VERSIONS_DIR}/{uuid4().hex}.staged",
        )
        self.manifest = draft.manifest
        self._own_writes.update(draft.written)
        self._remove_own_expired_writes()

    def unused_folders(self) -> list[str]:
        """List folders this version does not reference. Those from earlier runs never expire."""
        all_writes = {
            f"{t}/{write_id}"
            for t in self.table_names
            for write_id in self.folder.names(t)
        }
        return [
            self.folder / location
            for location in sorted(all_writes - self._writes_in_use())
        ]

    def _writes_in_use(self) -> set[str]:
        tables = self.manifest["folders"].values()
        return {
            location.partition(f"/{_PARTITION_COLUMN}=")[0]
            for table in tables
            for location in table
        }

    def _remove_own_expired_writes(self) -> None:
        now = time.monotonic()
        for location in self._own_writes - self._writes_in_use():
            if now - self._replaced_at.setdefault(location, now) > RETENTION_SECONDS:
                self.folder.remove(location)
                self._own_writes.remove(location)
                del self._replaced_at[location]
