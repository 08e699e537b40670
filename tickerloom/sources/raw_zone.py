"""Raw zone storage: exact copies of delivered files under their original names.

Spark's writers generate their own file names and its readers skip names such as ``_2024.csv``, so
tasks read and write these files directly through Arrow's file systems.
"""

import hashlib
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INCOMING_DIR = "_incoming"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File contents are returned to Spark in batches of about this size.
_BATCH_BYTES = 32 << 20
_TASK_BYTES = 128 << 20


def open_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, _, location = root_uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_file_atomically(
    filesystem: fs.FileSystem, root: str, path: str, content: bytes
) -> bytes:
    """Write a file atomically, verify it and return the bytes read back."""
    # The staging path is deterministic, so a retry overwrites and moves any partial file left by a
    # failed task or an interrupted run, leaving no orphaned files.
    staging_path = f"{root}/{_INCOMING_DIR}/{hashlib.sha256(path.encode()).hexdigest()}"
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(staging_path, f"{root}/{path}")
    written_bytes = _read_bytes(filesystem, f"{root}/{path}")
    if written_bytes != content:
        raise OSError(f"{path} differs from what was delivered")
    return written_bytes


def write_files(files: DataFrame, root_uri: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under the root.

    The result replaces ``content`` with the ``size_bytes`` and ``sha256`` of the written file. The
    files are written each time the result is evaluated; the writes are idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(root_uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            for folder in {_INCOMING_DIR, *map(posixpath.dirname, paths)}:
                filesystem.create_dir(f"{root}/{folder}")
            sizes, checksums = [], []
            for path, content in zip(paths, batch["content"]):
                written_bytes = _write_file_atomically(
                    filesystem, root, path, content.as_buffer().to_pybytes()
                )
                sizes.append(len(written_bytes))
                checksums.append(hashlib.sha256(written_bytes).hexdigest())
            yield (
                batch.drop_columns("content")
                .append_column("size_bytes", pa.array(sizes, pa.int64()))
                .append_column("sha256", pa.array(checksums, pa.string()))
            )

    passthrough_ddl = files.drop("content").schema.toDDL()
    return files.mapInArrow(
        write_batches, f"{passthrough_ddl}, size_bytes BIGINT, sha256 STRING"
    )


def read_files(manifest: DataFrame, root_uri: str) -> DataFrame:
    """Read a manifest's files as ``file_id`` and ``content``, verifying checksums where present."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(root_uri)
        files, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            content = _read_bytes(filesystem, f"{root}/{entry['path']}")
            if entry["sha256"] not in (None, hashlib.sha256(content).hexdigest()):
                raise OSError(f"{entry['path']} has changed since it was landed")
            files.append({"file_id": entry["file_id"], "content": content.decode()})
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    # Derive the task count from the total file size, since the manifest itself is tiny.
    total_bytes = manifest.agg(F.sum("size_bytes")).first()[0] or 0
    num_tasks = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _TASK_BYTES,
    )
    entries = manifest.select("file_id", "path", "sha256").repartition(
        num_tasks, "file_id"
    )
    return entries.mapInArrow(read_batches, "file_id BIGINT, content STRING")
