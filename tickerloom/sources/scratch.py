"""Intermediate tables, stored in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.folders import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_APPLICATION_SCRATCH = f"tickerloom/scratch-{uuid4().hex}"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_session(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_root: str | None) -> str:
    """Return a job's output URI, defaulting to a new folder on shared storage for trial runs."""
    if output_root is None:
        output_root = f"{get_shared_folder(spark)}/tickerloom/run-{uuid4().hex}"
        log.info("No output root was given; this trial run writes to %s", output_root)
    return Folder(spark, output_root).uri


class Scratch:
    """A temporary folder for intermediate tables.

    It is removed at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_shared_folder(spark))
        self._shared.create_until_exit(_APPLICATION_SCRATCH)
        self._name = f"{_APPLICATION_SCRATCH}/{uuid4().hex}"

    def table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        path = self._shared / f"{self._name}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._shared.remove(self._name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that several steps can reuse it without recomputation.

    Uses Parquet rather than a checkpoint, so each step benefits from column pruning and the
    planner has accurate size statistics when deciding whether to broadcast.
    """
    return Scratch(df.sparkSession).table(df)
