"""Helpers for merging streaming micro-batches into stored tables.

Late rows must never be dropped, so a watermark cannot be used to evict state from Spark's state
store. State is kept in the tables instead, partitioned by time or key, and each batch reads and
rewrites only the affected partitions. A job's tables are committed atomically and batches are
idempotent, so a replay after a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_date

from tickerloom.sources.published import (
    Draft,
    TableSet,
    empty_table,
    collect_partitions,
)
from tickerloom.sources.scratch import resolve_output_folder
from tickerloom.sources.stored import key_bucket
from tickerloom.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and partitioning options for a streaming job.

    By default a job processes all available data and stops; the next run resumes from the
    checkpoint. With ``interval_seconds`` it keeps running and polls for new files at that interval.

    ``partition_days`` and ``key_buckets`` (for tables bucketed by ticker or by file) trade off
    file count against the number of rows rewritten per batch. Existing tables keep the values they
    were created with.
    """

    interval_seconds: int | None = None
    max_batch_bytes: int = 256 << 30
    partition_days: int = 7
    key_buckets: int = 256


def read_feed(
    spark: SparkSession, data_dir: str, name: str, options: Pace
) -> DataFrame:
    """Read a raw table as a stream with its declared schema."""
    return stream_table(
        spark, data_dir, name, maxBytesPerTrigger=str(options.max_batch_bytes)
    )


def time_partition(draft: Draft, date_col: Column | str) -> Column:
    """Return the partition expression for a stream's date-partitioned tables."""
    return floor(unix_date(date_col) / draft.notes["partition_days"])


def key_partition(draft: Draft, *keys: str) -> Column:
    """Return the partition expression for a stream's hash-bucketed tables."""
    return key_bucket(draft.notes["key_buckets"], *keys)


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, Draft], object],
    name: str,
    output_root: str | None,
    options: Pace,
) -> DataFrame:
    """Apply each micro-batch to the tables at ``live/<name>`` and return the table ``name``."""
    spark = stream.sparkSession
    target = TableSet(spark, f"{resolve_output_folder(spark, output_root)}/live/{name}")

    def commit_batch(batch_df: DataFrame, batch_id: int | None = None) -> None:
        with target.update() as draft:
            draft.notes.setdefault("partition_days", options.partition_days)
            draft.notes.setdefault("key_buckets", options.key_buckets)
            apply_batch(batch_df, draft)
            draft.notes["batch_id"] = batch_id

    writer = stream.writeStream.foreachBatch(commit_batch)
    if options.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.interval_seconds} seconds")
    query = writer.start(checkpointLocation=target.folder / "_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in target:
        commit_batch(empty_table(spark, stream.schema))
    return target.read(name)


def append_new_rows(draft: Draft, log_table: str, df: DataFrame, key: str) -> DataFrame:
    """Append the distinct rows whose key is not yet in the log table, and return them.

    A redelivered row has the same ``date`` as the original, so only that partition is checked.
    """
    partition_expr = time_partition(draft, "date")
    new_df, affected_parts = df.distinct(), []
    if log_table in draft:
        affected_parts = collect_partitions(df, partition_expr)
        new_df = new_df.join(draft.read(log_table, affected_parts), key, "left_anti")
    return draft.append(log_table, new_df, partition_expr, affected_parts)
