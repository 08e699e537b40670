"""Streaming ingestion of price files, where each delivery supersedes the file's earlier ones.

Three tables are committed atomically: the cleaned rows, the rejected records, and a tracking table
of each file's latest delivery. Rows are partitioned by delivery date, so new files are appended
and a redelivery rewrites only the partition of the superseded file. The tracking table is bucketed
by file, and each batch reads and rewrites only the affected buckets.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tickerloom.functions.dates import utc_day
from tickerloom.operators.rows import last_per_key
from tickerloom.plans.cleaning.prices import PRICE_FIELDS, parse_prices
from tickerloom.plans.ingest.deliveries import FILE_IDENTITY, read_records
from tickerloom.sources.published import Draft, collect_partitions
from tickerloom.sources.scratch import Scratch
from tickerloom.steps import run_concurrently
from tickerloom.streaming.batches import (
    Pace,
    run_stream,
    key_partition,
    read_feed,
    time_partition,
)

FILE_PRICES = "file_prices"
SET_ASIDE = "file_prices_set_aside"
CURRENT_FILES = "current_files"

_LINEAGE_COLUMNS = ("file_id", "delivered_on")


def _split_valid_and_rejected(
    files: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Parse files into valid prices and rejected records with a reason, keyed by table name."""
    passthrough_cols = [*_LINEAGE_COLUMNS, "line_no", "record", "too_long"]
    null_reasons = [
        when(isnull(name), f"no_{name}") for name in ("date", "symbol", "adj_close")
    ]
    rejection_reason = coalesce(when(col("too_long"), "too_many_fields"), *null_reasons)
    records = scratch.table(
        parse_prices(read_records(files, "stocks"), PRICE_FIELDS, passthrough_cols)
        .withColumn("reason", rejection_reason)
        .withColumn("record", when(isnotnull("reason"), col("record")))
    )
    valid_df = records.filter(isnull("reason"))
    rejected_df = records.filter(isnotnull("reason"))
    return {
        FILE_PRICES: valid_df.select(
            *_LINEAGE_COLUMNS, "symbol", "date", "adj_close", *PRICE_FIELDS
        ),
        SET_ASIDE: rejected_df.select(*_LINEAGE_COLUMNS, "line_no", "record", "reason"),
    }


def merge_deliveries(deliveries: DataFrame, draft: Draft) -> None:
    """Load deliveries newer than those already tracked, and delete the rows they supersede."""
    partition_expr = time_partition(draft, "delivered_on")
    incoming_files = deliveries.select(*FILE_IDENTITY, *_LINEAGE_COLUMNS)
    bucket_expr = key_partition(draft, *FILE_IDENTITY)
    affected_buckets = collect_partitions(incoming_files, bucket_expr)
    existing_files = draft.read_or_empty(
        CURRENT_FILES, incoming_files, affected_buckets
    )
    keep_latest = partial(last_per_key, keys=FILE_IDENTITY, order=["file_id"])
    draft.merge(
        CURRENT_FILES, incoming_files, bucket_expr, keep_latest, affected_buckets
    )
    latest_files = draft.read(CURRENT_FILES, affected_buckets)
    superseded_files = existing_files.join(latest_files, "file_id", "left_anti")
    stale_parts = collect_partitions(superseded_files, partition_expr)
    new_files = (
        deliveries.filter(col("kind") == "stocks")
        .join(
            latest_files.join(existing_files, "file_id", "left_anti"),
            "file_id",
            "left_semi",
        )
        .select(*_LINEAGE_COLUMNS, "content")
    )

    def update_table(table: str, df: DataFrame) -> None:
        existing_df = draft.read_or_empty(table, like=df, partitions=stale_parts)
        retained_df = existing_df.join(superseded_files, "file_id", "left_anti")
        draft.replace_partitions(
            table, df.unionByName(retained_df), partition_expr, stale_parts
        )

    with Scratch(draft.spark) as scratch:
        tables = _split_valid_and_rejected(new_files, scratch).items()
        run_concurrently(
            draft.spark, {name: partial(update_table, name, df) for name, df in tables}
        )


def stream_stock_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the cleaned rows of each price file's latest delivery, regardless of arrival order."""
    feed = read_feed(spark, data_dir, "source_files", pace)
    deliveries = feed.withColumn("delivered_on", utc_day("delivered_at"))
    return run_stream(
        deliveries, merge_deliveries, FILE_PRICES, output_root, pace
    ).drop("delivered_on")
