"""Read and shard the text corpus tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tickerloom.llm.slabs import ROW_BYTES


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def compute_num_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed to keep the average shard within ``shard_bytes``."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_size)).first()[0] or 1
    return -(-total_bytes // shard_bytes)


def hash_shard_id(num_shards: int, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic shard id, so task retries partition rows identically."""
    return pmod(xxhash64(*columns), lit(num_shards))
