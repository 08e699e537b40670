"""Helpers for vectorized text processing in chunks balanced by byte size rather than row count."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at the size of a few chunks, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch can be 64 MB of text.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def split_balanced_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges of similar weight, each exceeding ``limit`` by at most one item."""
    prefix_sums = counts_to_offsets(weights)
    n_ranges = max(1, -(-int(prefix_sums[-1]) // limit))
    boundaries = np.searchsorted(
        prefix_sums, np.arange(n_ranges) * (prefix_sums[-1] / n_ranges)
    )
    return pairwise(np.unique(np.append(boundaries, len(weights))).tolist())


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield the row slice and normalized texts of each chunk."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in split_balanced_ranges(sizes + ROW_BYTES, chunk_bytes):
        yield slice(start, end), normalize_text_array(texts[start:end])
    # Workers are reused across tasks and would otherwise retain each allocator's peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def normalize_text_array(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and rebase offsets to 0, as some Arrow functions expect."""
    return strings_from_buffers(
        *get_utf8_buffers(texts.fill_null("").cast(pa.large_string()))
    )


def add_text_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``feature_fn`` returns by name for each chunk of texts.

    Only ``text`` is sent to the Python workers, and no shuffle is needed.
    """
    limit_arrow_batches(docs.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    @arrow_udf(fields)
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                columns = feature_fn(texts)
                arrays = [
                    pa.array(columns[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimizer does not copy it into each filter on its result.
    features_udf = compute_features.asNondeterministic()
    result_col = temp_column_name()
    return (
        docs.withColumn(result_col, features_udf(col("text").cast("string")))
        .withColumns({name: col(result_col)[name] for name in fields.names})
        .drop(result_col)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's concatenated UTF-8 bytes and the byte offsets of its texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and their offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_flags_per_group(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set in each group delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def build_list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.Array:
    """Build an array with one list per row. Values must be sorted by row ID."""
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the offsets of its lists."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, counts_to_offsets(lists.value_lengths().to_numpy())
