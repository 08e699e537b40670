"""Write packed token IDs as NumPy shards that can be memory-mapped for training.

Sequences are packed with best-fit decreasing, using a segment tree over remaining bin capacity, as
in Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Each shard has four arrays:

- ``input_ids``: one row per sequence, padded with the EOS token.
- ``cu_seqlens``: segment start offsets in the flattened IDs, plus the final end offset. A segment
  is a document piece or a row's padding.
- ``position_resets``: one bit per token, set at each segment start; see ``compute_position_ids``.
- ``n_tokens``: the number of non-padding tokens in each row.
"""

import io
import os
from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickerloom.llm.corpus import compute_num_shards, hash_shard_id
from tickerloom.llm.encoders import broadcast_encoder
from tickerloom.llm.packing import POOL_BYTES
from tickerloom.llm.slabs import (
    build_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
)
from tickerloom.llm.tokens import SEQUENCE_LENGTH, tokenize_into_pieces
from tickerloom.sources.folders import Folder
from tickerloom.sources.raw_zone import open_filesystem

INDEX_SCHEMA = (
    "shard STRING, row BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_starts ARRAY<BIGINT>,"
    " cu_seqlens ARRAY<BIGINT>"
)


class _BinCapacityTree:
    """Segment tree of bins keyed by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_id)
            self._offer(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin and return its ID and remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        if len(self._bins[remaining]) == 1:
            self._offer(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _offer(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack pieces into bins and return each bin's indices into ``lengths``. Ties keep input order."""
    bins: list[list[int]] = []
    open_bins = _BinCapacityTree(capacity)
    for piece_idx in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, remaining = open_bins.take_tightest(lengths[piece_idx]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(piece_idx)
        open_bins.put(bin_id, remaining - lengths[piece_idx])
    return bins


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, writing one shard to ``path`` per ``shard_bytes`` of text.

    Returns the index stored in ``path/index``. Each index row describes one sequence: its
    ``shard``, ``row`` and ``n_tokens``, plus its pieces' ``doc_ids``, offsets within those
    documents (``doc_starts``) and boundaries within the row (``cu_seqlens``). The index is
    committed last and marks the output as complete; a directory with an index is never
    overwritten. Task retries are idempotent.

    Long documents are split rather than truncated. Null or empty text yields a single EOS token.
    Rows with null or duplicate IDs are all written, and length ties are broken by document ID and
    piece number. Other columns are ignored. Empty input produces an empty index and no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    max_token_id = max(
        broadcast_encoder(spark, tokenizer_path)().vocabulary_size - 1, eos_id
    )
    token_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    write_shard = partial(
        _write_shard, folder.uri, np.full(sequence_length, eos_id, token_dtype)
    )
    (
        tokenize_into_pieces(docs, tokenizer_path, eos_id, sequence_length, token_dtype)
        .withColumn(
            "shard",
            hash_shard_id(
                compute_num_shards(docs, shard_bytes), "doc_id", "piece", "ids"
            ),
        )
        .groupBy("shard")
        .applyInArrow(lambda pieces: write_shard(pieces), INDEX_SCHEMA)
        .write.parquet(folder / "index")
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(folder / "index")


def _write_shard(uri: str, padding: np.ndarray, pieces: pa.Table) -> pa.Table:
    """Pack and write one shard and return its index rows. ``padding`` is a fully padded row."""
    shard = f"shard-{pieces['shard'][0].as_py():07d}"
    sequence_length = len(padding)
    sorted_indices = pc.sort_indices(
        pieces, [(name, "ascending") for name in ("doc_id", "piece", "ids")]
    )
    bins = best_fit_decreasing(
        pieces["length"].take(sorted_indices).to_pylist(), sequence_length
    )
    packed_order = sorted_indices.to_numpy()[list(chain.from_iterable(bins))]

    bin_offsets = counts_to_offsets([len(bin_pieces) for bin_pieces in bins])
    row_ids = offsets_to_group_ids(bin_offsets)
    token_offsets = counts_to_offsets(pieces["length"].to_numpy()[packed_order])
    piece_starts = token_offsets[:-1] - token_offsets[bin_offsets[row_ids]]
    n_tokens = np.diff(token_offsets[bin_offsets])

    input_ids = np.tile(padding, (len(bins), 1))
    token_ids = pieces["ids"]
    for piece_idx, row_id, start in zip(
        packed_order.tolist(), row_ids.tolist(), piece_starts.tolist()
    ):
        tokens = np.frombuffer(token_ids[piece_idx].as_buffer(), padding.dtype)
        input_ids[row_id, start : start + len(tokens)] = tokens
    resets = np.zeros(input_ids.shape, bool)
    resets[row_ids, piece_starts] = True
    resets[n_tokens < sequence_length, n_tokens[n_tokens < sequence_length]] = True

    arrays = {
        "input_ids": input_ids,
        "cu_seqlens": np.append(np.flatnonzero(resets), resets.size),
        "position_resets": np.packbits(resets, axis=1),
        "n_tokens": n_tokens,
    }
    for name, array in arrays.items():
        _save(uri, shard, name, array)
    boundaries = np.insert(piece_starts, bin_offsets[1:], n_tokens)
    boundary_row_ids = np.insert(row_ids, bin_offsets[1:], np.arange(len(bins)))
    return pa.table(
        {
            "shard": [shard] * len(bins),
            "row": np.arange(len(bins)),
            "n_tokens": n_tokens,
            "doc_ids": build_list_array(
                row_ids, pieces["doc_id"].take(packed_order).combine_chunks(), len(bins)
            ),
            "doc_starts": build_list_array(
                row_ids, pieces["start"].to_numpy()[packed_order], len(bins)
            ),
            "cu_seqlens": build_list_array(boundary_row_ids, boundaries, len(bins)),
        }
    )


def _save(uri: str, shard: str, name: str, array: np.ndarray) -> None:
    """Write an array atomically via a staging file, so concurrent task attempts are safe."""
    fs, shard_dir = open_filesystem(f"{uri}/{shard}")
    staging_path = f"{shard_dir}/.{name}.{TaskContext.get().taskAttemptId()}"
    fs.create_dir(shard_dir)
    with fs.open_output_stream(staging_path) as stream:
        np.save(stream, array)
    fs.move(staging_path, f"{shard_dir}/{name}.npy")


def load_array(path: str, shard: str, name: str) -> np.ndarray:
    """Load one array from a shard listed in the index. ``path`` is a local path or a URI."""
    fs, base_dir = open_filesystem(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    with fs.open_input_stream(f"{base_dir}/{shard}/{name}.npy") as stream:
        return np.load(io.BytesIO(stream.read()))


def compute_position_ids(
    position_resets: np.ndarray, sequence_length: int = SEQUENCE_LENGTH
) -> np.ndarray:
    """Return each token's position within its segment for the given ``position_resets`` rows."""
    positions = np.arange(sequence_length)
    resets = np.unpackbits(position_resets, axis=1, count=sequence_length)
    return positions - np.maximum.accumulate(resets * positions, axis=1)
