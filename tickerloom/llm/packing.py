"""Pack document chunks into training sequences using best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.llm.corpus import compute_num_shards, hash_shard_id
from tickerloom.llm.slabs import temp_column_name
from tickerloom.llm.tokens import SEQUENCE_LENGTH, tokenize_into_pieces

# Bytes of text packed together in one shard. This fills thousands of sequences, one of which is
# left partially filled when the chunks run out.
POOL_BYTES = 32 << 20
# Halved when the chunks include their token ids, which a task must hold in memory.
POOL_BYTES_WITH_IDS = POOL_BYTES // 2

_SEQUENCE_BITS = 32


class _PendingChunks:
    """Unpacked chunks indexed by length. Bit ``n`` of ``_lengths`` is set if any has length ``n``."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity = capacity
        self._pieces: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._lengths = self._mirrored = 0
        for chunk_idx in reversed(range(len(lengths))):
            self.put(chunk_idx, lengths[chunk_idx])

    def put(self, chunk_idx: int, length: int) -> None:
        if not self._pieces[length]:
            self._toggle(length)
        self._pieces[length].append(chunk_idx)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            self._toggle(length)
        return self._pieces[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest pending length that fits in ``free_space``, or 0 if none does."""
        return ((self._lengths & ((2 << free_space) - 1)) | 1).bit_length() - 1

    def tightest_pair(self, free_space: int, lower_bound: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum in ``(lower_bound, free_space]``.

        The longer one comes first. Returns an empty tuple if there is no such pair.
        """
        for total in range(free_space, lower_bound, -1):
            pair_mask = self._lengths & (self._mirrored >> (self._capacity - total))
            longer = pair_mask.bit_length() - 1
            if pair_mask and (2 * longer != total or len(self._pieces[longer]) > 1):
                return longer, total - longer
        return ()

    def _toggle(self, length: int) -> None:
        self._lengths ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's chunks as indices into ``lengths``. Ties are broken by input order.

    Each bin is filled greedily with the longest chunks that fit. Its smallest chunk is then swapped
    for the best-fitting pair of pending chunks, if that leaves less unused space.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    pending = _PendingChunks(lengths, capacity)
    while pending.longest(capacity):
        packed, free_space = [], capacity
        while length := pending.longest(free_space):
            packed.append(pending.take(length))
            free_space -= length
        smallest = lengths[packed[-1]]
        if len(packed) > 1 and (
            pair := pending.tightest_pair(free_space + smallest, smallest)
        ):
            replacements = [pending.take(length) for length in pair]
            pending.put(packed.pop(), smallest)
            packed += replacements
        yield packed


def pack_chunks(
    chunks: DataFrame, num_shards: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and a contiguous ``offset``.

    Chunks are sharded by a hash of the whole row. This avoids skew from any one source, id,
    duplicated text or long document, and makes the result independent of input partitioning. Ties
    in length are broken by ``doc_id`` and ``piece``. Existing output columns are overwritten, and
    all other columns are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    shard_col = temp_column_name()
    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack_shard(key: tuple, table: pa.Table) -> pa.Table:
        order = np.lexsort(
            [table[name].fill_null(0).to_numpy() for name in ("piece", "doc_id")]
        )
        lengths = table["length"].take(order).to_pylist()
        sequence_ids, offsets = np.zeros((2, len(table)), np.int64)
        first_sequence_id = key[0].as_py() << _SEQUENCE_BITS
        for sequence_id, packed in enumerate(
            best_two_fit(lengths, capacity), first_sequence_id
        ):
            offset = 0
            for chunk_idx in packed:
                sequence_ids[order[chunk_idx]], offsets[order[chunk_idx]] = (
                    sequence_id,
                    offset,
                )
                offset += lengths[chunk_idx]
        result = table.drop_columns(shard_col).append_column(
            "sequence_id", [sequence_ids]
        )
        return result.append_column("offset", [offsets])

    sharded = chunks.withColumn(shard_col, hash_shard_id(num_shards, "*"))
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
    shard_bytes: int = POOL_BYTES_WITH_IDS,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Returns the columns of ``tokenize_into_pieces`` and ``pack_chunks``. Only documents longer than
    a sequence are split. A null or empty text takes one token, duplicate rows are each packed, and
    empty input returns an empty DataFrame. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    chunks = tokenize_into_pieces(docs, tokenizer_path, eos_token_id, capacity)
    return pack_chunks(chunks, compute_num_shards(docs, shard_bytes), capacity)
