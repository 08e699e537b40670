"""Count document tokens and split token IDs into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.llm.encoders import broadcast_encoder
from tickerloom.llm.slabs import (
    add_text_features,
    limit_arrow_batches,
    counts_to_offsets,
    offsets_to_group_ids,
    iter_text_chunks,
)

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (matching the tokenizer library's count).

    An Arrow function encodes batches balanced by byte size and returns only their lengths. Long
    texts are counted in full by splitting them at boundaries no token can span. No special tokens
    are added; special-token strings in the text follow the library's default behaviour.

    Null and empty texts count as 0. Duplicate rows are counted separately, empty input gives empty
    output, and existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def compute_lengths(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": get_encoder().lengths(texts),
        }

    return add_text_features(docs, compute_lengths, "n_bytes BIGINT, n_tokens BIGINT")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    token_dtype: str = "<u4",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``sequence_length``.

    Each output row has ``doc_id``, a zero-based ``piece`` number, ``start`` (token offset in the
    document), ``length`` and ``ids`` (raw bytes of NumPy dtype ``token_dtype``). The last piece may
    be shorter; no tokens are dropped. Null or empty text yields one piece containing only
    ``eos_id``. Each input row is a separate document, even with a null or duplicate ID. Other
    columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                token_ids, offsets = get_encoder().ids(texts)
                ids_with_eos = np.insert(
                    token_ids.astype(token_dtype, copy=False), offsets[1:], eos_id
                )
                yield _pieces(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    sequence_length,
                )

    limit_arrow_batches(docs.sparkSession)
    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return input_df.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    piece_offsets = counts_to_offsets(-(-doc_lengths // sequence_length))
    doc_idx = offsets_to_group_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] - piece_idx * sequence_length, sequence_length
    )
    byte_offsets = pa.py_buffer(counts_to_offsets(piece_lengths) * token_ids.itemsize)
    piece_bytes = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), [None, byte_offsets, pa.py_buffer(token_ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * sequence_length,
            "length": piece_lengths,
            "ids": piece_bytes.cast(pa.binary()),
        }
    )
