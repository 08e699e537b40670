"""Vectorized word tokenization for batches of text, avoiding a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.slabs import (
    expand_ranges,
    counts_to_offsets,
    strings_from_buffers,
    get_utf8_buffers,
)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches the pattern."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
LETTER_OR_DIGIT = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def translate(data: np.ndarray, table: bytes, dtype: type = bool) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of all texts, in order. Text ``i`` starts at ``offsets[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array, byte_class: bytes) -> TokenizedTexts:
    """Split texts into maximal runs of ``byte_class`` bytes, encoded with a per-batch vocabulary."""
    data, text_offsets = get_utf8_buffers(texts)
    is_word_byte = translate(data, byte_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = strings_from_buffers(
        data[is_word_byte], counts_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense zero-based integer IDs, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each ID. Expects IDs from ``factorize``."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle of ``shingle_size`` words, and each text's offset into them.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than ``shingle_size`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    lengths = np.diff(words.offsets)
    starts = counts_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[expand_ranges(starts[:-1], lengths)] = word_hashes[words.ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64_mix(hashes + padded[offset : offset + len(hashes)])
    shingle_counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return hashes[expand_ranges(starts[:-1], shingle_counts)], counts_to_offsets(
        shingle_counts
    )
