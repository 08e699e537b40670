"""Executor-side tokenization that splits texts at safe token boundaries and caches each fragment.

A corpus mostly consists of repeated words. Encoding only the fragments missing from a worker's
cache gives exactly the library's ids at a fraction of the cost, and avoids passing it long texts.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerloom.llm.slabs import (
    counts_to_offsets,
    strings_from_buffers,
    iter_text_chunks,
    get_utf8_buffers,
)
from tickerloom.llm.words import build_byte_class, translate

MAX_TOKENIZER_BYTES = 128 << 20

_CACHE_BYTES = 32 << 20
_ENCODE_BATCH_BYTES = 256 << 10

_SPACE = build_byte_class(rb"[ \n]")
_VISIBLE = build_byte_class(rb"[^\x00-\x20]")
_LETTER = build_byte_class(rb"[A-Za-z]")
_PUNCTUATION = build_byte_class(rb'[!"#$%&()*,.:;?]')

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Tokenizer pipeline steps known not to depend on context across a safe boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_MAPPINGS = [{"type": "ByteLevel", "add_prefix_space": False}]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def has_safe_boundaries(definition: dict) -> bool:
    """Return whether ``split_at_safe_boundaries`` is known to preserve a tokenizer's output ids."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        step = definition.get(section)
        return step.get(list_key, [step]) if step else []

    def all_supported(supported: list[dict], steps: list[dict]) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in supported) for step in steps
        )

    def is_split_safe(token: dict) -> bool:
        fragments, _ = split_at_safe_boundaries(
            pa.array([token["content"]], pa.large_string())
        )
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return len(fragments) == 1 and not is_context_sensitive

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(_WORD_SPLITTERS, pre_tokenizers[:1])
        and all_supported(_BYTE_MAPPINGS, pre_tokenizers[1:])
        and all_supported(_LOCAL_NORMALIZERS, get_steps("normalizer", "normalizers"))
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments, returning the fragments and each text's offset into them.

    A safe boundary occurs at the start of a whitespace run, and between a letter and a following
    punctuation mark.
    """
    data, bounds = get_utf8_buffers(texts)
    before, after = data[:-1], data[1:]
    spaces = np.flatnonzero(translate(before, _VISIBLE) & translate(after, _SPACE)) + 1
    after_multibyte = spaces[data[spaces - 1] >= 0x80]
    suffixes = (
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = translate(before, _LETTER) & translate(after, _PUNCTUATION)
    is_boundary[spaces] = True
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, split_offsets), np.searchsorted(
        split_offsets, bounds
    )


class Encoder:
    """Encodes text as token ids without adding special tokens, truncating or padding.

    ``definition`` is the content of a ``.json`` file for the tokenizers library or of a ``.model``
    file for SentencePiece. Texts are not split if the tokenizer has no known safe boundaries.
    """

    def __init__(self, definition: bytes, suffix: str, cache_bytes: int = _CACHE_BYTES):
        if suffix == ".model":
            model = SentencePieceProcessor(model_proto=definition)
            self.vocabulary_size = model.vocab_size()
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            self._cuts = False
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = Tokenizer.from_buffer(definition)
            model.no_truncation()
            model.no_padding()
            self.vocabulary_size = model.get_vocab_size()
            self._encode = lambda texts: [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self._cuts = has_safe_boundaries(json.loads(definition))
        self._memo_bytes = cache_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a batch, without concatenating the ids."""
        entries, offsets = self._look_up(texts)
        return np.diff(self._token_offsets(entries, offsets))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's concatenated token ids and each text's offset into them."""
        entries, offsets = self._look_up(texts)
        ids = self._known_ids.take(entries).flatten().to_numpy()
        return ids, self._token_offsets(entries, offsets)

    def _token_offsets(self, entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return counts_to_offsets(self._known_ids.value_lengths().to_numpy()[entries])[
            offsets
        ]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode any cache misses, then return each fragment's cache index and the text offsets."""
        unsplit = texts, np.arange(len(texts) + 1)
        fragments, offsets = split_at_safe_boundaries(texts) if self._cuts else unsplit
        while self._known.nbytes + self._known_ids.nbytes > self._memo_bytes:
            # Frequent fragments tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]

        dict_encoded = fragments.dictionary_encode()
        indices = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        entries = np.full(len(dict_encoded.dictionary), -1)
        entries[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        misses = dict_encoded.dictionary.filter(entries < 0)
        entries[entries < 0] = len(self._known) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays([self._known_ids, *self._encode_all(misses)])
        self._known = pa.concat_arrays([self._known, misses])
        return entries[dict_encoded.indices.to_numpy()], offsets

    def _encode_all(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for _, batch in iter_text_chunks(fragments, _ENCODE_BATCH_BYTES):
            encoded = self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            offsets = counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            yield pa.LargeListArray.from_arrays(offsets, ids)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder."""
    file = Path(path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    broadcast = spark.sparkContext.broadcast(
        {"definition": file.read_bytes(), "suffix": file.suffix}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = broadcast.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], state["suffix"])
        return state["encoder"]

    return get_encoder
