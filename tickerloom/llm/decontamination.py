"""Detect and remove benchmark contamination in training text using a per-shard FM-index."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    concat,
    lit,
    sort_array,
    struct,
)

from tickerloom.llm.corpus import compute_num_shards, hash_shard_id
from tickerloom.llm.fm_index import FMIndex
from tickerloom.llm.slabs import (
    add_text_features,
    normalize_text_array,
    expand_ranges,
    build_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
    temp_column_name,
    get_utf8_buffers,
)
from tickerloom.llm.spans import merge_spans, replace_spans
from tickerloom.llm.words import LETTER_OR_DIGIT, split_words
from tickerloom.sources.scratch import Scratch

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
REMOVAL_MARKER = "\n[REMOVED]\n"

_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCH_SCHEMA = f"n_words BIGINT, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"

# Symbols in a shard's index. N-grams never contain the separator, so no match spans two documents.
_ABSENT, _SEPARATOR, _FIRST_WORD = 0, 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each document covered by a ``window``-word n-gram from a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A non-empty
    item shorter than ``window`` counts as one n-gram. Adds ``n_words``, ``n_hit``, the merged
    ``spans`` to remove, their word offsets as ``word_spans``, and sorted ``item_ids`` as strings.

    Each task indexes its own text in shards of ``shard_bytes``, so the corpus is not shuffled.
    The benchmark is sized and broadcast in blocks of ``block_bytes``, with one pass per block.

    Null and empty texts have no words, and a very long text is indexed without splitting.
    Duplicate documents are each flagged. Each ``item_id`` is listed once; items with a null id
    flag words but are not listed. Either table may be empty. Existing columns with the same names
    as the output columns are overwritten.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.filter(col("text").isNotNull()).distinct()
    num_blocks = compute_num_shards(items, block_bytes)

    def broadcast_block(block: int) -> Broadcast:
        block_items = items.filter(
            hash_shard_id(num_blocks, "item_id", "text") == block
        )
        return spark.sparkContext.broadcast(
            _build_benchmark_ngrams(block_items.toArrow(), window)
        )

    ngrams = broadcast_block(0)
    previous_scratch = Scratch(spark)
    matches = _find_matches(docs, ngrams, shard_bytes)
    for block in range(1, num_blocks):
        previous_col = temp_column_name()
        current_scratch = Scratch(spark)
        with previous_scratch:
            matches = current_scratch.table(matches)
        ngrams.destroy()
        ngrams = broadcast_block(block)
        previous_scratch = current_scratch
        matches = matches.withColumn(
            previous_col, struct("word_spans", "spans", "item_ids")
        )
        matches = _merge_matches(
            _find_matches(matches, ngrams, shard_bytes), previous_col
        )
    zero = lit(0).cast("long")
    return matches.withColumn(
        "n_hit",
        aggregate(
            "word_spans", zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, marker: str = REMOVAL_MARKER, **options: int
) -> DataFrame:
    """Replace each span flagged by ``find_contamination`` with ``marker``.

    The marker contains a word so that the text around a removed span cannot join into a new match.
    Fully contaminated documents are dropped; all other rows and columns are preserved.
    """
    row_col = temp_column_name()
    matches = find_contamination(
        docs.select(struct("*").alias(row_col), "text"), benchmark, **options
    )
    cleaned = col(row_col).withField(
        "text", replace_spans(col("text"), col("spans"), marker)
    )
    return (
        matches.filter((col("n_hit") == 0) | (col("n_hit") < col("n_words")))
        .select(cleaned.alias(row_col))
        .select(f"{row_col}.*")
    )


def _find_matches(docs: DataFrame, ngrams: Broadcast, shard_bytes: int) -> DataFrame:
    return add_text_features(
        docs,
        lambda texts: _find_shard_matches(texts, ngrams.value),
        _MATCH_SCHEMA,
        shard_bytes,
    )


def _merge_matches(matches: DataFrame, previous_col: str) -> DataFrame:
    combined = {
        name: concat(name, f"{previous_col}.{name}") for name in ("word_spans", "spans")
    }
    item_ids = sort_array(array_union("item_ids", f"{previous_col}.item_ids"))
    merged = {name: merge_spans(spans) for name, spans in combined.items()}
    return matches.withColumns({**merged, "item_ids": item_ids}).drop(previous_col)


def _build_benchmark_ngrams(items: pa.Table, window: int) -> dict:
    """Build the items' n-grams as ranges over their words. Items are numbered in id order."""
    items = items.sort_by("item_id")
    encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
    texts = normalize_text_array(items["text"].combine_chunks())
    words = split_words(pc.ascii_lower(texts), LETTER_OR_DIGIT)
    word_counts = np.diff(words.offsets)
    ngram_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    return {
        "vocabulary": words.vocabulary,
        "words": words.ids,
        "starts": expand_ranges(words.offsets[:-1], ngram_counts),
        "lengths": np.repeat(np.minimum(word_counts, window), ngram_counts),
        "items": np.repeat(encoded_ids.indices.fill_null(-1).to_numpy(), ngram_counts),
        "item_ids": encoded_ids.dictionary,
    }


def _find_shard_matches(texts: pa.Array, ngrams: dict) -> dict:
    words = split_words(pc.ascii_lower(texts), LETTER_OR_DIGIT)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR))
    vocab_symbols = pc.add(
        pc.index_in(ngrams["vocabulary"], words.vocabulary), _FIRST_WORD
    )
    symbols = vocab_symbols.fill_null(_ABSENT).to_numpy()[ngrams["words"]]
    first, end = index.search(symbols, ngrams["starts"], ngrams["lengths"])

    # Identical n-grams match the same index rows, so deduplicate before locating them.
    hits = np.flatnonzero(first < end)
    ranges = np.stack([first[hits], end[hits], ngrams["lengths"][hits]])
    (first, end, lengths), hit_ngram_ids = np.unique(
        ranges, axis=1, return_inverse=True
    )
    ngram_ids = offsets_to_group_ids(counts_to_offsets(end - first))
    positions = index.locate(expand_ranges(first, end - first))
    doc_idx = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )

    starts, ends = _merge_overlaps(
        positions - doc_idx, positions - doc_idx + lengths[ngram_ids]
    )
    span_doc = np.searchsorted(words.offsets, starts, "right") - 1
    data, bounds = get_utf8_buffers(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [words.byte_starts[starts], words.byte_ends[ends - 1], bounds[span_doc]]
    )
    char_offsets = byte_offsets - np.searchsorted(continuations, byte_offsets)

    def build_spans(start: np.ndarray, end: np.ndarray, origin: np.ndarray) -> pa.Array:
        pairs = pa.StructArray.from_arrays(
            [start - origin, end - origin], ["start", "end"]
        )
        return build_list_array(span_doc, pairs, len(texts))

    item_doc, item_idx = _match_documents_to_items(
        doc_idx, ngram_ids, hit_ngram_ids, ngrams["items"][hits]
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_spans": build_spans(starts, ends, words.offsets[span_doc]),
        "spans": build_spans(*char_offsets),
        "item_ids": build_list_array(
            item_doc, ngrams["item_ids"].take(item_idx), len(texts)
        ),
    }


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _match_documents_to_items(
    doc_idx: np.ndarray,
    doc_ngram_ids: np.ndarray,
    item_ngram_ids: np.ndarray,
    item_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document, item) pairs sharing an n-gram, skipping null item ids."""

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    doc_ngrams = deduplicate(pa.table({"doc": doc_idx, "phrase": doc_ngram_ids}))
    item_ngrams = deduplicate(
        pa.table({"item": item_idx, "phrase": item_ngram_ids}).filter(item_idx >= 0)
    )
    pairs = deduplicate(
        doc_ngrams.join(item_ngrams, "phrase", join_type="inner").drop_columns("phrase")
    )
    pairs = pairs.sort_by([("doc", "ascending"), ("item", "ascending")])
    return pairs["doc"].to_numpy(), pairs["item"].to_numpy()
