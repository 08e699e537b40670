"""Document quality filtering with a linear-chain CRF that labels lines as content or boilerplate."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tickerloom.llm.crf import LinearChainCRF, fit_crf, viterbi
from tickerloom.llm.fitting import bounded_labels, sample_texts
from tickerloom.llm.slabs import (
    add_text_features,
    count_flags_per_group,
    flatten_lists,
    build_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
    get_utf8_buffers,
)
from tickerloom.llm.words import (
    NOT_SPACE,
    build_byte_class,
    factorize,
    first_occurrence_mask,
    split_words,
    translate,
)
from tickerloom.sources.scratch import Scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MAX_EXAMPLES = 3000
MAX_CHAINS = 4000

CONTENT, BOILERPLATE = 0, 1

_MAX_CHAIN_LINES = 64
_L2_PENALTY = 1.0

_SYMBOL = build_byte_class(rb"[#*$%&|<>]")
_CAPITAL = build_byte_class(rb"[A-Z]")
_DIGIT = build_byte_class(rb"[0-9]")
_OTHER_PUNCTUATION = build_byte_class(rb"[!+/=@\[-`{}~]")
_SENTENCE_END = build_byte_class(rb"""[.?!"')]""")
_BOILERPLATE_PATTERN = (
    "(?i)all rights reserved|copyright|©|licen[cs]e|cookie|privacy policy|terms of (use|service)"
    "|subscribe|sign (in|up)|read more|click here|https?://"
)

# Line features and their weights before training. Positive weights indicate boilerplate.
_PRIOR_WEIGHTS = {
    "any_line": 1.0,
    "log_words": -0.8,
    "is_first": 0.3,
    "is_last": 0.3,
    "ends_sentence": -1.0,
    "has_notice": 3.0,
    "is_duplicate": 3.0,
    "symbols_per_word": 12.0,
    "mark_share": 10.0,
    "capital_share": 6.0,
    "digit_share": 5.0,
    "repeated_share": 2.0,
    "stutter_share": 6.0,
}
PRIOR_MODEL = LinearChainCRF(
    np.outer(list(_PRIOR_WEIGHTS.values()), [0, 1]), 0.5 * np.eye(2)
)

_QUALITY_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,"
    " n_repeat_words BIGINT, is_content ARRAY<BOOLEAN>, content_share DOUBLE"
)


class _LineFeatures(NamedTuple):
    """Features of a chunk's non-blank lines. The lines of text ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: dict[str, np.ndarray]


def classify_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Label each line by Viterbi decoding and add a document-level ``kept`` flag.

    ``is_content`` has one entry per non-blank line; ties resolve to content. ``content_share`` is
    the fraction of ``word_chars`` in content lines. ``base_failed`` flags texts with fewer than 50
    words, or with over half of their words in repeated trigrams (``n_repeat_words``). A document is
    kept if it passes these checks and meets ``min_content_share``. Also adds ``n_words``,
    ``n_symbols`` and ``n_dup_lines``. Words are split on ASCII whitespace.

    Null and empty texts get zero counts and are not kept; long texts are decoded as a single chain.
    Duplicate rows are classified independently, empty input yields empty output, and existing
    columns with these names are overwritten.
    """

    def label_lines(texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        is_content = viterbi(model, lines.features, lines.offsets) == CONTENT
        totals = {
            name: _segment_sums(count, lines.offsets)
            for name, count in lines.counts.items()
        }
        content_chars = _segment_sums(
            lines.counts["word_chars"] * is_content, lines.offsets
        )
        return totals | {
            "is_content": build_list_array(
                offsets_to_group_ids(lines.offsets), is_content, len(texts)
            ),
            "content_share": content_chars / np.maximum(totals["word_chars"], 1),
        }

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        add_text_features(docs, label_lines, _QUALITY_SCHEMA)
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("content_share") >= min_content_share)
        )
    )


def fit_line_model(
    examples: DataFrame, max_chains: int = MAX_CHAINS, stiffness: float = 0
) -> LinearChainCRF:
    """Fit the CRF on ``text`` with one ``is_content`` label per non-blank line.

    Texts are split into chains of up to 64 lines, and at most ``max_chains`` are sampled. Returns
    ``PRIOR_MODEL`` if there are no examples. ``stiffness`` is a per-line penalty that regularizes
    the transition weights toward that prior.
    """
    n_features = len(_PRIOR_WEIGHTS)

    def extract_features(texts: pa.Array) -> dict:
        lines = _extract_line_features(texts)
        row_ids = offsets_to_group_ids(lines.offsets * n_features)
        return {
            "features": build_list_array(row_ids, lines.features.ravel(), len(texts))
        }

    chain_starts = sequence(lit(0), size("is_content") - 1, lit(_MAX_CHAIN_LINES))
    chains = (
        add_text_features(
            examples.select("text", "is_content"),
            extract_features,
            "features ARRAY<DOUBLE>",
        )
        .filter(
            (size("is_content") > 0)
            & (size("features") == size("is_content") * n_features)
        )
        .withColumn("first", explode(chain_starts))
        .select(
            F.slice(
                "features", col("first") * n_features + 1, _MAX_CHAIN_LINES * n_features
            ).alias("features"),
            F.slice("is_content", col("first") + 1, _MAX_CHAIN_LINES).alias(
                "is_content"
            ),
        )
        .orderBy(xxhash64("features", "is_content"))
        .limit(max_chains)
        .toArrow()
    )
    is_content, offsets = flatten_lists(chains["is_content"])
    feature_matrix = flatten_lists(chains["features"])[0].reshape(-1, n_features)
    labels = np.where(is_content, CONTENT, BOILERPLATE)
    penalties = _L2_PENALTY, _L2_PENALTY + stiffness * len(labels)
    return fit_crf(PRIOR_MODEL, feature_matrix, labels, offsets, penalties)


def fit_on_document_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LinearChainCRF:
    """Fit the CRF on at most ``max_examples`` documents with document-level ``quality`` labels.

    Lines of a good document are labelled as content, except for notices and duplicates. All lines
    of a bad document are labelled as boilerplate. These weak labels rarely change within a text, so
    the transition weights are regularized more strongly.
    """
    labelled = docs.select("doc_id", "text").join(
        bounded_labels(labels, "quality", max_examples), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_texts(labelled.select("text", "label"), max_examples, scratch)
        lines = sample.withColumn("example", xxhash64("text")).select(
            "example", "label", posexplode(split("text", "\n")).alias("place", "line")
        )
        is_first_occurrence = (
            row_number().over(Window.partitionBy("example", "line").orderBy("place"))
            == 1
        )
        is_prose = is_first_occurrence & ~col("line").rlike(_BOILERPLATE_PATTERN)
        examples = (
            lines.filter(col("line").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("is_content", (col("label") == 1) & is_prose)
            .groupBy("example")
            .agg(
                sort_array(collect_list(struct("place", "line", "is_content"))).alias(
                    "all"
                )
            )
            .select(array_join("all.line", "\n").alias("text"), "all.is_content")
        )
        return fit_line_model(examples, stiffness=0.05)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def _repeated_trigram_mask(word_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in their document."""
    base = np.int64(word_ids.max(initial=0)) + 1
    bigrams = factorize((doc_ids[:-2] * base + word_ids[:-2]) * base + word_ids[1:-1])
    starts = np.flatnonzero(doc_ids[:-2] == doc_ids[2:])
    trigrams = factorize(bigrams[starts] * base + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return is_repeated


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    doc_lines = pc.split_pattern(texts, "\n")
    words = split_words(doc_lines.flatten(), NOT_SPACE)
    non_blank = np.flatnonzero(np.diff(words.offsets))
    lines = doc_lines.flatten().take(non_blank)
    doc_ids = doc_lines.value_parent_indices().to_numpy()[non_blank]
    word_offsets = np.append(words.offsets[non_blank], len(words.ids))
    n_words, (data, byte_offsets) = np.diff(word_offsets), get_utf8_buffers(lines)

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return count_flags_per_group(translate(data, byte_class), byte_offsets)

    is_repeated = _repeated_trigram_mask(words.ids, np.repeat(doc_ids, n_words))
    word_bytes = _segment_sums(words.byte_ends - words.byte_starts, word_offsets)
    counts = {
        "n_words": n_words,
        "word_chars": word_bytes
        - count_flags_per_group(data & 0xC0 == 0x80, byte_offsets),
        "n_symbols": count_bytes(_SYMBOL),
        "n_dup_lines": ~first_occurrence_mask(
            factorize(doc_ids * len(lines) + factorize(lines))
        ),
        "n_repeat_words": count_flags_per_group(is_repeated, word_offsets),
    }
    last_bytes = get_utf8_buffers(doc_lines.flatten())[0][
        words.byte_ends[word_offsets[1:] - 1] - 1
    ]
    features = {
        "any_line": np.ones(len(lines)),
        "log_words": np.log(n_words),
        "is_first": np.diff(doc_ids, prepend=-1) != 0,
        "is_last": np.diff(doc_ids, append=-1) != 0,
        "ends_sentence": translate(last_bytes, _SENTENCE_END),
        "has_notice": pc.match_substring_regex(lines, _BOILERPLATE_PATTERN).to_numpy(
            zero_copy_only=False
        ),
        "is_duplicate": counts["n_dup_lines"],
        "symbols_per_word": np.minimum(counts["n_symbols"] / n_words, 1),
        "mark_share": count_bytes(_OTHER_PUNCTUATION) / word_bytes,
        "capital_share": count_bytes(_CAPITAL) / word_bytes,
        "digit_share": count_bytes(_DIGIT) / word_bytes,
        "repeated_share": counts["n_repeat_words"] / n_words,
        "stutter_share": count_flags_per_group(
            np.diff(words.ids, prepend=-1) == 0, word_offsets
        )
        / n_words,
    }
    feature_matrix = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
    return _LineFeatures(
        np.searchsorted(doc_ids, np.arange(len(texts) + 1)), feature_matrix, counts
    )
