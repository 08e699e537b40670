"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier on byte n-grams predicts each bit
(Dietterich and Bakiri, 1995). The nearest codeword is chosen by loss-weighted decoding (Escalera
et al., 2008), which weights each bit by its training accuracy for that language.
"""

import pickle
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, xxhash64

from tickerloom.llm.fitting import (
    SPARSE_ROW_SCHEMA,
    SparseMatrix,
    fit_logistic,
    sample_texts,
)
from tickerloom.llm.slabs import (
    add_text_features,
    offsets_to_group_ids,
    get_utf8_buffers,
)
from tickerloom.llm.words import translate
from tickerloom.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
MAX_LANGUAGES = 512
MIN_SCORE_MARGIN = 0.2
MIN_RELATIVE_COVERAGE = 0.5

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 13
# An n-gram is common in a language if it has at least a quarter of the uniform frequency.
_COMMON_NGRAM_THRESHOLD = 0.25 / (1 << _BUCKET_BITS)
_SLAB_BYTES = 128 << 10
_MIN_CODEWORD_BITS = 7
_L2_PENALTY = 0.002
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)
)

_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN, unfamiliar BOOLEAN"
)


class LanguageModel(NamedTuple):
    """Fitted language identification model.

    ``weights`` has one column per bit; all other fields have one row per language. ``usual`` is a
    mask of a language's common n-grams, and ``coverage`` is the fraction of n-grams they are
    expected to cover in unseen text in that language.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    usual: np.ndarray
    coverage: np.ndarray


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one codeword of -1s and 1s per language. Any two differ in over half of their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and the
    rows of a Hadamard matrix otherwise.
    """
    if 2 ** (num_languages - 1) - 1 <= _MIN_CODEWORD_BITS:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    columns = np.arange(1, 1 << (num_languages - 1).bit_length())
    return (
        2
        * (np.bitwise_count(np.arange(num_languages)[:, None] & columns) & 1).astype(
            int
        )
        - 1
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each full text's hashed n-gram frequencies, as a unit vector."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), space, empty)
    )
    counts = np.zeros(len(texts) << _BUCKET_BITS, np.float32)
    for start in range(0, len(data), 2 * _SLAB_BYTES):
        overlap = min(start, _MAX_NGRAM_LENGTH - 1)
        end = min(start + 2 * _SLAB_BYTES, len(data))
        letters = translate(data[start - overlap : end], _LETTERS_ONLY, np.uint8)
        local_offsets = np.clip(offsets, start - overlap, end) - (start - overlap)
        rows = offsets_to_group_ids(local_offsets) << _BUCKET_BITS
        ngrams = letters.astype(np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            blank = int.from_bytes(b" " * length)
            indices = rows | (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
            counts += np.bincount(
                indices[overlap:][ngrams[overlap:] != blank], minlength=len(counts)
            )
            prefixes = np.roll(ngrams, 1)
            prefixes[local_offsets[local_offsets < len(prefixes)]] = blank
            ngrams = prefixes << 8 | letters
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_language_model(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from up to ``max_examples`` rows, balanced across languages.

    Rows with a null in either column or without letters are ignored, and texts are deduplicated.
    The feature matrix takes 32 KB per row, so training runs on an executor and only the model is
    collected.
    """
    examples = examples.select(col("text").cast("string"), col("lang").cast("string"))
    examples = examples.filter(col("lang").isNotNull())
    counts = examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    class_size = create_map(*map(lit, chain(*counts)))[col("lang")] if counts else 1
    with Scratch(examples.sparkSession) as scratch:
        valid_examples = examples.filter(col("text").rlike(r"\p{L}"))
        sample = sample_texts(
            valid_examples, max_examples, scratch, handicap=class_size
        )
        featurized = add_text_features(
            sample, _sparse_features, SPARSE_ROW_SCHEMA, _SLAB_BYTES
        )
        single_group = featurized.withColumn("text", xxhash64("text")).groupBy()
        model_rows = single_group.applyInArrow(_fit, "model BINARY").collect()
    fields = (
        pickle.loads(model_rows[0].model) if model_rows else ([], *[np.empty(0)] * 5)
    )
    return LanguageModel(*fields)


def _fit(sample: pa.Table) -> pa.Table:
    """Fit a ``LanguageModel`` and return its pickled fields as one row. Row order has no effect."""
    table = sample.sort_by("text")
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    codewords = build_codewords(len(languages))
    features = SparseMatrix.from_columns(table, 1 << _BUCKET_BITS).to_dense()
    sample_weights = len(labels) / (len(languages) * np.bincount(labels)[labels, None])
    weights = fit_logistic(
        features, (codewords[labels] + 1) / 2, _L2_PENALTY, sample_weights
    )

    num_correct = np.ones(codewords.shape)
    np.add.at(
        num_correct,
        labels,
        features @ weights.astype(np.float32) * codewords[labels] > 0,
    )
    reliability = num_correct / num_correct.sum(axis=1, keepdims=True)
    ngram_stats = _find_common_ngrams(features, labels)
    fields = (
        languages.tolist(),
        codewords,
        weights.astype(np.float32),
        reliability,
        *ngram_stats,
    )
    return pa.table({"model": [pickle.dumps(fields)]})


def _find_common_ngrams(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's common n-gram mask and mean leave-one-out coverage.

    Expected coverage is therefore low for a language with few examples, and zero with only one.
    """
    class_sizes = np.bincount(labels)
    freq_sums = np.zeros((len(class_sizes), features.shape[1]))
    coverage_sums = np.zeros(len(class_sizes))
    thresholds = _COMMON_NGRAM_THRESHOLD * class_sizes
    for label, row in zip(labels, features):
        freq_sums[label] += row**2
    for label, row in zip(labels, features):
        coverage_sums[label] += row**2 @ (
            freq_sums[label] - row**2 >= thresholds[label]
        )
    return freq_sums >= thresholds[:, None], coverage_sums / class_sizes


def _sparse_features(texts: pa.Array) -> dict:
    features = ngram_features(texts)
    nonzero = np.nonzero(features)
    return SparseMatrix(*nonzero, features[nonzero], features.shape).to_columns()


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert each row of margins to codeword probabilities (softmax of negative weighted loss)."""
    distances = np.logaddexp(0, -margins) @ (reliability * (codewords > 0)).T
    distances += np.logaddexp(0, margins) @ (reliability * (codewords < 0)).T
    # Two codewords differ in about half their bits, so twice the distance is one bit's log odds.
    scores = np.exp(-2 * (distances - distances.min(axis=1, keepdims=True)))
    return scores / scores.sum(axis=1, keepdims=True)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
    min_relative_coverage: float = MIN_RELATIVE_COVERAGE,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the flags ``ambiguous`` and ``unfamiliar``.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_margin``; ties
    are broken by language name. Even text in an unknown script has a nearest codeword, so a text is
    flagged as unfamiliar if its coverage by the predicted language's common n-grams is below
    ``min_relative_coverage`` times that language's expected coverage.

    Texts are not truncated. If a text is null or has no letters, or the model has no languages, the
    result is ``und`` with score 0 and both flags set. Duplicate rows are scored independently, empty
    input returns an empty DataFrame, and existing output columns are overwritten.
    """
    languages = np.array([*model.languages, UNDETERMINED, UNDETERMINED], object)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model[1:]))

    def predict(texts: pa.Array) -> dict:
        codewords, weights, reliability, common_ngrams, expected_coverage = (
            broadcast_model.value
        )
        probs = np.zeros((len(texts), len(languages)))
        unfamiliar = True
        if len(codewords):
            features = ngram_features(texts)
            probs[:, : len(codewords)] = decode(
                features @ weights, codewords, reliability
            )
            predicted = probs.argmax(axis=1)
            coverage = np.vecdot(features, features * common_ngrams[predicted])
            unfamiliar = coverage < min_relative_coverage * expected_coverage[predicted]
        probs[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        ] = 0
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T
        return {
            "lang_pred": languages[np.where(top_score > 0, probs.argmax(axis=1), -1)],
            "score": top_score,
            "ambiguous": (top_score - second_score < min_score_margin)
            | (top_score == 0),
            "unfamiliar": unfamiliar | (top_score == 0),
        }

    return add_text_features(docs, predict, _PREDICTION_SCHEMA, _SLAB_BYTES)
