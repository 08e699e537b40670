"""Lexicon and regex labelling functions for toxicity detection.

A term is either a lowercase word or a stem (a word prefix followed by ``*``).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tickerloom.llm.slabs import offsets_to_group_ids, iter_text_chunks
from tickerloom.llm.words import LETTER_OR_DIGIT, TokenizedTexts, split_words

_STEM_LENGTHS = range(3, 10)
_WIDE_PUNCTUATION = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)

# Maximum number of distinct words per document that count towards a stem.
_MAX_HITS_PER_DOCUMENT = 5

# Added to every text's word count so that one match in a short text does not give a high density.
_SMOOTHING_WORDS = 100


class Lexicon(NamedTuple):
    """A term list that votes toxic when a text exceeds ``density`` matches per 100 words."""

    terms: Sequence[str]
    density: float = 0


class LabellingFunctions(NamedTuple):
    """Lexicons and RE2 patterns, keyed by name. A pattern votes toxic on any match."""

    lexicons: dict[str, Lexicon]
    patterns: dict[str, str]


# Common abusive terms, usable without any labelled data.
_SEED_TERMS = {
    "insults": "clown cretin dumbass fool idiot* imbecile jerk loser moron* stupid",
    "contempt": "disgusting filth* garbage pathetic scum* trash vermin vile worthless",
    "profanity": "asshole bastard bitch* bullshit crap damn fuck* prick shit*",
    "german_abuse": "abschaum arschloch depp dummkopf mistkerl scheiße trottel",
    "french_abuse": "abruti connard connasse crétin imbécile merde ordure salaud",
    "spanish_abuse": "basura cabrón escoria estúpido gilipollas imbécil mierda pendejo",
}
SEED_LABELLING_FUNCTIONS = LabellingFunctions(
    lexicons={name: Lexicon(terms.split()) for name, terms in _SEED_TERMS.items()},
    patterns={
        "direct_attack": r"(?i)you( are|'re)? (so |an? )?(dumb|idiot|stupid|ugly|useless)",
        "threat": r"(?i)i('ll| will|'m going to) (beat|destroy|hurt|kill) you",
        "dismissal": r"(?i)drop dead|go to hell|kill yourself|nobody likes you|shut up",
        "masked_profanity": r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole",
    },
)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase each text and split it into alphanumeric words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    return split_words(normalized, LETTER_OR_DIGIT)


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems at each length (null where a word is too short)."""
    yield vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length + 1, "*"
        )
        yield pc.if_else(pc.greater_equal(word_lengths, length), stems, None)


def _find_term_matches(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of every match. ``terms`` must be distinct."""
    term_array = pa.array(terms, pa.large_string())
    min_stem_length = _STEM_LENGTHS[0]
    prefixes = (
        pc.utf8_slice_codeunits(strings, 0, min_stem_length)
        for strings in (words.vocabulary, term_array)
    )
    shares_prefix = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
    candidates = _iter_words_and_stems(words.vocabulary.filter(shares_prefix))
    matches = np.stack(
        [pc.index_in(forms, term_array).fill_null(-1) for forms in candidates], axis=1
    )
    has_match = (matches >= 0).any(axis=1)
    word_to_match_row = np.full(len(shares_prefix), -1)
    word_to_match_row[np.flatnonzero(shares_prefix)[has_match]] = np.flatnonzero(
        has_match
    )
    positions = np.flatnonzero(word_to_match_row[words.ids] >= 0)
    term_idx = matches[word_to_match_row[words.ids[positions]]]
    return positions[np.nonzero(term_idx >= 0)[0]], term_idx[term_idx >= 0]


def _density_scale(words: TokenizedTexts) -> np.ndarray:
    return 100 / (np.diff(words.offsets) + _SMOOTHING_WORDS)


def compute_term_densities(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return document indices, term indices and densities for each matching document-term pair.

    Results are sorted by document, then term. ``terms`` must be distinct.
    """
    positions, term_idx = _find_term_matches(words, terms)
    doc_idx, term_idx, counts = _count_distinct_pairs(
        np.searchsorted(words.offsets, positions, "right") - 1, term_idx
    )
    return doc_idx, term_idx, counts * _density_scale(words)[doc_idx]


def apply_labelling_functions(
    texts: pa.Array, labelling_functions: LabellingFunctions
) -> np.ndarray:
    """Return a boolean vote matrix over the full texts: lexicon columns, then pattern columns."""
    terms = sorted(
        {
            term
            for lexicon in labelling_functions.lexicons.values()
            for term in lexicon.terms
        }
    )
    words, votes = tokenize_lowercase(texts), []
    positions, term_idx = _find_term_matches(words, terms)
    for lexicon in labelling_functions.lexicons.values():
        lexicon_positions = np.unique(
            positions[np.isin(terms, lexicon.terms)[term_idx]]
        )
        match_counts = np.diff(np.searchsorted(lexicon_positions, words.offsets))
        votes.append(match_counts * _density_scale(words) > lexicon.density)
    for pattern in labelling_functions.patterns.values():
        votes.append(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        )
    return np.column_stack(votes)


def mine_discriminative_terms(
    examples: DataFrame, min_precision: float, min_llr: float
) -> list[str]:
    """Return the terms in ``text`` associated with a high ``label``, most discriminative first.

    A term must reach ``min_precision`` and a log-likelihood ratio of ``min_llr`` against the null
    hypothesis that its toxic rate equals the sample's base rate.
    """
    totals = examples.agg(
        F.sum(F.length("text") * col("label")), F.sum(F.length("text"))
    ).first()
    if not totals[0] or totals[0] >= totals[1]:
        return []
    base_rate = totals[0] / totals[1]
    toxic, total = col("toxic"), col("total")

    def compute_llr(observed: Column, rate: float) -> Column:
        return when(observed > 0, observed * log(observed / (total * rate))).otherwise(
            0
        )

    ranked_terms = (
        examples.select("text", "label")
        .mapInArrow(_count_terms, "term STRING, toxic DOUBLE, total DOUBLE")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .withColumn(
            "evidence",
            compute_llr(toxic, base_rate) + compute_llr(total - toxic, 1 - base_rate),
        )
        .filter(toxic >= max(min_precision, base_rate) * total)
        .filter(col("evidence") >= min_llr)
        .orderBy(F.round("evidence", 6).desc(), "term")
    )
    return [row.term for row in ranked_terms.collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = tokenize_lowercase(texts)
            labels = batch["label"][rows].to_numpy()
            doc_idx, word_ids, _ = _count_distinct_pairs(
                offsets_to_group_ids(words.offsets), words.ids
            )
            for word_to_term in _iter_words_and_stems(words.vocabulary):
                encoded = word_to_term.dictionary_encode(null_encoding="encode")
                term_doc_idx, term_idx, counts = _count_distinct_pairs(
                    doc_idx, encoded.indices.to_numpy()[word_ids]
                )
                weights = np.minimum(counts, _MAX_HITS_PER_DOCUMENT)
                yield pa.record_batch(
                    {
                        "term": encoded.dictionary.cast(pa.string()),
                        "toxic": np.bincount(
                            term_idx, weights * labels[term_doc_idx]
                        ).astype(float),
                        "total": np.bincount(term_idx, weights).astype(float),
                    }
                ).drop_null()


def _count_distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(high << 32 | low, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
