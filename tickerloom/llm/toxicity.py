"""Toxicity classification with weak supervision.

Labelling functions (lexicons and regex patterns) vote on every document. A label model estimates
their accuracies and correlations from the whole corpus. Its posterior labels then train a linear
classifier, which also learns weights for terms that no labelling function covers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from tickerloom.llm.fitting import (
    SPARSE_ROW_SCHEMA,
    SparseMatrix,
    bounded_labels,
    fit_logistic,
    sample_texts,
    sigmoid,
)
from tickerloom.llm.label_model import LabelModel, fit_label_model, posterior
from tickerloom.llm.slabs import add_text_features
from tickerloom.llm.voters import (
    SEED_LABELLING_FUNCTIONS,
    Lexicon,
    LabellingFunctions,
    apply_labelling_functions,
    tokenize_lowercase,
    mine_discriminative_terms,
    compute_term_densities,
)
from tickerloom.sources.scratch import Scratch

MAX_EXAMPLES = 12_000

# Votes are encoded as an integer bitmask, so n functions give at most 2**n distinct vote patterns.
MAX_LABELLING_FUNCTIONS = 20

# Mined terms also have benign uses, so they vote on density (matches per 100 words).
_MINED_DENSITY_THRESHOLDS = (0.5, 0.75, 1.0, 1.25)
_MIN_PRECISION = 0.45
_MIN_LOG_LIKELIHOOD_RATIO = 12

# Prior weights for the classifier: two seed terms are enough to classify a short text as toxic.
# Other terms start lower because a mined word also matches several stems, each adding weight.
_SEED_WEIGHT = 6.0
_LEARNED_WEIGHT = 1.0
_WEIGHT_OF_ANY_TEXT = -4.0
_MAX_DENSITY = 3
_REG_PARAM = 0.3
_SLAB_BYTES = 1 << 20


class ToxicityModel(NamedTuple):
    """Classifier terms and weights, with the labelling functions and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    voters: LabellingFunctions
    label_model: LabelModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_functions: LabellingFunctions = SEED_LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and ``labels`` (``doc_id``, ``toxic``), which may be empty.

    Up to ``max_examples`` labelled documents are used to mine additional lexicons and to supervise
    the label model, which is fitted on vote counts from all documents. The classifier is trained
    on up to ``max_examples`` documents, using posterior labels where no label is known. Its
    vocabulary is the lexicon terms plus any discriminative terms mined from those labels. Null and
    conflicting labels are ignored.
    """
    known_labels = bounded_labels(labels, "toxic", max_examples)
    corpus = docs.select("doc_id", col("text").cast("string")).join(
        known_labels, "doc_id", "left"
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled_df = corpus.filter(col("label").isNotNull()).select("text", "label")
        examples = sample_texts(labelled_df, max_examples, scratch)
        mined_terms = mine_discriminative_terms(
            examples, _MIN_PRECISION, _MIN_LOG_LIKELIHOOD_RATIO
        )
        labelling_functions = _add_mined_lexicons(seed_functions, mined_terms)
        label_model = _fit_on_votes(corpus, labelling_functions)

        def predict_soft_labels(texts: pa.Array) -> dict:
            return {
                "posterior": posterior(
                    label_model, apply_labelling_functions(texts, labelling_functions)
                )
            }

        sample_df = sample_texts(corpus.select("text", "label"), max_examples, scratch)
        posterior_df = add_text_features(
            sample_df, predict_soft_labels, "posterior DOUBLE", _SLAB_BYTES
        )
        label = coalesce("label", "posterior").alias("label")
        train_df = scratch.table(posterior_df.select("text", label))
        extra_terms = mine_discriminative_terms(
            train_df, _MIN_PRECISION, _MIN_LOG_LIKELIHOOD_RATIO
        )
        terms = sorted(
            {*extra_terms}.union(
                *(lexicon.terms for lexicon in labelling_functions.lexicons.values())
            )
        )
        features_df = add_text_features(
            train_df,
            lambda texts: _extract_features(texts, terms).to_columns(),
            SPARSE_ROW_SCHEMA,
            _SLAB_BYTES,
        )
        train_table = (
            features_df.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
        )
    features = SparseMatrix.from_columns(train_table, len(terms) + 1)
    is_seed = np.isin(
        terms,
        [
            term
            for lexicon in seed_functions.lexicons.values()
            for term in lexicon.terms
        ],
    )
    prior = np.append(
        np.where(is_seed, _SEED_WEIGHT, _LEARNED_WEIGHT), _WEIGHT_OF_ANY_TEXT
    )
    weights = fit_logistic(
        features, train_table["label"].to_numpy(), _REG_PARAM, prior=prior
    )
    return ToxicityModel(terms, weights, labelling_functions, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] computed over the full text; higher means more likely toxic.

    The score depends only on the text, so identical texts and duplicate rows score the same. Null
    and empty texts score 0. Empty input gives empty output, and an existing ``score`` column is
    overwritten.
    """
    terms, weights = model.terms, model.weights

    def compute_scores(texts: pa.Array) -> dict:
        features = _extract_features(texts, terms)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        return {"score": sigmoid(features @ weights) * has_words}

    return add_text_features(docs, compute_scores, "score DOUBLE", _SLAB_BYTES)


def _extract_features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    """Return capped term densities, plus a final intercept column set for texts with any words."""
    words = tokenize_lowercase(texts)
    doc_idx, term_idx, densities = compute_term_densities(words, terms)
    non_empty_docs = np.flatnonzero(np.diff(words.offsets))
    row_ends = np.searchsorted(doc_idx, non_empty_docs, "right")
    return SparseMatrix(
        rows=np.insert(doc_idx, row_ends, non_empty_docs),
        places=np.insert(term_idx, row_ends, len(terms)),
        values=np.insert(np.minimum(densities, _MAX_DENSITY), row_ends, 1),
        shape=(len(texts), len(terms) + 1),
    )


def _add_mined_lexicons(
    seed_functions: LabellingFunctions, terms: list[str]
) -> LabellingFunctions:
    """Add two lexicons per density threshold: all mined terms and their top-ranked half."""
    mined_lexicons = {
        f"{name}_{density}": Lexicon(term_subset, density)
        for name, term_subset in (
            ("mined", terms),
            ("best_mined", terms[: len(terms) // 2]),
        )
        for density in _MINED_DENSITY_THRESHOLDS
        if term_subset
    }
    return LabellingFunctions(
        seed_functions.lexicons | mined_lexicons, seed_functions.patterns
    )


def _fit_on_votes(
    corpus: DataFrame, labelling_functions: LabellingFunctions
) -> LabelModel:
    bit_values = 1 << np.arange(
        len(labelling_functions.lexicons) + len(labelling_functions.patterns)
    )
    if len(bit_values) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There may be {MAX_LABELLING_FUNCTIONS} voters at most, the mined ones included"
        )

    def encode_votes(texts: pa.Array) -> dict:
        return {
            "votes": apply_labelling_functions(texts, labelling_functions) @ bit_values
        }

    votes_df = add_text_features(corpus, encode_votes, "votes BIGINT", _SLAB_BYTES)
    vote_counts = votes_df.groupBy("votes", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes = vote_counts["votes"].to_numpy()[:, None] & bit_values > 0
    return fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )
