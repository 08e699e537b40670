"""Generative model that turns votes from noisy labeling functions (LFs) into label probabilities.

Based on Ratner et al., "Data Programming" (2016). Each LF fires or abstains with a probability
that depends on the latent label and on at most one other LF. These dependencies form a Chow-Liu
forest, so correlated LFs are not counted as independent evidence.
"""

from typing import NamedTuple

import numpy as np

from tickerloom.llm.fitting import sigmoid

_SMOOTHING = 0.05
_EM_ITERATIONS = 100

# Weaker correlations are not modelled, as they may only reflect errors in the estimated labels.
_MIN_CORRELATION = 0.25


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``chances`` is the conditional probability table, indexed ``[lf, label, parent vote, vote]``.
    A root LF is its own parent. ``accuracies`` is each LF's precision, and ``correlations`` holds
    the pairwise LF correlations conditional on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray


def posterior(model: LabelModel, votes: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row of votes."""
    votes, lf_ids = votes.astype(np.intp), np.arange(votes.shape[1])
    log_ratios = np.log(model.chances[:, 1] / model.chances[:, 0])
    total_log_ratio = log_ratios[lf_ids, votes[:, model.parents], votes].sum(axis=1)
    return sigmoid(np.log(model.prior[1] / model.prior[0]) + total_log_ratio)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximization on vote patterns and their counts.

    ``labels`` holds the ground-truth label for each count, or NaN if unknown. No labels are
    required as long as the LFs fire more often on positive rows.
    """
    probs = 1 - 0.98 * 0.5 ** votes.sum(axis=1)
    for _ in range(_EM_ITERATIONS):
        model = _maximization_step(
            votes, counts, np.where(np.isnan(labels), probs, labels)
        )
        prev_probs, probs = probs, posterior(model, votes)
        if np.allclose(prev_probs, probs, atol=1e-5):
            break
    return model


def _maximization_step(
    votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
) -> LabelModel:
    lf_ids = np.arange(votes.shape[1])
    weights = counts * np.stack([1 - probs, probs])
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_ids))
        .astype(float)
    )
    # joint[label, lf_i, vote_i, lf_j, vote_j]
    joint = (
        np.stack([(one_hot.T * weight) @ one_hot for weight in weights]) + _SMOOTHING
    )
    joint = joint.reshape(2, len(lf_ids), 2, len(lf_ids), 2)
    marginals = joint[:, :, :, 0].sum(axis=3)
    totals = joint[:, 0, :, 0].sum(axis=(1, 2))

    independent_joint = np.einsum("yia,yjb,y->yiajb", marginals, marginals, 1 / totals)
    covariance = (joint - independent_joint)[:, :, 1, :, 1].sum(axis=0)
    std = np.sqrt((marginals.prod(axis=2) / totals[:, None]).sum(axis=0))
    correlations = covariance / np.outer(std, std)
    gains = (joint * np.log(joint / independent_joint)).sum(axis=(0, 2, 4))
    # Bayesian information criterion (BIC) penalty for the two parameters a dependency adds.
    gains -= np.log1p(totals.sum())
    parents = _maximum_spanning_forest(
        gains * (np.abs(correlations) >= _MIN_CORRELATION)
    )

    child_counts = joint[:, parents, :, lf_ids]
    root_counts = marginals.transpose(1, 0, 2)[:, :, None]
    vote_counts = np.where(
        (parents == lf_ids)[:, None, None, None], root_counts, child_counts
    )
    return LabelModel(
        prior=totals / totals.sum(),
        parents=parents,
        chances=vote_counts / vote_counts.sum(axis=3, keepdims=True),
        accuracies=marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=correlations,
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
