"""A linear-chain conditional random field, vectorized over a batch of sequences.

Based on Lafferty et al., "Conditional Random Fields" (2001). Sequences are concatenated, and
sequence ``i`` starts at ``offsets[i]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickerloom.llm.fitting import minimize
from tickerloom.llm.slabs import offsets_to_group_ids


class LinearChainCRF(NamedTuple):
    """CRF weights, indexed as ``emission[feature, label]`` and ``transition[label, next]``."""

    emission: np.ndarray
    transition: np.ndarray


def _iter_timestep_indices(
    offsets: np.ndarray, backward: bool = False
) -> Iterator[np.ndarray]:
    """Yield all sequences' indices at each timestep after the first, optionally in reverse."""
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths)]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))
    timesteps = range(1, lengths.max(initial=0))
    for timestep in reversed(timesteps) if backward else timesteps:
        yield starts[: num_active[timestep]] + timestep


def viterbi(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label path for each sequence. Ties go to the lower label."""
    best_scores = features @ model.emission
    backpointers = np.zeros(best_scores.shape, np.intp)
    for indices in _iter_timestep_indices(offsets):
        path_scores = best_scores[indices - 1, :, None] + model.transition
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in _iter_timestep_indices(offsets, backward=True):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return labels


def crf_loss(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, LinearChainCRF]:
    """Return the negative log-likelihood and its gradient. Sequences must be non-empty."""
    scores = features @ model.emission
    forward = scores.copy()
    backward = np.zeros(scores.shape)
    for indices in _iter_timestep_indices(offsets):
        forward[indices] += np.logaddexp.reduce(
            forward[indices - 1, :, None] + model.transition, 1
        )
    for indices in _iter_timestep_indices(offsets, backward=True):
        next_scores = (scores[indices] + backward[indices])[:, None]
        backward[indices - 1] = np.logaddexp.reduce(model.transition + next_scores, 2)
    log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], 1)
    forward -= log_partition[offsets_to_group_ids(offsets), None]

    non_initial = np.delete(np.arange(len(labels)), offsets[:-1])
    observed = np.eye(len(model.transition))[labels]
    observed_pairs = observed[non_initial - 1].T @ observed[non_initial]
    expected = np.exp(forward + backward)
    expected_pairs = np.exp(
        forward[non_initial - 1, :, None]
        + model.transition
        + (scores + backward)[non_initial, None]
    ).sum(axis=0)
    loss = (
        log_partition.sum()
        - np.vdot(scores, observed)
        - np.vdot(model.transition, observed_pairs)
    )
    return loss, LinearChainCRF(
        features.T @ (expected - observed), expected_pairs - observed_pairs
    )


def fit_crf(
    prior: LinearChainCRF,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    penalties: tuple[float, float],
) -> LinearChainCRF:
    """Fit a CRF with L2 ``penalties`` (emission, transition) on deviation from ``prior``."""
    prior_weights = np.vstack(prior)
    split = [len(prior.emission)]
    penalty = np.repeat(penalties, list(map(len, prior)))[:, None]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = LinearChainCRF(*np.split(weights, split))
        loss, gradient = crf_loss(model, features, labels, offsets)
        delta = weights - prior_weights
        return (
            loss + (penalty * delta**2).sum() / 2,
            np.vstack(gradient) + penalty * delta,
        )

    return LinearChainCRF(*np.split(minimize(objective, prior_weights), split))
