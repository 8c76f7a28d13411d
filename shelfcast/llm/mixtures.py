"""Estimate mixture proportions by expectation-maximization (EM), vectorized across documents."""

from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges

# Lower bound on proportions, to keep float32 arithmetic fast and sufficiently accurate.
_MIN_SHARE = 1e-12


class Samples(NamedTuple):
    """Word likelihoods for a batch of documents.

    ``likelihoods`` has shape (components, words), and ``weights`` holds each word's sample weight.
    ``lengths`` holds each document's word count, which must be at least 1.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray


def select_mixtures(
    samples: Samples, penalty: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's mixture by penalized log-likelihood.

    Returns the selected proportions and the single-component log-likelihoods, both with shape
    (components, documents).

    The best single component is compared with mixtures of the top k components of the full
    mixture, for k = 2, 3 and so on. The search stops early for a document once even the full
    mixture's log-likelihood cannot offset the penalty for another component.
    """
    n_components = len(samples.likelihoods)
    n_docs = len(samples.lengths)
    component_penalty = penalty * np.log(
        _sum_per_document(samples, samples.weights) + 1
    )
    single_log_likelihoods = _sum_per_document(
        samples, np.log(samples.likelihoods) * samples.weights
    )
    best_scores = single_log_likelihoods.max(axis=0)
    best_proportions = (
        np.arange(n_components)[:, None] == single_log_likelihoods.argmax(axis=0)
    ).astype(float)
    full_proportions, upper_bounds = _estimate_shares(
        samples, np.ones((n_components, n_docs), bool), iterations
    )
    ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, n_components):
        active_docs = np.flatnonzero(
            upper_bounds - n_extra * component_penalty > best_scores
        )
        if not len(active_docs):
            break
        proportions, scores = _estimate_shares(
            _select_documents(samples, active_docs),
            ranks[:, active_docs] <= n_extra,
            iterations,
        )
        scores -= n_extra * component_penalty[active_docs]
        is_better = scores > best_scores[active_docs]
        best_scores[active_docs[is_better]] = scores[is_better]
        best_proportions[:, active_docs[is_better]] = proportions[:, is_better]
    return best_proportions / best_proportions.sum(axis=0), single_log_likelihoods


def _estimate_shares(
    samples: Samples, component_mask: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's mixture proportions and log-likelihood.

    Only components enabled in ``component_mask`` are used.
    """
    total_weights = np.maximum(_sum_per_document(samples, samples.weights), 1)
    proportions = (component_mask / component_mask.sum(axis=0)).astype(np.float32)
    for _ in range(iterations):
        scaled_weights = samples.weights / _compute_mixture_likelihoods(
            samples, proportions
        )
        proportions = (
            proportions
            * _sum_per_document(samples, samples.likelihoods * scaled_weights)
            / total_weights
        )
        proportions = np.maximum(proportions, _MIN_SHARE) * component_mask
    return proportions, _sum_per_document(
        samples,
        np.log(_compute_mixture_likelihoods(samples, proportions)) * samples.weights,
    )


def _compute_mixture_likelihoods(
    samples: Samples, proportions: np.ndarray
) -> np.ndarray:
    """Return the likelihood of each word under its document's mixture."""
    return np.einsum(
        "cw,cw->w", samples.likelihoods, np.repeat(proportions, samples.lengths, axis=1)
    )


def _sum_per_document(samples: Samples, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(samples.lengths)[:-1], axis=-1)


def _select_documents(samples: Samples, doc_indices: np.ndarray) -> Samples:
    lengths = samples.lengths[doc_indices]
    word_indices = concat_ranges(
        lengths_to_offsets(samples.lengths)[doc_indices], lengths
    )
    return Samples(
        samples.likelihoods.take(word_indices, axis=1),
        samples.weights[word_indices],
        lengths,
    )
