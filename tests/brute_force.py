"""Brute-force reference implementations of the library's optimized algorithms."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np


def get_decision_path(
    nodes: Sequence[tuple], row: Mapping[str, float], max_depth: int | None
) -> list:
    """Return the decision tree nodes that a row visits, starting at the root."""
    path = [nodes[0]]
    while path[-1][0] is not None and len(path) - 1 != max_depth:
        feature, threshold, left, right, _ = path[-1]
        path.append(nodes[left if row[feature] <= threshold else right])
    return path


def roc_area(scores: Sequence[float], y_true: Sequence[int]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores, float)
    y_true = np.asarray(y_true) == 1
    return (np.sign(np.subtract.outer(scores[y_true], scores[~y_true])).mean() + 1) / 2


def fit_isotonic(scores: Sequence[float], y_true: Sequence[int]) -> dict[float, float]:
    """Return each score's fitted positive rate using the pool adjacent violators algorithm."""
    pools = []
    for score, pairs in groupby(sorted(zip(scores, y_true)), key=lambda pair: pair[0]):
        members, labels = [score], [label for _, label in pairs]
        while pools and _positive_rate(pools[-1][1]) > _positive_rate(labels):
            prev_members, prev_labels = pools.pop()
            members, labels = prev_members + members, prev_labels + labels
        pools.append((members, labels))
    return {
        score: float(_positive_rate(labels))
        for members, labels in pools
        for score in members
    }


def _positive_rate(labels: Sequence[int]) -> Fraction:
    return Fraction(sum(labels), len(labels))
