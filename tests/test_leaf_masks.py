"""Test that shared lookup tables for features with few thresholds match per-feature lookups."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.functions.features import FEATURES
from shelfcast.models import tree_arrays
from shelfcast.models.tree_arrays import TreeArrays
from tests import shops


def make_random_forest(tree_count: int, depth: int) -> TreeArrays:
    rng = random.Random(3)
    trees = [shops.make_random_tree(rng, depth, 0) for _ in range(tree_count)]
    # Use random node values so floating-point rounding exposes changes in summation order.
    trees = [[(*node[:-1], rng.random()) for node in nodes] for nodes in trees]
    return TreeArrays(pa.array(trees, shops.TREE_NODES_TYPE), FEATURES)


def test_row_requires_fewer_lookups_than_features():
    masks = make_random_forest(100, 6)._masks
    assert masks.intervals(np.zeros((1, len(FEATURES)))).size < len(FEATURES)


@pytest.mark.parametrize("tree_count", [1, 100, 1_000])
def test_shared_table_size_is_bounded_for_any_tree_count(tree_count):
    masks = make_random_forest(tree_count, 4)._masks
    shared_tables = [
        table for table, group in zip(masks._tables, masks._groups) if len(group) > 1
    ]
    assert 0 < max(table.nbytes for table in shared_tables) <= 256 << 10
    assert sorted(f for group in masks._groups for f in group) == list(
        range(len(FEATURES))
    )


@pytest.mark.parametrize("row_count", [0, 1, 2_000])
@pytest.mark.parametrize("tree_count, depth", [(3, 0), (100, 6), (10, 8)])
def test_grouped_lookups_match_separate_lookups_on_edge_cases(
    monkeypatch, tree_count, depth, row_count
):
    rng = np.random.default_rng(4)
    low, high = np.array([shops.FEATURE_RANGES[name] for name in FEATURES]).T
    rows = rng.integers(2 * low - 2, 2 * high + 3, (row_count, len(FEATURES))) / 2
    for non_finite_value in (np.nan, np.inf, -np.inf):
        rows[rng.random(rows.shape) < 0.02] = non_finite_value
    rows = np.concatenate([rows, rows[:50]])

    grouped = make_random_forest(tree_count, depth)
    singleton_groups = [[feature] for feature in range(len(FEATURES))]
    monkeypatch.setattr(tree_arrays, "_groups_within", lambda *_: singleton_groups)
    separate = make_random_forest(tree_count, depth)
    for values in (grouped.share, grouped.path_credits()):
        assert np.array_equal(
            grouped.leaf_sums(rows, values), separate.leaf_sums(rows, values)
        )
