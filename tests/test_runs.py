"""Tests for batched tree traversal of runs: consecutive rows that differ only in product ID."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.cli import JOBS
from shelfcast.functions.features import FEATURES, LAG_FEATURES
from shelfcast.models import tree_arrays
from shelfcast.models.forest import Forest
from shelfcast.models.saved import load_saved_forest
from shelfcast.models.tree_arrays import TreeArrays
from shelfcast.sources.inputs import read_sales
from tests import shops
from tests.test_cases import FEW_BINS_SETTINGS, write_high_cardinality_shop


def make_deep_trees(max_depth: int | None = None) -> TreeArrays:
    """Build one single-leaf tree and three unbalanced trees.

    About half of the split thresholds fall exactly on a feature value.
    """
    rng = np.random.default_rng(1)

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node_index = len(nodes)
        node = {"sale_share": rng.random()}
        nodes.append(node)
        if depth > 8 or (depth and rng.random() > 0.05):
            feature = FEATURES[max(rng.integers(-3, len(FEATURES)), 0)]
            threshold = rng.integers(400 if feature == "product_id" else 4) / 2
            node.update(feature=feature, threshold=threshold)
            node.update(
                left_child=build_subtree(nodes, depth - 1),
                right_child=build_subtree(nodes, depth - 1),
            )
        return node_index

    trees = [[], [], [], []]
    for nodes, depth in zip(trees, (12, 0, 12, 12)):
        build_subtree(nodes, depth)
    return TreeArrays(pa.array(trees), FEATURES, max_depth)


def make_product_range_forest(spark, data_dir) -> Forest:
    """Build decision stumps that split the high-cardinality shop's product IDs into five ranges."""
    leaves = [(*[None] * 4, 0.25), (*[None] * 4, 0.75)]
    trees = [
        (n, "current", [("product_id", 35.0 * n, 1, 2, 0.5), *leaves])
        for n in range(1, 5)
    ]
    data_dir.mkdir()
    return load_saved_forest(
        spark, shops.write_shop(data_dir, {"forest_trees": trees}), "current"
    )


@pytest.mark.parametrize("max_depth", [None, 0, 3])
def test_batched_leaf_sums_match_per_row_traversal(monkeypatch, max_depth):
    monkeypatch.setattr(tree_arrays, "_MOST_MASK_WORDS_PER_TREE", 0)
    monkeypatch.setattr(tree_arrays, "_CHUNK_CELLS", 150)
    trees = make_deep_trees(max_depth)
    rng = np.random.default_rng(2)
    rows = np.array(
        [
            [product_id, *other_features]
            for other_features in rng.integers(3, size=(30, len(FEATURES) - 1))
            for product_id in np.sort(rng.integers(-5, 205, rng.integers(1, 80)))
        ],
        dtype=float,
    )
    rows[40, 0] = rows[90, 3] = np.nan
    values = (trees.share, trees.path_credits())
    expected = [
        np.concatenate([trees.leaf_sums(row[None], v) for row in rows]) for v in values
    ]

    monkeypatch.delattr(TreeArrays, "_walk")
    for node_values, expected_sums in zip(values, expected):
        assert np.array_equal(trees.leaf_sums(rows, node_values), expected_sums)


def test_startup_training_scores_holdout_rows_in_contiguous_runs(
    spark, tmp_path, monkeypatch
):
    scored_rows, original_score = [], Forest.score

    def score_spy(forest, df):
        scored_rows.extend(df.select("day", *LAG_FEATURES).collect())
        return original_score(forest, df)

    monkeypatch.setattr(Forest, "score", score_spy)
    status_df = JOBS["model_status"](
        spark, write_high_cardinality_shop(tmp_path), settings=FEW_BINS_SETTINGS
    )
    assert status_df.filter("is_trained").count() == 2
    assert len(list(groupby(scored_rows))) == len(set(scored_rows)) < len(scored_rows)
