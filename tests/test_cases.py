"""Test that scoring each distinct feature combination once matches scoring every row."""

from datetime import date

import pytest

from shelfcast.cli import JOBS
from shelfcast.models.fitting import ForestSettings
from shelfcast.models.forest import Forest
from shelfcast.models.saved import load_saved_forest
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.scratch import create_small_df
from tests import shops

FEW_BINS_SETTINGS = ForestSettings(trees=3, max_depth=4, max_bins=4)
PRODUCTS = range(200)
DAYS = shops.days_between(date(2023, 12, 1), date(2024, 1, 20))
HOLDOUT_ROWS = len(PRODUCTS) * sum(day.year == 2024 for day in DAYS)


def write_high_cardinality_shop(data_dir) -> str:
    """Write a shop with far more products than a ``FEW_BINS_SETTINGS`` forest can distinguish."""
    sales = [
        (n, day)
        for n in PRODUCTS
        for day in DAYS
        if day.toordinal() % (1 + n // 40) == 0
    ]
    return shops.write_shop(data_dir, shops.make_sales_tables(PRODUCTS, sales))


def spy_on_scored_row_counts(monkeypatch) -> list[int]:
    """Patch ``Forest.score`` and return a list that records each call's input row count."""
    row_counts, original_score = [], Forest.score

    def count_and_score(forest, df, *args, **kwargs):
        row_counts.append(df.count())
        return original_score(forest, df, *args, **kwargs)

    monkeypatch.setattr(Forest, "score", count_and_score)
    return row_counts


@pytest.mark.parametrize(
    "feature, ranges",
    [("product_id", [0, 0, 1, 1, 2, 3]), ("month", [0, 0, 0, 0, 0, 0])],
)
def test_product_id_equal_to_threshold_falls_in_lower_range(
    spark, tmp_path, feature, ranges
):
    leaves = [(*[None] * 4, 0.25), (*[None] * 4, 0.75)]
    trees = [
        (tree_id, "current", [(feature, threshold, 1, 2, 0.5), *leaves])
        for tree_id, threshold in enumerate([5.0, 0.0, 6.5, 5.0])
    ]
    data_dir = shops.write_shop(tmp_path, {"forest_trees": trees})
    forest = load_saved_forest(spark, data_dir, "current")
    ids = [(-(2**63),), (0,), (1,), (5,), (6,), (2**63 - 1,)]
    ranges_df = forest.with_product_range(
        create_small_df(spark, ids, "product_id bigint")
    )
    assert [row.product_range for row in sorted(ranges_df.collect())] == ranges


@pytest.mark.parametrize(
    "name",
    [
        "forest_depth_tuning",
        "holdout_predictions",
        "walk_forward_validation",
        "model_status",
        "retrain_and_serve",
        "train_and_evaluate",
        "retrain_model",
    ],
)
def test_jobs_score_each_feature_combination_once(spark, tmp_path, monkeypatch, name):
    row_counts = spy_on_scored_row_counts(monkeypatch)
    options = (
        {"validation_year": 2024, "depths": (2, 4)}
        if name == "forest_depth_tuning"
        else {}
    )
    assert JOBS[name](
        spark,
        write_high_cardinality_shop(tmp_path),
        settings=FEW_BINS_SETTINGS,
        **options
    ).count()
    assert 0 < max(row_counts) <= HOLDOUT_ROWS / 10
