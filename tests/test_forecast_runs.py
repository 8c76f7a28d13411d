"""Test that forecasting groups each day's products into runs regardless of input order."""

from datetime import date

import numpy as np
import pyarrow as pa

from shelfcast.functions.features import LAG_WINDOWS, SALE_THRESHOLD
from shelfcast.models.tree_arrays import TreeArrays, forecast_probabilities
from tests.test_runs import make_deep_trees


def test_batched_forecast_matches_per_product_forecasts(monkeypatch):
    trees = make_deep_trees()
    rng = np.random.default_rng(3)
    input_columns = [
        pa.array(rng.permutation(600) - 200),
        pa.array([date(2024, 12, 30), date(2025, 1, 1)] * 300),
        pa.array(rng.choice([0, 0b1, 0b110], 600)),
    ]
    params = (4, tuple(LAG_WINDOWS.values()), SALE_THRESHOLD)
    expected = [
        forecast_probabilities(
            trees, [column[i : i + 1] for column in input_columns], *params
        )
        for i in range(600)
    ]

    monkeypatch.delattr(TreeArrays, "_walk")
    assert np.array_equal(
        forecast_probabilities(trees, input_columns, *params), np.concatenate(expected)
    )
