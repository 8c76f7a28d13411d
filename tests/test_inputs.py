"""Test that jobs read only the tables they require."""

import pytest

from shelfcast.cli import JOBS
from shelfcast.models.fitting import ForestSettings
from tests.own_tables import SHOP_TABLES, make_data_dir_with_tables

# Jobs with reference SQL already run with only their required tables in the SQL comparison tests.
OTHER_JOBS = """
    approx_active_products approx_best_sellers approx_quantity_quantiles approx_probability_cutoffs
    calibrated_forecast probability_calibration stored_model_forecast serve_across_retrains
""".split()


def test_retraining_treats_missing_change_log_as_empty(spark, sample_shop, tmp_path):
    data_dir = make_data_dir_with_tables(
        [*SHOP_TABLES, "detail_changes"], sample_shop, tmp_path
    )
    result_df = JOBS["retrain_model"](
        spark, data_dir, settings=ForestSettings(trees=5, max_depth=4)
    )
    assert result_df.first().status == "ok"
