"""Tests for saving training runs and serving forecasts from the model store."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import (
    InvalidParameterError,
    ModelUnavailableError,
    WeakModelError,
)
from shelfcast.models.fitting import ForestSettings
from shelfcast.models.saved import load_saved_forest
from shelfcast.models.store import ModelStore
from shelfcast.models.training import train
from shelfcast.operators.forecast import forecast
from shelfcast.operators.history import load_history
from shelfcast.plans import model_lifecycle
from shelfcast.sources.inputs import read_sales
from tests import shops
from tests.comparing import assert_same_rows, get_file_mtimes

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=4)
UNTRAINED_STATUS = ("ok", False, None, None, None)


@pytest.fixture(scope="module")
def run(spark, sample_shop):
    return train(
        load_history(read_sales(spark, sample_shop)), settings=SMALL_FOREST_SETTINGS
    )


def test_empty_store_reports_untrained_and_cannot_forecast(spark, tmp_path):
    assert model_lifecycle.stored_model_status(spark, tmp_path).collect() == [
        UNTRAINED_STATUS
    ]
    with pytest.raises(ModelUnavailableError):
        model_lifecycle.stored_model_forecast(spark, tmp_path)


def test_stored_run_forecast_matches_fitted_model(spark, run, tmp_path):
    ModelStore(spark, tmp_path).save(run)
    stored_run = ModelStore(spark, tmp_path).current()
    assert_same_rows(
        forecast(stored_run.history(), stored_run.forest(), 30).drop("trail"),
        forecast(run.history, run.fitted.forest, 30).drop("trail"),
    )


def test_exported_run_loads_as_saved_model(spark, run, tmp_path):
    ModelStore(spark, tmp_path).save(run)
    data_dir = tmp_path / "data"
    for name in (None, "again"):
        model_lifecycle.stored_model_export(spark, tmp_path, data_dir, name)
    with pytest.raises(InvalidParameterError, match="already"):
        model_lifecycle.stored_model_export(spark, tmp_path, data_dir, "again")
    (tmp_path / "forest_trees.parquet").touch()
    with pytest.raises(InvalidParameterError, match="must be a folder"):
        model_lifecycle.stored_model_export(spark, tmp_path, tmp_path)

    default_export, named_export = (
        load_saved_forest(spark, data_dir, name) for name in ("run_1", "again")
    )
    assert (
        default_export.trees.union(named_export.trees)
        .select("tree_id")
        .distinct()
        .count()
        == 10
    )
    assert_same_rows(
        forecast(run.history, named_export, 3),
        forecast(run.history, run.fitted.forest, 3),
    )


def test_failed_save_leaves_store_unchanged(spark, run, tmp_path, caplog):
    store = ModelStore(spark, tmp_path)
    failing_df = run.history.totals.filter(
        F.assert_true(F.isnull("day"), "disk lost").isNull()
    )
    failing_run = replace(run, history=replace(run.history, totals=failing_df))

    assert not store.try_update(lambda: failing_run)
    assert store.status().collect() == [UNTRAINED_STATUS]
    assert store.try_update(lambda: run)
    active_run = store.current()
    assert not store.try_update(lambda: failing_run)
    assert store.current() == active_run
    assert "disk lost" in caplog.text


def test_status_stays_untrained_if_startup_training_fails(spark, tmp_path):
    data_dir = shops.write_shop(tmp_path, {**shops.FIVE_DAY_TABLES, "products": []})
    stages = model_lifecycle.model_status(spark, data_dir).collect()
    assert {row[1:] for row in stages} == {UNTRAINED_STATUS}


def test_retraining_replaces_startup_model_and_history(spark, tmp_path):
    changes = {
        "product_changes": [(1, shops.CHANGED_AT, "insert", 99)],
        "detail_changes": [(1, shops.CHANGED_AT, "insert", 12, 7, 99, 1)],
    }
    data_dir = shops.write_shop(tmp_path / "data", shops.FIVE_DAY_TABLES | changes)
    started_at = datetime.now()

    stages_df = model_lifecycle.model_status(
        spark, data_dir, tmp_path, settings=SMALL_FOREST_SETTINGS
    )
    before, trained, restarted = stages_df.collect()
    assert before == ("before", *UNTRAINED_STATUS)
    assert (trained.is_trained, trained.history_rows) == (True, 15)
    assert restarted[1:] == trained[1:]

    retrained = model_lifecycle.retrain_model(
        spark, data_dir, tmp_path, settings=SMALL_FOREST_SETTINGS
    ).first()
    assert retrained[:4] == (
        "ok",
        "Modelo reentrenado correctamente",
        48,
        date(2024, 1, 9),
    )
    assert started_at < trained.updated_at < retrained.updated_at < datetime.now()
    status = model_lifecycle.stored_model_status(spark, tmp_path).first()
    assert status == ("ok", True, retrained.updated_at, 48, retrained.accuracy)
    forecast_df = model_lifecycle.stored_model_forecast(spark, tmp_path, horizon_days=2)
    assert sorted(forecast_df["day", "run_id", "product_count"].collect()) == [
        (date(2024, 1, 10), 2, 4),
        (date(2024, 1, 11), 2, 4),
    ]


@pytest.mark.parametrize("job", [model_lifecycle.retrain_model])
def test_model_far_below_baseline_is_not_promoted(spark, run, tmp_path, job):
    # Odd product IDs sell only in the training period; even IDs sell only in the holdout period.
    days = shops.days_between(date(2023, 12, 31), date(2024, 6, 30))
    sales = [
        (product + (day.year == 2024), day)
        for product in range(1, 40, 2)
        for day in days
    ]
    data_dir = shops.write_shop(
        tmp_path / "data", shops.make_sales_tables(range(1, 41), sales)
    )
    active_run = ModelStore(spark, tmp_path / "output").save(run)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(WeakModelError, match="ROC area"):
        job(spark, data_dir, tmp_path / "output", settings=SMALL_FOREST_SETTINGS)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert ModelStore(spark, tmp_path / "output").current() == active_run
