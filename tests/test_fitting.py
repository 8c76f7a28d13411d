"""Tests for random forest training."""

import random
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.features import FEATURES
from shelfcast.models import fitting
from shelfcast.models.fitting import ForestSettings, fit_forest, sample_training_rows
from shelfcast.models.training import train
from shelfcast.operators.forecast import build_daily_rankings
from shelfcast.operators.history import load_history
from shelfcast.operators.panel import build_feature_rows
from shelfcast.parameters import ForecastRequest
from shelfcast.periods import Period
from shelfcast.sources.inputs import read_sales
from tests import shops

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=5)
TRAINING_YEARS = Period.before_year(2024)


@pytest.fixture(scope="module")
def history(spark, awkward_shop):
    return load_history(read_sales(spark, awkward_shop))


@pytest.fixture(scope="module")
def fitted(history):
    return fit_forest(history, TRAINING_YEARS, SMALL_FOREST_SETTINGS)


def test_default_forest_learns_weekly_seasonality(spark, patterned_shop):
    run = train(load_history(read_sales(spark, patterned_shop)))
    assert (run.fitted.labels.rows, run.quality.row_count) == (2920, 1464)
    assert run.fitted.forest.tree_count == 100
    assert run.quality.accuracy >= 0.95


@pytest.mark.parametrize("catalog", [[5], [-(2**63), 5, 2**53, 2**53 + 1, 2**63 - 1]])
def test_deep_forest_isolates_single_product_and_day(spark, tmp_path, catalog):
    sale_days = [date(year, 1, 6) for year in range(2016, 2025)]
    tables = shops.make_sales_tables(catalog, [(5, day) for day in sale_days])
    history = load_history(read_sales(spark, shops.write_shop(tmp_path, tables)))
    deep_settings = ForestSettings(20, max_depth=30)
    forest = fit_forest(history, TRAINING_YEARS, deep_settings).forest
    scored_df = forest.score(build_feature_rows(history, Period.year(2024)))
    best, second = scored_df.orderBy(F.desc("sale_probability")).take(2)
    assert (best.product_id, best.day) == (5, sale_days[-1])
    assert best.sale_probability > second.sale_probability


def test_default_forest_learns_weekday_patterns_for_many_products(spark, tmp_path):
    rng = random.Random(0)
    weekdays = {product: rng.randrange(7) for product in range(160)}
    days = shops.days_between(date(2023, 1, 1), date(2024, 4, 29))
    sales = [(p, day) for p in weekdays for day in days if day.weekday() == weekdays[p]]
    data_dir = shops.write_shop(tmp_path, shops.make_sales_tables(weekdays, sales))
    history = load_history(read_sales(spark, data_dir))
    rankings_df = build_daily_rankings(
        history, fit_forest(history, TRAINING_YEARS).forest, ForecastRequest()
    )
    predicted_sales = [
        (p.product_id, row.day) for row in rankings_df.collect() for p in row.products
    ]
    # Random guessing would get about 7 of the 50 predictions right.
    assert (
        sum(weekdays[product] == day.weekday() for product, day in predicted_sales)
        >= 20
    )


def test_default_forest_learns_single_day_annual_peak(spark, tmp_path):
    rng = random.Random(0)
    products = range(30)
    peak = (2, 14)
    days = shops.days_between(date(2020, 1, 1), date(2024, 3, 1))
    sales = [
        (product, day)
        for product in products
        for day in days
        if rng.random() < (0.95 if (day.month, day.day) == peak else 0.05)
    ]
    data_dir = shops.write_shop(tmp_path, shops.make_sales_tables(products, sales))
    history = load_history(read_sales(spark, data_dir))
    february_df = build_feature_rows(
        history, Period(date(2024, 2, 1), date(2024, 2, 29))
    )
    scored_df = fit_forest(history, TRAINING_YEARS).forest.score(february_df)
    daily_means = dict(scored_df.groupBy("day").avg("sale_probability").collect())
    assert daily_means.pop(date(2024, *peak)) > max(daily_means.values()) + 0.1


def test_sampling_respects_row_limit_and_preserves_class_weights(history):
    capped_settings = replace(SMALL_FOREST_SETTINGS, max_training_rows=2_000)
    features_df = build_feature_rows(history, TRAINING_YEARS)
    label_counts = history.count_labels(TRAINING_YEARS)
    sample = sorted(
        sample_training_rows(features_df, label_counts, capped_settings).collect()
    )
    assert 1_500 < len(sample) <= 2_000 < label_counts.rows
    assert sum(row.sold for row in sample) == label_counts.sold
    assert sample == sorted(
        sample_training_rows(
            features_df.repartition(7), label_counts, capped_settings
        ).collect()
    )
    uncapped_settings = replace(capped_settings, max_training_rows=None)
    assert (
        sample_training_rows(features_df, label_counts, uncapped_settings).count()
        == label_counts.rows
    )

    fitted = fit_forest(history, TRAINING_YEARS, capped_settings)
    assert fitted.labels == label_counts
    assert fitted.forest.base_probability == pytest.approx(0.5, abs=0.05)


def test_class_weights_compensate_for_label_imbalance(history, fitted):
    assert fitted.labels == history.count_labels(TRAINING_YEARS)
    assert fitted.labels.sold < 0.1 * fitted.labels.rows
    assert fitted.forest.base_probability == pytest.approx(0.5, abs=0.05)


def test_constant_feature_has_zero_importance(fitted):
    assert fitted.importances["year"] == 0
    assert min(fitted.importances.values()) >= 0
    assert sum(fitted.importances.values()) == pytest.approx(1)


def test_fitted_trees_are_well_formed_and_split_on_original_product_ids(fitted):
    id_thresholds = set()
    for tree in fitted.forest.trees.collect():
        children = []
        for node_index, node in enumerate(tree.nodes):
            assert 0 <= node.sale_share <= 1
            if node.feature is None:
                assert node[:4] == (None,) * 4
            else:
                assert node.threshold is not None and node_index < min(node[2:4])
                children += node[2:4]
        assert sorted(children) == list(range(1, len(tree.nodes)))
        id_thresholds |= {
            node.threshold for node in tree.nodes if node.feature == "product_id"
        }
    # Product 7 accounts for a third of the sale lines, so the splits should isolate it.
    assert {6.5, 7.5} <= id_thresholds


def test_tree_table_scores_match_mllib_predictions(history, monkeypatch):
    export_spy = Mock(wraps=fitting._tree_table)
    monkeypatch.setattr(fitting, "_tree_table", export_spy)
    forest = fit_forest(history, Period.before_year(2025), SMALL_FOREST_SETTINGS).forest
    mllib_model = export_spy.call_args.args[1]

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    scored_df = mllib_model.transform(
        assembler.transform(forest.score(build_feature_rows(history)))
    )
    abs_diff = F.abs(F.col("prediction") - F.col("sale_probability"))
    assert scored_df.agg(F.max(abs_diff)).first()[0] < 1e-12


def test_fit_is_independent_of_future_data_and_partitioning(history, fitted, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    modified_total = F.when(F.year("day") >= 2024, -F.col("total_sold")).otherwise(
        F.col("total_sold")
    )
    modified_history = replace(
        history,
        totals=history.totals.withColumn("total_sold", modified_total).repartition(5),
    )
    refitted = fit_forest(modified_history, TRAINING_YEARS, SMALL_FOREST_SETTINGS)
    assert sorted(refitted.forest.trees.collect()) == sorted(
        fitted.forest.trees.collect()
    )


def test_truncated_forest_matches_forest_fitted_at_same_depth(history, fitted):
    shallow_forest = fit_forest(
        history, TRAINING_YEARS, replace(SMALL_FOREST_SETTINGS, max_depth=3)
    ).forest
    scored_df = shallow_forest.score(
        build_feature_rows(history, Period.year(2024)), name="shallow"
    )
    scored_df = fitted.forest.score(scored_df, name="cut", max_depth=3)
    assert (
        scored_df.agg(F.max(F.abs(F.col("cut") - F.col("shallow")))).first()[0] < 1e-12
    )


@pytest.mark.parametrize(
    "sales, reason",
    [
        ([(1, date(2024, 1, 5)), (1, date(2024, 2, 5))], "no rows to train on"),
        ([(1, date(2023, 1, 5)), (1, date(2023, 2, 5))], "holdout year"),
        ([(99, date(2023, 12, 1)), (1, date(2024, 2, 5))], "one class"),
        ([(1, date(2023, 12, 31)), (1, date(2024, 2, 5))], "one class"),
        ([], "No sale line"),
    ],
)
def test_training_raises_on_insufficient_data(spark, tmp_path, sales, reason):
    data_dir = shops.write_shop(tmp_path, shops.make_sales_tables([1], sales))
    with pytest.raises(InsufficientDataError, match=reason):
        train(load_history(read_sales(spark, data_dir)), settings=SMALL_FOREST_SETTINGS)
