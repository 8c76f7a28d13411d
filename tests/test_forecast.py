"""Tests for the recursive forecast and the tables that store it."""

from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from shelfcast.functions.features import FEATURES
from shelfcast.models.saved import load_saved_forest
from shelfcast.models.scorers import PipelineScorer, RuleScorer
from shelfcast.operators.forecast import forecast
from shelfcast.operators.history import load_history
from shelfcast.operators.panel import build_feature_rows
from shelfcast.sources.inputs import read_sales
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def history(spark, sample_shop):
    return load_history(read_sales(spark, sample_shop))


@pytest.fixture(scope="module")
def forest(spark, sample_shop):
    return load_saved_forest(spark, sample_shop)


def test_predictions_update_lag_features_for_later_days(spark, five_day_shop):
    score_sql = "8 * product_id + 16 * sold_lag_1 + 4 * sold_last_7 + sold_last_30 + 12 * is_weekend"
    scorer = RuleScorer(F.expr(score_sql) / 64)
    forecast_df = forecast(load_history(read_sales(spark, five_day_shop)), scorer, 6)
    assert [
        row.sale_probability * 64
        for row in forecast_df.orderBy("product_id", "day").collect()
    ] == [
        *(18, 18, 18, 26, 26, 14),
        *(21, 21, 21, 29, 29, 17),
        *(24, 24, 24, 36, 57, 50),
    ]


def test_probabilities_match_rescored_output_features(history, forest):
    origins = [date(2023, 12, 20), date(2024, 2, 15), date(2024, 12, 20)]
    rows = forest.score(
        forecast(history, forest, 30, origins), name="rescored"
    ).collect()
    assert {row.sold for row in rows} == {0, 1}
    assert all(row.rescored == row.sale_probability for row in rows)


def test_short_forecast_is_prefix_of_long_forecast(history, forest):
    short_df, long_df = (
        forecast(history, forest, days).drop("trail") for days in (4, 30)
    )
    assert_same_rows(short_df, long_df.filter("step <= 4"))


def test_forecast_supports_mllib_classifiers(spark, patterned_shop):
    history = load_history(read_sales(spark, patterned_shop))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        DecisionTreeClassifier(labelCol="sold", maxDepth=10),
    ]
    scorer = PipelineScorer(Pipeline(stages=stages).fit(build_feature_rows(history)))
    sales_df = (
        forecast(history, scorer, 7)
        .filter("sold = 1")
        .select("product_id", "day_of_week")
    )
    assert set(sales_df.collect()) == {(1, day) for day in range(7)} | {
        (2, 5),
        (2, 6),
        (3, 0),
    }
