"""Tests for forecast filtering, ranking and output formats."""

import json
from datetime import date

import pytest

from shelfcast.models.scorers import RuleScorer
from shelfcast.operators.forecast import build_daily_rankings
from shelfcast.operators.history import load_history
from shelfcast.operators.metrics import class_report
from shelfcast.parameters import ForecastRequest
from shelfcast.plans.requests import answer_forecast_requests
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.outputs import publish_json, get_published_path
from shelfcast.sources.scratch import create_small_df
from tests import shops
from tests.comparing import read_published_text


@pytest.fixture(scope="module")
def weekend_lists(spark, tmp_path_factory):
    """Return a factory for weekend top-3 rankings of products 1 to 5 with fixed probabilities."""
    tables = shops.make_sales_tables([5, 4, 3, 2, 1], [(1, date(2024, 1, 5))])
    data_dir = shops.write_shop(tmp_path_factory.mktemp("weekend"), tables)
    history = load_history(read_sales(spark, data_dir))
    saturday_scores = "0.9, 0.50004, 0.5, 0.5, 0.12345"
    sunday_scores = "0.03125, 0.12345, 0, 0, 0.4999"
    scorer = RuleScorer(
        f"if(day_of_week = 5, array({saturday_scores}), array({sunday_scores}))[product_id - 1]"
    )
    return lambda min_probability: build_daily_rankings(
        history, scorer, ForecastRequest(2, 3, min_probability)
    )


def test_json_keeps_null_fields(spark, tmp_path):
    publish_json(
        create_small_df(spark, [("ok", None)], "status string, first_day string"),
        tmp_path,
    )
    assert json.loads(read_published_text(spark, tmp_path)) == {
        "status": "ok",
        "first_day": None,
    }


def test_rejected_requests_are_quarantined_with_invalid_parameter_names(
    spark, tmp_path
):
    requests = [
        (1, shops.CHANGED_AT, "2"),
        *[(2, shops.CHANGED_AT, "0", "5", "high")] * 2,
    ]
    tables = {**shops.FIVE_DAY_TABLES, "forecast_requests": requests}
    responses_df = answer_forecast_requests(
        spark, shops.write_shop(tmp_path / "data", tables), tmp_path
    )
    assert [row.request_id for row in responses_df.collect()] == [1, 1]
    rejected_df = spark.read.parquet(
        get_published_path(spark, f"{tmp_path}/rejected_requests")
    )
    assert rejected_df.collect() == [(2, ["horizon_days", "min_probability"])]
