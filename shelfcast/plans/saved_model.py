"""Shared helpers that load a saved model and the required history, then run inference."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.saved import ModelReference
from shelfcast.operators.forecast import build_daily_rankings, forecast
from shelfcast.operators.history import load_history_during, load_recent_history
from shelfcast.operators.panel import build_feature_rows
from shelfcast.parameters import HORIZON_DAYS, ForecastRequest
from shelfcast.periods import Period
from shelfcast.sources.inputs import Source, read_sales


def saved_model_forecast(
    spark: SparkSession, source: Source, horizon_days: int, model: ModelReference
) -> DataFrame:
    """Forecast every product for the days following the source's sales history."""
    HORIZON_DAYS.check(horizon_days)
    forest = model.load(spark, source)
    return forecast(
        load_recent_history(read_sales(spark, source)), forest, horizon_days
    )


def saved_model_lists(
    spark: SparkSession, source: Source, request: ForecastRequest, model: ModelReference
) -> DataFrame:
    """Build daily product rankings for the days following the source's sales history."""
    forest = model.load(spark, source)
    return build_daily_rankings(
        load_recent_history(read_sales(spark, source)), forest, request
    )


def saved_model_scores(
    spark: SparkSession, source: Source, period: Period, model: ModelReference
) -> DataFrame:
    """Return the feature rows for ``period`` with their predicted ``sale_probability``."""
    forest = model.load(spark, source)
    return forest.score(
        build_feature_rows(load_history_during(read_sales(spark, source), period))
    )
