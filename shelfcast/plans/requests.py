"""Jobs that process the forecast request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.saved import DEFAULT_MODEL, ModelReference
from shelfcast.operators.requests import build_responses_by_day, parse_requests
from shelfcast.parameters import MAX_FORECAST_REQUEST
from shelfcast.plans.saved_model import saved_model_lists
from shelfcast.sources.inputs import read_table
from shelfcast.sources.outputs import publish_table
from shelfcast.sources.scratch import materialize, resolve_output_dir


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw requests, apply defaults and flag malformed or out-of-range parameters."""
    return parse_requests(read_table(spark, data_dir, "forecast_requests"))


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Serve all valid requests from a single forecast.

    Each response uses its request's horizon, product limit and minimum probability. Rejected
    requests are written to a separate table with the parameters that failed validation.
    """
    rankings_df = saved_model_lists(spark, data_dir, MAX_FORECAST_REQUEST, model)
    parsed_df = materialize(validate_forecast_requests(spark, data_dir))
    rejected_df = parsed_df.filter(~F.col("is_valid")).select(
        "request_id", "bad_parameters"
    )
    publish_table(
        rejected_df, f"{resolve_output_dir(spark, output_dir)}/rejected_requests"
    )
    return build_responses_by_day(parsed_df, rankings_df)
