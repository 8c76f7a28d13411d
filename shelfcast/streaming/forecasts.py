"""Streaming jobs that score products or serve forecast requests with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.features import LAG_FEATURES, LOOKBACK_DAYS
from shelfcast.models.saved import DEFAULT_MODEL, ModelReference
from shelfcast.operators.daily import (
    PRODUCT_DAY_KEY,
    TOTALS_SCHEMA,
    add_totals,
    compute_net_totals,
    filter_to_key_range,
)
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import build_first_forecast_rows
from shelfcast.operators.ranking import probability_desc_order, with_row_number
from shelfcast.operators.requests import build_responses_by_request, parse_requests
from shelfcast.parameters import MAX_FORECAST_REQUEST
from shelfcast.plans.saved_model import saved_model_lists
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import read_table
from shelfcast.sources.scratch import materialize, resolve_output_dir
from shelfcast.sources.tables import AppendTable, StoredTable
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatchConfig,
    read_stream,
    run_stream,
)

_SCORES_SCHEMA = """
    product_id bigint, day date, sold_lag_1 int, sold_last_7 bigint, sold_last_30 bigint,
    sale_probability double, rank bigint
"""
_ANSWERS_SCHEMA = """
    request_id bigint, status string, day_count int, product_ids array<array<bigint>>
"""


def stream_next_day_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Update each product's next-day features, sale probability and rank as sale lines arrive.

    The latest sale date never decreases, so totals more than 30 days older than it are permanently
    outside the lookback window and are dropped.
    """
    forest = model.load(spark, data_dir)
    products = read_table(spark, data_dir, "products")
    headers = read_table(spark, data_dir, "sale_headers")
    job_dir = f"{resolve_output_dir(spark, output_dir)}/next_day_scores"
    recent_totals_table = StoredTable(spark, f"{job_dir}/recent_totals", TOTALS_SCHEMA)
    scores_table = StoredTable(spark, f"{job_dir}/scores", _SCORES_SCHEMA)

    def update_scores(lines: DataFrame, batch_id: int) -> None:
        deltas = compute_net_totals(lines, filter_to_key_range(headers, of=lines))
        # A micro-batch has its own SparkSession, and a plan runs in its first DataFrame's session.
        with shuffles_sized_for(lines):
            totals = materialize(
                add_totals(deltas, recent_totals_table.read(batch_id - 1))
            )
        history = SalesHistory.of_totals(totals, products)
        in_lookback_window = history.calendar.tail(LOOKBACK_DAYS).covers(F.col("day"))
        recent_totals_table.replace(totals.filter(in_lookback_window), batch_id)
        scored = forest.score(build_first_forecast_rows(history))
        scored = materialize(
            scored.select(*PRODUCT_DAY_KEY, *LAG_FEATURES, "sale_probability")
        )
        scores_table.replace(
            with_row_number(scored, probability_desc_order(), "rank"), batch_id
        )

    lines = read_stream(spark, data_dir, "sale_details", pace).drop("line_id")
    run_stream(lines, update_scores, job_dir, pace)
    return scores_table.read()


def stream_request_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = AVAILABLE_NOW,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Serve or reject each forecast request exactly once, even with late-arriving duplicates.

    All responses use a forecast computed once at job startup.
    """
    forecast_lists = materialize(
        saved_model_lists(spark, data_dir, MAX_FORECAST_REQUEST, model)
    )
    job_dir = f"{resolve_output_dir(spark, output_dir)}/request_answers"
    responses_table = AppendTable(spark, f"{job_dir}/answers", _ANSWERS_SCHEMA)

    def process_requests(requests: DataFrame, batch_id: int) -> None:
        prior_responses = filter_to_key_range(
            responses_table.read(), of=requests, key="request_id"
        )
        new_requests = parse_requests(requests).join(
            prior_responses, "request_id", "left_anti"
        )
        responses_table.append(
            build_responses_by_request(new_requests, forecast_lists), batch_id
        )

    requests = read_stream(spark, data_dir, "forecast_requests", pace).drop(
        "requested_at"
    )
    run_stream(requests, process_requests, job_dir, pace)
    return responses_table.read()
