"""Validate forecast requests and build their responses in batch.

A shorter forecast is a prefix of a longer one, and the same holds for rankings. Every response can
therefore be sliced from the daily rankings of a single forecast for the maximum request. These
rankings are safe to broadcast because they hold at most 30 days of 50 products.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_parameter
from shelfcast.operators.reports import published_days, published_products
from shelfcast.parameters import FORECAST_PARAMETERS
from shelfcast.sources.scratch import materialize, create_small_df

# The rankings for this many runs take about 40 MB.
_MAX_BROADCAST_RUNS = 500
_RUN_LISTS_SCHEMA = """
    day date, products array<struct<product_id: bigint, sale_probability: double>>,
    step int, run_id bigint
"""


def parse_requests(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse request parameters, deduplicate by id, and add ``bad_parameters`` and ``is_valid``.

    ``extra_cols`` are additional columns to select from ``requests``.
    """
    parsed_values = [
        parse_parameter(F.col(p.name), p).alias(p.name) for p in FORECAST_PARAMETERS
    ]
    invalid_names = [F.when(F.isnull(p.name), p.name) for p in FORECAST_PARAMETERS]
    return (
        requests.select("request_id", *parsed_values, *extra_cols)
        .dropDuplicates(["request_id"])
        .withColumn("bad_parameters", F.array_compact(F.array(*invalid_names)))
        .withColumn("is_valid", F.size("bad_parameters") == 0)
    )


def build_responses_by_day(parsed: DataFrame, full_rankings: DataFrame) -> DataFrame:
    """Return one row per valid request and forecast day, with its published products."""
    rankings = full_rankings.select(
        "step",
        "day",
        F.col("products.sale_probability").alias("probabilities"),
        published_products(F.col("products")).alias("products"),
    )
    products = F.slice("products", 1, F.col("product_count"))
    return (
        parsed.filter("is_valid")
        .withColumn("step", F.explode(F.sequence(F.lit(1), "horizon_days")))
        .join(F.broadcast(rankings), "step")
        .withColumn("product_count", _allowed_list_length(F.col("probabilities")))
        .select("request_id", "day", "product_count", products.alias("products"))
    )


def build_responses_by_request(
    parsed: DataFrame, full_rankings: DataFrame
) -> DataFrame:
    """Return one row per request with its status and, if valid, each forecast day's product ids."""
    rankings = full_rankings.select(
        "step", "products.sale_probability", "products.product_id"
    )
    all_rankings = rankings.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
    product_ids = F.transform(
        "lists",
        lambda day: F.slice(
            day["product_id"], 1, _allowed_list_length(day["sale_probability"])
        ),
    )
    request_rankings = F.when(
        F.col("is_valid"), F.slice(all_rankings, 1, F.col("horizon_days"))
    )
    return parsed.withColumn("lists", request_rankings).select(
        "request_id",
        F.when(F.col("is_valid"), "ok").otherwise("rejected").alias("status"),
        F.array_size("lists").alias("day_count"),
        product_ids.alias("product_ids"),
    )


def active_run_as_of(timestamp: Column, runs: Sequence[tuple[datetime, int]]) -> Column:
    """Return the id of the latest run finished at or before ``timestamp``, or null if none.

    ``runs`` must be sorted ``(finished_at, run_id)`` pairs. The expression is a binary search, so
    even a long run history costs only a few comparisons per row.
    """

    def search(
        candidates: Sequence[tuple[datetime, int]], fallback_id: int | None
    ) -> Column:
        if not candidates:
            return F.lit(fallback_id).cast("bigint")
        mid = len(candidates) // 2
        finished_at, run_id = candidates[mid]
        has_finished = timestamp >= F.lit(finished_at.isoformat()).cast("timestamp_ntz")
        right = search(candidates[mid + 1 :], run_id)
        left = search(candidates[:mid], fallback_id)
        return F.when(has_finished, right).otherwise(left)

    return search(runs, None)


def build_responses_by_run(
    parsed: DataFrame, full_rankings: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per request with its ``status`` and nested ``days`` from its run's rankings.

    Requests are joined to rankings on ``run_id``, which is null for requests that predate all runs.
    """
    empty_df = create_small_df(parsed.sparkSession, [], _RUN_LISTS_SCHEMA)
    rankings = reduce(DataFrame.unionByName, full_rankings, empty_df)
    entry = F.struct("day", "day_name", "probabilities", "products")
    rankings_by_run = materialize(
        published_days(
            rankings.withColumn("probabilities", F.col("products.sale_probability"))
        )
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("lists"))
    )
    if len(full_rankings) <= _MAX_BROADCAST_RUNS:
        rankings_by_run = F.broadcast(rankings_by_run)

    def truncate_ranking(day: Column) -> Column:
        count = _allowed_list_length(day["probabilities"])
        return F.struct(
            day["day"].alias("day"),
            day["day_name"].alias("day_name"),
            count.alias("product_count"),
            F.slice(day["products"], 1, count).alias("products"),
        )

    status = F.when(~F.col("is_valid"), "rejected").when(
        F.isnull("run_id"), "untrained"
    )
    return (
        parsed.withColumn("run_id", F.when(F.col("is_valid"), F.col("run_id")))
        .join(rankings_by_run, "run_id", "left")
        .withColumn(
            "days",
            F.transform(F.slice("lists", 1, F.col("horizon_days")), truncate_ranking),
        )
        .select(
            "request_id",
            status.otherwise("ok").alias("status"),
            "run_id",
            F.array_min("days.day").alias("first_day"),
            F.array_max("days.day").alias("last_day"),
            F.array_size("days").alias("day_count"),
            "days",
        )
    )


def _allowed_list_length(probabilities: Column) -> Column:
    """Count a day's products that satisfy the ``top_products`` and ``min_probability`` limits."""
    top_k = F.slice(probabilities, 1, F.col("top_products"))
    return F.size(
        F.filter(top_k, lambda probability: probability >= F.col("min_probability"))
    )
