"""Approximate aggregation jobs using mergeable sketches whose size does not grow with the input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import is_sale
from shelfcast.models.saved import DEFAULT_MODEL, ModelReference
from shelfcast.operators.daily import (
    filter_to_catalog,
    join_sale_headers,
    compute_net_totals,
)
from shelfcast.operators.history import load_history
from shelfcast.parameters import HORIZON_DAYS
from shelfcast.plans.saved_model import saved_model_forecast
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import Source, read_sales
from shelfcast.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Tracking this many products bounds each count's error at 0.04% of all lines. A 0.15% threshold
# therefore includes every product with a 0.2% share and none below 0.1%, and fewer than 1,000
# products can meet it.
_MAX_TRACKED_PRODUCTS = 10_000
_BEST_SELLER_SHARE = 0.0015
_MAX_BEST_SELLERS = 1_000
_SKETCH_SHARDS = 256


def approx_active_products(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct products sold in rolling 7-day and 30-day windows.

    One sketch is built per day, and only the sketches are replicated across windows.
    """
    history = load_history(read_sales(spark, source))
    sketch = F.hll_sketch_agg("product_id", _DISTINCT_PRECISION).alias("products")
    days_remaining = F.date_diff(date_literal(history.calendar.last), "day")
    window_sketches_df = (
        history.sale_days()
        .groupBy("day")
        .agg(sketch)
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.least(days_remaining, F.lit(29))))
        )
        .withColumn("day", F.date_add("day", "age"))
    )

    def estimate_active_count(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < window_days, F.col("products"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{window_days}")

    calendar_df = history.calendar.to_frame(spark)
    return (
        window_sketches_df.unionByName(calendar_df, allowMissingColumns=True)
        .repartition("day")
        .groupBy("day")
        .agg(estimate_active_count(7), estimate_active_count(30))
    )


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Find products that appear on about 0.2% or more of a year's lines, with estimated counts."""
    tables = read_sales(spark, source, with_catalog=False)
    lines_df = join_sale_headers(tables.lines, tables.headers).dropna(
        subset=["product_id", "day"]
    )
    max_tracked = F.lit(_MAX_TRACKED_PRODUCTS)
    max_results = F.lit(_MAX_BEST_SELLERS)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), max_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_results
    )
    # Merge each year's sketches in two stages so no task receives a sketch from every other task.
    return (
        lines_df.withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy(F.year("day").alias("year"), "shard")
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        .groupBy("year")
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("year_lines"))
        .select(
            "year",
            F.inline(frequent_items).alias("product_id", "line_count"),
            "year_lines",
        )
        .filter(F.col("line_count") >= _BEST_SELLER_SHARE * F.col("year_lines"))
    )


def approx_quantity_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of each product's daily units on days with sales, for stock planning."""
    tables = read_sales(spark, source)
    totals_df = compute_net_totals(tables.lines, tables.headers).filter(
        is_sale(F.col("total_sold"))
    )
    quantiles_df = (
        filter_to_catalog(totals_df, tables.products)
        .groupBy("product_id")
        .agg(F.count("*").alias("sale_days"), *_build_quantile_aggs("total_sold"))
    )
    with shuffles_sized_for(tables.lines):
        return materialize(quantiles_df)


def approx_probability_cutoffs(
    spark: SparkSession,
    source: Source,
    horizon_days: int = HORIZON_DAYS.highest,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Estimate probability thresholds for the top 50%, 10% and 1% of products per forecast day."""
    return (
        saved_model_forecast(spark, source, horizon_days, model)
        .groupBy("day")
        .agg(
            F.count("*").alias("product_count"),
            *_build_quantile_aggs("sale_probability"),
        )
    )


def _build_quantile_aggs(column_name: str) -> list[Column]:
    """Build ``QUANTILES`` aggregates that share one sketch and return values from the column."""
    quantiles = F.percentile_approx(
        column_name, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(QUANTILES)]
