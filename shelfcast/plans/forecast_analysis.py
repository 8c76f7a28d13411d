"""Jobs that explain, summarize and evaluate a saved model's forecast."""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import FEATURES, is_predicted_sale
from shelfcast.functions.measures import confusion_counts
from shelfcast.models.saved import DEFAULT_MODEL, ModelReference
from shelfcast.operators.daily import PRODUCT_DAY_KEY
from shelfcast.operators.forecast import forecast, forecast_recursively
from shelfcast.operators.history import load_history_during, load_recent_history
from shelfcast.operators.panel import (
    build_first_forecast_rows,
    panel_rows,
    get_sale_bitmasks,
)
from shelfcast.operators.ranking import top_products
from shelfcast.parameters import HOLDOUT_YEAR, HORIZON_DAYS
from shelfcast.periods import Period
from shelfcast.plans.saved_model import saved_model_forecast
from shelfcast.sources.inputs import Source, read_change_logs, read_sales
from shelfcast.sources.scratch import materialize

_TOP_COUNT = 5


def forecast_explanations(
    spark: SparkSession, source: Source, model: ModelReference = DEFAULT_MODEL
) -> DataFrame:
    """Decompose each product's next-day sale probability into feature contributions.

    A product's nine contributions and the base probability sum to its sale probability.
    """
    forest = model.load(spark, source)
    features_df = build_first_forecast_rows(
        load_recent_history(read_sales(spark, source))
    )
    contribution_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("bigint").alias("feature_value"),
            F.col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(FEATURES)
    )
    return forest.explain(forest.score(features_df)).select(
        "product_id",
        F.inline(F.array(*contribution_structs)),
        F.lit(forest.base_probability).alias("base_probability"),
        "sale_probability",
    )


def product_outlook(
    spark: SparkSession,
    source: Source,
    horizon_days: int = HORIZON_DAYS.highest,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Summarize each product's forecast: sale day count, first sale day and most likely day."""
    forecast_df = saved_model_forecast(spark, source, horizon_days, model)
    columns = (*PRODUCT_DAY_KEY, "step", "sale_probability", "sold", "sold_last_30")
    predictions_df = materialize(forecast_df.select(*columns))
    top_ranks_df = top_products(predictions_df, _TOP_COUNT).select("product_id", "rank")
    best_day_sort_key = F.when(
        F.isnotnull("step"), F.struct("sale_probability", -F.col("step"))
    )
    return (
        predictions_df.unionByName(top_ranks_df, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.sum("sold").cast("int").alias("predicted_sale_days"),
            F.min(F.when(F.col("sold") == 1, F.col("day"))).alias("first_sale_day"),
            F.avg("sale_probability").alias("mean_probability"),
            F.max("sale_probability").alias("best_probability"),
            F.max_by("day", best_day_sort_key).alias("best_day"),
            F.count("rank").cast("int").alias("top_5_days"),
            F.min_by("sold_last_30", "step").cast("int").alias("recent_sale_days"),
        )
    )


def forecast_stability(
    spark: SparkSession,
    source: Source,
    horizon_days: int = HORIZON_DAYS.default,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Measure how much the latest day of sales changed the forecast for the same future days."""
    forest = model.load(spark, source)
    history = load_recent_history(read_sales(spark, source), days=2)
    last_day = history.last_day
    forecast_df = forecast(
        history, forest, horizon_days, [last_day - timedelta(1), last_day]
    )
    is_new = F.col("origin_day") == date_literal(last_day)
    probability = F.col("sale_probability")
    paired_df = materialize(
        forecast_df.filter(
            Period.after(last_day, horizon_days - 1).covers(F.col("day"))
        )
        .groupBy(PRODUCT_DAY_KEY)
        .agg(
            F.max(F.when(~is_new, probability)).alias("old"),
            F.max(F.when(is_new, probability)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    old_top_df, new_top_df = (
        top_products(paired_df, _TOP_COUNT, probability=name) for name in ("old", "new")
    )
    top_overlap_df = old_top_df.join(new_top_df, PRODUCT_DAY_KEY, "left_semi").select(
        "day", "rank"
    )
    return (
        paired_df.unionByName(top_overlap_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count_if(is_predicted_sale(new) & ~is_predicted_sale(old)).alias(
                "became_sale"
            ),
            F.count_if(is_predicted_sale(old) & ~is_predicted_sale(new)).alias(
                "became_no_sale"
            ),
            F.avg(F.abs(new - old)).alias("mean_change"),
            F.max(F.abs(new - old)).alias("max_change"),
            F.count("rank").cast("int").alias("top_5_kept"),
        )
    )


def forecast_outcomes(
    spark: SparkSession,
    source: Source,
    horizon_days: int = HORIZON_DAYS.highest,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Compare the forecast from the base tables with actual sales after applying the change logs.

    As in production, and unlike a backtest, the forecast excludes late-arriving sales and later
    corrections. Days without actuals yet and products since removed from the catalog are omitted.
    """
    HORIZON_DAYS.check(horizon_days)
    forest = model.load(spark, source)
    tables = read_sales(spark, source)
    base_history = load_recent_history(tables)
    forecast_period = Period.after(base_history.last_day, horizon_days)
    updated_history = load_history_during(
        tables, forecast_period, read_change_logs(spark, source)
    )
    forecast_df = forecast(base_history, forest, horizon_days).drop("sold")
    return _aggregate_outcomes_by_step(
        forecast_df.join(panel_rows(updated_history), PRODUCT_DAY_KEY)
    )


def rolling_origin_backtest(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    horizon_days: int = HORIZON_DAYS.default,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Backtest from each month end of a year to measure how quality degrades over the horizon.

    Unlike in holdout evaluation, later steps depend on the model's own earlier predictions.
    """
    HORIZON_DAYS.check(horizon_days)
    forest = model.load(spark, source)
    month_ends = [
        date(year, month, calendar.monthrange(year, month)[1]) for month in range(1, 13)
    ]
    history = load_history_during(read_sales(spark, source), Period.from_year(year))
    origins = [day for day in month_ends if day in history.calendar]

    # The actual sales bitmask at the end of the horizon holds both the initial state and labels.
    origins_df = get_sale_bitmasks(
        history, [origin + timedelta(horizon_days) for origin in origins]
    ).select(
        "product_id",
        F.date_sub("day", horizon_days).alias("day"),
        trails.shift_back(F.col("trail"), horizon_days).alias("trail"),
        F.col("trail").alias("true_trail"),
    )
    actual_sold = trails.sold(
        trails.shift_back(F.col("true_trail"), horizon_days - F.col("step"))
    )
    forecast_df = forecast_recursively(origins_df, forest, horizon_days).filter(
        history.calendar.covers(F.col("day"))
    )
    return _aggregate_outcomes_by_step(forecast_df.withColumn("sold", actual_sold))


def _aggregate_outcomes_by_step(labeled_df: DataFrame) -> DataFrame:
    """Compute confusion counts and top-5 hits per origin and step from actual ``sold`` labels."""
    keys = ["origin_day", "step", "day"]
    scored_df = materialize(
        labeled_df.select(*keys, "product_id", "sale_probability", "sold")
    )
    prediction = is_predicted_sale(F.col("sale_probability"))
    confusion_df = scored_df.groupBy(keys).agg(
        *confusion_counts(F.col("sold"), prediction)
    )
    top_df = top_products(scored_df, _TOP_COUNT, per=keys)
    return confusion_df.join(
        top_df.groupBy(keys).agg(F.sum("sold").cast("int").alias("top_5_hits")), keys
    )
