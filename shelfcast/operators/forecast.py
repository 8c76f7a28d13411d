"""Recursive forecasting: each day's binary prediction feeds the features of later days.

Products are independent, and a product's only state is its sale bitmask (``trail``). A forecast of
any horizon therefore runs on one row per product, with no shuffle between steps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import day_feature_columns, is_predicted_sale
from shelfcast.models.scorers import Scorer
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import get_sale_bitmasks
from shelfcast.operators.ranking import top_products
from shelfcast.parameters import HORIZON_DAYS, ForecastRequest
from shelfcast.periods import Period


def forecast(
    history: SalesHistory,
    scorer: Scorer,
    horizon_days: int,
    origins: Sequence[date] | None = None,
) -> DataFrame:
    """Forecast every cataloged product from the history's last day, or from each of ``origins``.

    A forecast never uses sales after its origin. See ``forecast_recursively`` for the columns.
    """
    initial_states = get_sale_bitmasks(
        history, [history.last_day] if origins is None else origins
    )
    return forecast_recursively(initial_states, scorer, horizon_days)


def forecast_recursively(
    initial_states: DataFrame, scorer: Scorer, horizon_days: int
) -> DataFrame:
    """Forecast from rows with a ``product_id``, a ``day`` and that day's ``trail`` bitmask.

    Each input row yields one row per ``step``, with its ``origin_day``, the forecast ``day``, the
    features used, ``sale_probability``, the prediction ``sold`` and the updated ``trail``. Any
    output row can therefore seed another forecast. Other input columns are passed through.
    """
    HORIZON_DAYS.check(horizon_days)
    origins = initial_states.withColumns(
        {"origin_day": F.col("day"), "origin_trail": F.col("trail")}
    )
    final_bitmask = F.aggregate(
        "probabilities",
        "origin_trail",
        lambda acc, probability: trails.set_sale_bit(
            trails.shift_forward(acc, 1), is_predicted_sale(probability)
        ),
    )
    # With plain posexplode, Spark would add a non-empty filter that evaluates the scorer again.
    exploded_probabilities = F.posexplode_outer("probabilities").alias(
        "position", "sale_probability"
    )
    step = F.col("position") + 1
    bitmask = trails.shift_back(F.col("trail"), horizon_days - step)
    feature_columns = day_feature_columns(F.date_add("origin_day", step), bitmask)
    return (
        scorer.look_ahead(origins, horizon_days)
        .withColumn("trail", final_bitmask)
        .select("*", exploded_probabilities)
        .withColumns({"step": step, "sold": trails.sold(bitmask), **feature_columns})
        .drop("position", "probabilities", "origin_trail")
    )


def build_daily_rankings(
    history: SalesHistory, scorer: Scorer, request: ForecastRequest
) -> DataFrame:
    """Return each forecast ``day`` and ``step`` with its ``products``, most probable first.

    Probabilities are not rounded. Products are filtered and ranked only after all days are
    forecast, because an excluded product's prediction still feeds its later features. Days with no
    qualifying product get an empty list. Request limits cap the result at 30 rows of 50 products.
    """
    forecast_df = forecast(history, scorer, request.horizon_days)
    ranked = top_products(
        forecast_df.filter(F.col("sale_probability") >= request.min_probability),
        request.top_products,
    )
    date_spine = Period.after(history.last_day, request.horizon_days).to_frame(
        forecast_df.sparkSession
    )
    product = F.struct("product_id", "sale_probability").alias("product")
    return (
        ranked.select("day", F.struct("rank", product).alias("entry"))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.sort_array(F.collect_list("entry"))["product"].alias("products"))
        .withColumn("step", F.date_diff("day", date_literal(history.last_day)))
    )
