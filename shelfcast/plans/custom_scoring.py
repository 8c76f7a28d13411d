"""Forecast from tables with a custom schema, using a scoring rule instead of a trained model."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.models.scorers import RuleScorer
from shelfcast.operators.forecast import forecast
from shelfcast.operators.history import load_recent_history
from shelfcast.parameters import HORIZON_DAYS
from shelfcast.sources.inputs import read_sales_with_layout
from shelfcast.sources.layout import Layout

# Table and column mapping for a wholesaler that uses TPC-H names.
WHOLESALE_LAYOUT = Layout(
    products="part",
    product_id="p_partkey",
    headers="orders",
    sale_id="o_orderkey",
    sold_at="o_orderdate",
    lines="lineitem",
    line_id=None,
    line_sale_id="l_orderkey",
    line_product_id="l_partkey",
    quantity="l_quantity",
)

# Points for product group, recent sales and weekends, capped at 64 and scaled to [0, 1].
POINTS_SQL_EXPR = """
    least(
        64,
        8 * pmod(product_id, 4) + 16 * sold_lag_1 + 4 * sold_last_7 + sold_last_30 + 12 * is_weekend
    ) / 64
"""


def custom_scorer_forecast(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = WHOLESALE_LAYOUT,
    rule: Column | str = POINTS_SQL_EXPR,
    horizon_days: int = HORIZON_DAYS.highest,
) -> DataFrame:
    """Run the recursive forecast with a custom source layout and scoring rule.

    ``rule`` is an expression over the nine feature columns that returns the sale probability.
    """
    HORIZON_DAYS.check(horizon_days)
    history = load_recent_history(read_sales_with_layout(spark, data_dir, layout))
    forecast_df = forecast(history, RuleScorer(rule), horizon_days)
    return forecast_df.select("day", "product_id", "step", "sale_probability", "sold")
