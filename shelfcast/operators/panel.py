"""Build the dense product-day panel and its model features.

The panel is many times larger than the sales data, so its rows are exploded from ``blocks`` as the
last step and need no further shuffle, join or window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import (
    CALENDAR_FEATURES,
    LAG_FEATURES,
    LOOKBACK_DAYS,
    calendar_features,
    next_day_feature_columns,
)
from shelfcast.operators.blocks import (
    explode_block_days,
    build_blocks_ending_on,
    build_catalog_blocks,
    day_values,
)
from shelfcast.operators.history import SalesHistory
from shelfcast.periods import ALL_TIME, Period

PANEL_COLUMNS = ("day", "product_id", "total_sold", "sold")
FEATURE_TABLE_COLUMNS = (*PANEL_COLUMNS, *CALENDAR_FEATURES, *LAG_FEATURES)
RECENT_DAYS = LOOKBACK_DAYS + 1


def panel_rows(history: SalesHistory, period: Period = ALL_TIME) -> DataFrame:
    """Return the total and label for each cataloged product and calendar day in ``period``."""
    return build_feature_rows(history, period).select(*PANEL_COLUMNS)


def build_feature_rows(history: SalesHistory, period: Period = ALL_TIME) -> DataFrame:
    """Build the panel rows for ``period`` with their features and ``trail`` bitmask."""
    clipped_period = history.calendar & period
    return expand_blocks(build_catalog_blocks(history, clipped_period), clipped_period)


def expand_blocks(blocks: DataFrame, period: Period) -> DataFrame:
    """Explode blocks into feature rows within ``period``, passing other columns through."""
    bitmask, age = F.col("trail"), F.col("age")
    feature_columns = {
        **day_values(F.col("totals"), bitmask, age),
        **calendar_features(F.col("day")),
        "trail": trails.shift_back(bitmask, age),
    }
    return (
        explode_block_days(blocks, period)
        .withColumns(feature_columns)
        .drop("block_end", "totals", "age")
    )


def get_recent_rows(history: SalesHistory) -> DataFrame:
    """Return the panel's last 31 days, with ``days_back`` as the offset from the last day."""
    period = history.calendar.tail(RECENT_DAYS)
    days_back = F.date_diff(date_literal(period.last), "day").alias("days_back")
    return panel_rows(history, period).select(
        "day", "product_id", days_back, "total_sold", "sold"
    )


def get_sale_bitmasks(history: SalesHistory, days: Sequence[date]) -> DataFrame:
    """Return each cataloged product's 62-day ``trail`` bitmask for each ``day`` in a short list."""
    day = F.date_from_unix_date("block_end").alias("day")
    return build_blocks_ending_on(history, days).select("product_id", day, "trail")


def build_first_forecast_rows(history: SalesHistory) -> DataFrame:
    """Build each cataloged product's features for the ``day`` after the calendar ends.

    Returns no rows if the calendar is empty.
    """
    origins = [history.calendar.last] if history.calendar.days else []
    return (
        get_sale_bitmasks(history, origins)
        .withColumns(next_day_feature_columns())
        .drop("trail")
    )
