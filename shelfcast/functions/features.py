"""Feature, label and decision threshold expressions for product-day rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions import trails

CALENDAR_FEATURES = ("year", "month", "day_of_year", "day_of_week", "is_weekend")
# Lookback window, in days, over which each lag feature counts sale days.
LAG_WINDOWS = {"sold_lag_1": 1, "sold_last_7": 7, "sold_last_30": 30}
LAG_FEATURES = tuple(LAG_WINDOWS)
# Input features, in the order the model expects.
FEATURES = ("product_id", *CALENDAR_FEATURES, *LAG_FEATURES)

LOOKBACK_DAYS = max(LAG_WINDOWS.values())
SALE_THRESHOLD = 0.5
SATURDAY = 5


def calendar_features(day: Column) -> dict[str, Column]:
    """Build the calendar features for a date. Weekdays are numbered from Monday = 0."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day_of_year": F.dayofyear(day),
        "day_of_week": F.weekday(day),
        "is_weekend": (F.weekday(day) >= SATURDAY).cast("int"),
    }


def lag_features(trail: Column) -> dict[str, Column]:
    """Count sale days in the previous 1, 7 and 30 days, excluding the trail's reference date."""
    previous_trail = trails.shift_back(trail, 1)
    return {
        name: (
            trails.sale_days(previous_trail, days)
            if days > 1
            else trails.sold(previous_trail)
        )
        for name, days in LAG_WINDOWS.items()
    }


def day_feature_columns(day: Column, trail: Column) -> dict[str, Column]:
    """Return ``day``, ``trail`` and the calendar and lag features derived from them."""
    return {"day": day, "trail": trail, **calendar_features(day), **lag_features(trail)}


def next_day_feature_columns() -> dict[str, Column]:
    """Return ``day_feature_columns`` for the day after ``day``, with its sale bit unset."""
    return day_feature_columns(
        F.date_add("day", 1), trails.shift_forward(F.col("trail"), 1)
    )


def is_sale(total_sold: Column) -> Column:
    """Check whether a day's net quantity is positive. Returned items can cancel out a sale."""
    return total_sold > 0


def is_predicted_sale(probability: Column) -> Column:
    """Check whether the unrounded probability is strictly above the decision threshold."""
    return probability > SALE_THRESHOLD
