"""Rolling counts that carry over across product boundaries.

An unpartitioned rolling window over a table sorted by product and day includes the previous
product's *last* days in the next product's first windows. This leaks future data into training, so
the feature table avoids it. These counts exist to reproduce legacy results and to quantify the
leakage.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.dates import date_literal
from shelfcast.functions.features import LOOKBACK_DAYS
from shelfcast.operators.blocks import build_catalog_blocks
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import expand_blocks, get_sale_bitmasks
from shelfcast.operators.ranking import with_row_number

_WINDOWS = (7, 30)
_CARRIED_ROWS = LOOKBACK_DAYS - 1


def build_carry_over_rows(history: SalesHistory) -> DataFrame:
    """Build feature rows with ``carry_last_N`` and its leaked portion ``leak_N``, for N = 7, 30."""
    blocks_df = build_catalog_blocks(history, history.calendar).join(
        _compute_carried_lags(history), "product_id"
    )
    features_df = expand_blocks(blocks_df, history.calendar)
    day_number = F.date_diff("day", date_literal(history.calendar.first)) + 1
    for window in _WINDOWS:
        leak = trails.sale_days(
            F.col("carried"), F.greatest(window - day_number, F.lit(0))
        )
        features_df = features_df.withColumns(
            {
                f"leak_{window}": leak,
                f"carry_last_{window}": F.col(f"sold_last_{window}") + leak,
            }
        )
    return features_df.drop("carried")


def _compute_carried_lags(history: SalesHistory) -> DataFrame:
    """Pack the lags of the 29 rows before each product's first row into the ``carried`` bitmask.

    Each product's trailing lag values propagate to the next product by ID, or to the next several
    if the calendar is too short for one product to fill a window.
    """
    day_count = max(history.calendar.days, 1)
    max_distance = math.ceil(_CARRIED_ROWS / day_count)
    distance = F.col("distance")
    trailing_lags = trails.latest(trails.shift_back(F.col("trail"), 1), _CARRIED_ROWS)
    carried_bits = F.when(
        distance > 0, trails.shift_forward(trailing_lags, (distance - 1) * day_count)
    ).otherwise(0)
    return (
        with_row_number(
            get_sale_bitmasks(history, [history.calendar.last]),
            ["product_id"],
            "position",
        )
        .withColumn("distance", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .groupBy((F.col("position") + distance).alias("receiver"))
        .agg(
            F.max(F.when(distance == 0, F.col("product_id"))).alias("product_id"),
            F.bit_or(carried_bits).alias("carried"),
        )
        .select("product_id", "carried")
    )
