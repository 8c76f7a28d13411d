"""Compute how changes to the sales and the catalog affect the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.blocks import (
    BLOCK_KEY,
    explode_block_days,
    build_blocks_for_keys,
    day_values,
    period_block_ends,
    affected_block_ends,
)
from shelfcast.operators.changes import change_type
from shelfcast.operators.history import SalesHistory
from shelfcast.periods import ALL_TIME, Period


def diff_features(
    old: SalesHistory, new: SalesHistory, stale_keys: DataFrame
) -> DataFrame:
    """Return the feature rows that differ between two histories, with ``change`` and new values.

    Only the blocks in ``stale_keys`` (see ``find_stale_blocks``) are built. The two sides are
    joined at block level, before being exploded into daily rows.
    """
    stale_count = stale_keys.count()
    old_blocks, new_blocks = (
        build_blocks_for_keys(history, stale_keys, stale_count).select(
            *BLOCK_KEY, F.struct("totals", "trail").alias(side)
        )
        for side, history in (("old", old), ("new", new))
    )
    before, after = F.col("before"), F.col("after")
    change = change_type(before.isNotNull(), after.isNotNull())
    return (
        explode_block_days(old_blocks.join(new_blocks, BLOCK_KEY, "full"), ALL_TIME)
        .withColumn("before", _row_values(F.col("old"), old.calendar))
        .withColumn("after", _row_values(F.col("new"), new.calendar))
        .filter(~before.eqNullSafe(after))
        .select("day", "product_id", change.alias("change"), "after.*")
    )


def _row_values(block: Column, calendar: Period) -> Column:
    """Return a block's values for ``day``, or null for a missing block or out-of-calendar day."""
    values = day_values(block["totals"], block["trail"], F.col("age"))
    row = F.struct(*(value.alias(name) for name, value in values.items()))
    return F.when(block.isNotNull() & calendar.covers(F.col("day")), row)


def find_stale_blocks(
    old: SalesHistory, new: SalesHistory, changed_days: DataFrame
) -> DataFrame:
    """Return the keys of blocks affected by changes to the totals, catalog or calendar range.

    ``changed_days`` must include every product-day whose total differs, and may include others.
    """
    affected_block_end = F.explode(affected_block_ends(F.col("day")))
    keys_from_totals = changed_days.select(
        "product_id", affected_block_end.alias("block_end")
    )

    calendar_diff = [
        *old.calendar.outside(new.calendar),
        *new.calendar.outside(old.calendar),
    ]
    block_ends = (
        F.when(F.isnull("was_listed"), period_block_ends(new.calendar))
        .when(F.isnull("is_listed"), period_block_ends(old.calendar))
        .otherwise(F.concat(*map(period_block_ends, calendar_diff)))
    )
    keys_from_dimensions = (
        old.catalog.withColumn("was_listed", F.lit(True))
        .join(new.catalog.withColumn("is_listed", F.lit(True)), "product_id", "full")
        .select("product_id", F.explode(block_ends).alias("block_end"))
    )
    return keys_from_totals.union(keys_from_dimensions).distinct()
