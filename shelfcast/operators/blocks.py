"""Build blocks, the compact intermediate representation of the panel.

A block is one row covering 32 days for one product. It holds the daily ``totals`` and the last
day's sale bitmask (``trail``), which spans the block and the preceding 30 days. Each block can
therefore be expanded into panel rows, including features, independently of other rows.

Building blocks shuffles only the daily totals, once, by product. Regardless of its line count, each
product has at most one total per day and the same number of blocks as any other, which avoids data
skew.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import trails
from shelfcast.functions.dates import date_literal, to_epoch_day
from shelfcast.functions.features import LOOKBACK_DAYS, is_sale, lag_features
from shelfcast.operators.history import SalesHistory
from shelfcast.periods import Period

# ``block_end`` is a block's last day, in days since 1970-01-01. ``age`` counts days back from it.
BLOCK_KEY = ["product_id", "block_end"]
BLOCK_DAYS = 32

_MAX_BLOCKS_PER_TASK = 250_000
_MAX_TASKS = 100_000


def block_ends(first_day: Column, last_day: Column) -> Column:
    """Return the end days of the blocks that overlap a non-empty date range."""
    ends = (F.unix_date(day).bitwiseOR(BLOCK_DAYS - 1) for day in (first_day, last_day))
    return F.sequence(*ends, F.lit(BLOCK_DAYS))


def period_block_ends(days: Period) -> Column:
    """Return the end days of the blocks that overlap ``days``."""
    if not days.days:
        return F.array().cast("array<int>")
    return block_ends(date_literal(days.first), date_literal(days.last))


def affected_block_ends(day: Column) -> Column:
    """Return the end days of the one or two blocks that depend on sales on ``day``."""
    return block_ends(day, F.date_add(day, LOOKBACK_DAYS))


def get_required_days(blocks_df: DataFrame) -> DataFrame:
    """Return every ``day`` whose totals the blocks depend on. May contain duplicates."""
    ends_df = blocks_df.select(
        F.date_from_unix_date("block_end").alias("last_day")
    ).distinct()
    first_day = F.date_sub("last_day", BLOCK_DAYS - 1 + LOOKBACK_DAYS)
    return ends_df.select(F.explode(F.sequence(first_day, "last_day")).alias("day"))


def build_catalog_blocks(history: SalesHistory, days: Period) -> DataFrame:
    """Build the blocks covering ``days`` for every product in the catalog."""
    block_count = _count_packed_products(history) * math.ceil(days.days / BLOCK_DAYS)
    df = _repartition_by_product(
        _get_sales_with_lookback(history, days), history.catalog, block_count
    )
    return _aggregate_into_blocks(
        df, affected_block_ends(F.col("day")), wanted_ends=period_block_ends(days)
    )


def build_blocks_ending_on(history: SalesHistory, days: Sequence[date]) -> DataFrame:
    """Build a block per catalog product ending on each date in ``days``, which should be short."""
    ends = F.lit([to_epoch_day(day) for day in days]).cast("array<int>")
    period = (
        Period(min(days), max(days)).with_earlier(BLOCK_DAYS - 1)
        if days
        else Period.empty()
    )
    block_count = _count_packed_products(history) * len(days)
    df = _repartition_by_product(
        _get_sales_with_lookback(history, period), history.catalog, block_count
    )
    return _aggregate_into_blocks(df, ends, wanted_ends=ends)


def build_blocks_for_keys(
    history: SalesHistory, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Build a block for each ``BLOCK_KEY`` in ``keys_df`` whose product is in the catalog."""
    sales_df = (
        _get_sales_with_lookback(history, history.calendar)
        .withColumn("block_end", F.explode(affected_block_ends(F.col("day"))))
        .join(keys_df, BLOCK_KEY, "left_semi")
    )
    requested_df = keys_df.join(history.catalog, "product_id", "left_semi")
    ends = F.array("block_end")
    return _aggregate_into_blocks(
        _repartition_by_product(sales_df, requested_df, key_count),
        ends,
        wanted_ends=ends,
    )


def explode_block_days(blocks_df: DataFrame, days: Period) -> DataFrame:
    """Explode each block into one row per day within ``days``, adding ``day`` and ``age``."""
    block_end = F.col("block_end")
    max_age = F.least(block_end - to_epoch_day(days.first), F.lit(BLOCK_DAYS - 1))
    min_age = F.greatest(block_end - to_epoch_day(days.last), F.lit(0))
    return (
        blocks_df.filter(max_age >= min_age)
        .withColumn("age", F.explode(F.sequence(max_age, min_age)))
        .withColumn("day", F.date_from_unix_date(block_end - F.col("age")))
    )


def day_values(totals: Column, bitmask: Column, age: Column) -> dict[str, Column]:
    """Return the total, label and lag feature columns for one day of a block."""
    day_bitmask = trails.shift_back(bitmask, age)
    return {
        "total_sold": F.coalesce(totals[age], F.lit(0)),
        "sold": trails.sold(day_bitmask),
        **lag_features(day_bitmask),
    }


def _get_sales_with_lookback(history: SalesHistory, days: Period) -> DataFrame:
    """Return the daily totals for ``days`` and the preceding lookback window."""
    in_range = days.with_earlier(LOOKBACK_DAYS).covers(F.col("day"))
    return history.totals.filter(in_range).select("product_id", "day", "total_sold")


def _count_packed_products(history: SalesHistory) -> int:
    """Count the products that get blocks. Uncataloged ones are dropped only after aggregation."""
    return max(history.product_count, history.ids_seen)


def _repartition_by_product(
    sales_df: DataFrame, requested_df: DataFrame, block_count: int
) -> DataFrame:
    """Union the sales with the request rows, whose ``day`` is null, and repartition by product.

    The partition count is based on the number of output blocks. Adaptive query execution would
    otherwise size partitions for the sparse input, just before it is expanded into the dense panel
    and scored.
    """
    parallelism = sales_df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(math.ceil(block_count / _MAX_BLOCKS_PER_TASK), _MAX_TASKS)
    combined_df = sales_df.unionByName(requested_df, allowMissingColumns=True)
    return combined_df.repartition(max(parallelism, target_partitions), "product_id")


def _aggregate_into_blocks(
    df: DataFrame, sale_ends: Column, wanted_ends: Column
) -> DataFrame:
    """Aggregate sales into the requested blocks, keeping requested blocks that have no sales.

    Totals use one aggregate per age because that supports whole-stage codegen, unlike
    ``collect_list``. Spark prunes them from the plan when a job needs only labels and features.
    """
    is_requested, age = F.isnull("day"), F.col("age")
    sale_bit = F.when(is_sale(F.col("total_sold")), trails.sale_bit(age)).otherwise(0)
    totals_sql = ", ".join(
        f"max(total_sold) FILTER (WHERE age = {n})" for n in range(BLOCK_DAYS)
    )
    return (
        df.withColumn(
            "block_end",
            F.explode(F.when(is_requested, wanted_ends).otherwise(sale_ends)),
        )
        .withColumn("age", F.col("block_end") - F.unix_date("day"))
        .filter(is_requested | age.between(0, BLOCK_DAYS - 1 + LOOKBACK_DAYS))
        .groupBy(BLOCK_KEY)
        .agg(
            F.expr(f"array({totals_sql})").alias("totals"),
            F.bit_or(sale_bit).alias("trail"),
            F.bool_or(is_requested).alias("is_wanted"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )
