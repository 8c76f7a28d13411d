"""Top-k rankings, row numbers and running totals that avoid shuffling a whole group to one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize


def probability_desc_order(probability: str = "sale_probability") -> list[Column]:
    """Return the product sort order: unrounded probability descending, then id ascending."""
    return [F.col(probability).desc(), F.col("product_id").asc()]


def top_products(
    scored: DataFrame,
    k: int,
    per: Sequence[str] = ("day",),
    probability: str = "sale_probability",
) -> DataFrame:
    """Return the top ``k`` products by probability in each group, with a 1-based ``rank``.

    Spark pushes the rank filter down as a limit before the shuffle, so each task shuffles at most
    ``k`` rows per group.
    """
    rank_window = Window.partitionBy(*per).orderBy(*probability_desc_order(probability))
    ranked = scored.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k)


def with_top_ranks(scored: DataFrame, k: int) -> DataFrame:
    """Add a ``rank`` for each day's top ``k`` products by probability, null for all other rows."""
    scored = materialize(scored)
    ranks = materialize(top_products(scored, k).select("day", "product_id", "rank"))
    return scored.join(ranks, ["day", "product_id"], "left").select(
        *scored.columns, "rank"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add a global running total of a non-null integer ``value``. ``order_by`` must have no ties.

    Rows are range-partitioned. Each partition computes its own running total, offset by the sum of
    the preceding partitions, so only one sum per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_range")
    ]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(value).over(running_window)
    ).drop("_range")
