"""Apply change data capture (CDC) logs and compute their effect on daily totals.

For each key, the change with the highest ``change_id`` takes precedence. A ``delete`` removes the
row; any other operation upserts the full row. The result is therefore unaffected by row order or
duplicates in the log.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import sum_or_zero
from shelfcast.operators.daily import PRODUCT_DAY_KEY, sold_since
from shelfcast.sources.schemas import TABLE_KEYS, SalesTables
from shelfcast.sources.scratch import materialize

DELETE = "delete"
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
_SALE_TIME_COLUMNS = ["sale_id", "sold_at"]


def get_latest_changes(log: DataFrame, *key: str) -> DataFrame:
    """Return the latest change per key. Uses an aggregate so that hot keys are reduced map-side."""
    values = F.struct(*(name for name in log.columns if name not in key))
    latest_df = log.groupBy(*key).agg(F.max_by(values, "change_id").alias("winner"))
    return latest_df.select(*key, "winner.*")


def apply_changes(
    table: DataFrame,
    log: DataFrame,
    key: str,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge the upserts and deletes in ``log`` into ``table``.

    ``keep`` filters the result, but is pushed down ahead of the merge.
    """
    latest_df = get_latest_changes(log.select("change_id", "op", *table.columns), key)
    upserts_df = latest_df.filter(F.col("op") != DELETE).select(*table.columns)
    unchanged_df = keep(table).join(latest_df, key, "left_anti")
    return unchanged_df.unionByName(keep(upserts_df)).select(*table.columns)


def apply_change_logs(tables: SalesTables, logs: SalesTables) -> SalesTables:
    """Apply the change logs to all three tables, keeping every column."""
    return SalesTables(*map(apply_changes, tables, logs, TABLE_KEYS))


def get_latest_sales(
    tables: SalesTables, logs: SalesTables, first_day: date | None = None
) -> SalesTables:
    """Apply the change logs and return the inputs for a sales history, from ``first_day`` if given.

    The merged headers are materialized because they are read more than once, and because the join
    to the lines can split a skewed sale only if they come from a plain scan. Headers before
    ``first_day`` are filtered out ahead of the merge.
    """

    def filter_recent(headers: DataFrame) -> DataFrame:
        return headers.filter(sold_since(first_day)) if first_day else headers

    products, headers, lines = tables
    return SalesTables(
        materialize(
            apply_changes(products.select("product_id"), logs.products, "product_id")
        ),
        materialize(
            apply_changes(
                headers.select(_SALE_TIME_COLUMNS),
                logs.headers,
                "sale_id",
                filter_recent,
            )
        ),
        apply_changes(lines, logs.lines, "line_id"),
    )


def change_type(in_old: Column, in_new: Column) -> Column:
    """Classify a row that differs between two snapshots as added, removed or changed."""
    return F.when(~in_old, ADDED).when(~in_new, REMOVED).otherwise(CHANGED)


def compute_total_deltas(
    base: SalesTables, applied: SalesTables, pending: SalesTables
) -> DataFrame:
    """Compute the daily total deltas from ``pending`` changes on top of ``base`` and ``applied``.

    Each pending change must be newer than the applied changes for its key. Only lines that changed,
    or whose header changed, are joined: old versions are subtracted and new versions are added.
    A single scan finds these lines and skips files outside the changed ID ranges.
    """
    changed_lines_df = pending.lines.select(
        "line_id", F.lit(True).alias("is_changed")
    ).distinct()
    changed_sales_df = pending.headers.select(
        "sale_id", F.lit(True).alias("is_moved")
    ).distinct()
    id_bounds = (
        pending.lines.select("line_id")
        .unionByName(pending.headers.select("sale_id"), allowMissingColumns=True)
        .agg(F.min("line_id"), F.max("line_id"), F.min("sale_id"), F.max("sale_id"))
        .first()
    )
    in_range = F.col("line_id").between(*id_bounds[:2]) | F.col("sale_id").between(
        *id_bounds[2:]
    )

    def filter_affected(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.filter(in_range)
            .join(changed_sales_df, "sale_id", "left")
            .join(changed_lines_df, "line_id", "left")
            .filter(F.col("is_changed") | F.col("is_moved"))
            .select(*lines_df.columns)
        )

    old_lines_df = materialize(
        apply_changes(base.lines, applied.lines, "line_id", filter_affected)
    )
    new_lines_df = apply_changes(old_lines_df, pending.lines, "line_id")
    sale_ids_df = (
        old_lines_df.select("sale_id").union(pending.lines.select("sale_id")).distinct()
    )
    days_df = materialize(
        _get_old_and_new_days(
            sale_ids_df, base.headers, applied.headers, pending.headers
        )
    )

    sign = F.col("sign")
    return (
        old_lines_df.withColumn("sign", F.lit(-1))
        .unionByName(new_lines_df.withColumn("sign", F.lit(1)))
        .join(days_df, "sale_id")
        .withColumn(
            "day", F.when(sign < 0, F.col("old_day")).otherwise(F.col("new_day"))
        )
        .filter(F.col("day").isNotNull())
        .groupBy(PRODUCT_DAY_KEY)
        .agg(
            F.sum(sign).alias("line_count"),
            sum_or_zero(sign * F.col("quantity").cast("bigint")).alias("total_sold"),
        )
        .filter((F.col("line_count") != 0) | (F.col("total_sold") != 0))
    )


def _get_old_and_new_days(
    sale_ids_df: DataFrame,
    headers: DataFrame,
    applied_df: DataFrame,
    pending_df: DataFrame,
) -> DataFrame:
    """Return each sale's day before and after the pending changes (null without a dated header)."""

    def filter_to_sales(df: DataFrame) -> DataFrame:
        return df.join(sale_ids_df, "sale_id", "left_semi")

    day = F.col("sold_at").cast("date")
    op = F.col("op")
    old_df = apply_changes(
        headers.select(_SALE_TIME_COLUMNS), applied_df, "sale_id", filter_to_sales
    )
    changes_df = get_latest_changes(
        pending_df.select("change_id", "op", *_SALE_TIME_COLUMNS), "sale_id"
    )
    new_day = F.when(op.isNull(), F.col("old_day")).when(op != DELETE, day)
    return (
        old_df.select("sale_id", day.alias("old_day"))
        .join(changes_df, "sale_id", "full")
        .select("sale_id", "old_day", new_day.alias("new_day"))
    )


def diff_daily_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the product-days whose totals differ, with the ``change`` type and both totals."""
    old_total = F.col("old_total")
    new_total = F.col("new_total")
    change = change_type(old_total.isNotNull(), new_total.isNotNull())
    return (
        old_df.select(*PRODUCT_DAY_KEY, F.col("total_sold").alias("old_total"))
        .join(
            new_df.select(*PRODUCT_DAY_KEY, F.col("total_sold").alias("new_total")),
            PRODUCT_DAY_KEY,
            "full",
        )
        .filter(~old_total.eqNullSafe(new_total))
        .select(*PRODUCT_DAY_KEY, change.alias("change"), old_total, new_total)
    )
