"""Data quality jobs that profile the sales data and report records excluded from the model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal, day_name, recording_delay_days
from shelfcast.functions.features import CALENDAR_FEATURES, calendar_features, is_sale
from shelfcast.functions.numeric import sum_or_zero
from shelfcast.operators.daily import (
    PRODUCT_DAY_KEY,
    filter_to_catalog,
    join_sale_headers,
    enrich_lines,
)
from shelfcast.operators.history import load_history
from shelfcast.parameters import HOLDOUT_YEAR
from shelfcast.periods import Period
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import Source, read_sales
from shelfcast.sources.outputs import publish_table
from shelfcast.sources.scratch import materialize, resolve_output_dir


def input_check(
    spark: SparkSession, source: Source, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return a one-row summary of whether the sales and catalog are sufficient for training.

    The ``verdict`` is ``no_data``, ``no_split`` (no training or no holdout rows), ``one_class`` or
    ``ok``. Unlike training, this job never fails on insufficient data.
    """
    history = load_history(read_sales(spark, source))
    calendar = history.calendar
    train_counts = history.count_labels(Period.before_year(holdout_year))
    counts = {
        "panel_rows": history.panel_rows(),
        "train_rows": train_counts.rows,
        "test_rows": history.panel_rows(Period.year(holdout_year)),
        "train_sold": train_counts.sold,
    }
    verdict = (
        F.when((F.count("*") == 0) | F.lit(history.product_count == 0), "no_data")
        .when(F.lit(0 in (counts["train_rows"], counts["test_rows"])), "no_split")
        .otherwise("ok" if train_counts.has_both_classes else "one_class")
    )
    has_dates = F.lit(calendar.days > 0)
    return history.totals.agg(
        F.lit(history.product_count).cast("bigint").alias("catalog_rows"),
        F.count("*").alias("daily_rows"),
        F.when(has_dates, date_literal(calendar.first)).alias("first_day"),
        F.when(has_dates, date_literal(calendar.last)).alias("last_day"),
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        verdict.alias("verdict"),
    )


def calendar_days(spark: SparkSession, source: Source) -> DataFrame:
    """List every calendar day with its features, line count and number of products sold.

    The model treats a day without lines, such as a closure or an outage, as having no sales.
    """
    history = load_history(read_sales(spark, source))
    line_counts = history.totals.groupBy("day").agg(
        F.sum("line_count").alias("line_count")
    )
    product_counts = (
        history.sale_days().groupBy("day").agg(F.count("*").alias("sold_products"))
    )
    return (
        history.calendar.to_frame(spark)
        .withColumns(
            calendar_features(F.col("day")) | {"day_name": day_name(F.col("day"))}
        )
        .join(line_counts, "day", "left")
        .join(product_counts, "day", "left")
        .fillna(0, ["line_count", "sold_products"])
        .select("day", *CALENDAR_FEATURES, "day_name", "line_count", "sold_products")
    )


def excluded_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine sale lines that do not contribute to the panel, with the first failed check."""
    reason = (
        F.when(~F.col("has_header"), "no_header")
        .when(F.isnull("sold_at"), "no_date")
        .when(F.isnull("product_id"), "no_product")
        .when(~F.col("in_catalog"), "uncataloged")
        .when(F.isnull("quantity"), "no_quantity")
    )
    tables = read_sales(spark, source)
    day = F.col("sold_at").cast("date")
    excluded = (
        enrich_lines(tables)
        .select(*tables.lines.columns, day.alias("day"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    with shuffles_sized_for(tables.lines):
        return publish_table(
            excluded, f"{resolve_output_dir(spark, output_dir)}/quarantine"
        )


def cancelled_sale_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find the product-days labeled as unsold because returns offset the units sold."""
    tables = read_sales(spark, source)
    quantity = F.col("quantity")
    cancelled_days = (
        join_sale_headers(
            tables.lines, tables.headers.filter(F.col("sold_at").isNotNull())
        )
        .groupBy(PRODUCT_DAY_KEY)
        .agg(
            F.sum(F.when(quantity > 0, quantity)).alias("units_sold"),
            (-F.sum(F.when(quantity < 0, quantity))).alias("units_returned"),
            F.sum(quantity).alias("total_sold"),
        )
        .filter(is_sale(F.col("units_sold")) & ~is_sale(F.col("total_sold")))
    )
    with shuffles_sized_for(tables.lines):
        return materialize(filter_to_catalog(cancelled_days, tables.products))


def late_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving sales change the totals and labels known at the end of each day.

    The shuffles use low-cardinality values because they compress well: a header's delay instead of
    its recording timestamp, and the late part of a total instead of the on-time part.
    """
    tables = read_sales(spark, data_dir)
    headers = tables.headers.filter(F.col("sold_at").isNotNull())
    delay = recording_delay_days(F.col("sold_at").cast("date"), F.col("recorded_at"))
    is_late = F.col("delay") > 0
    affected_days = (
        join_sale_headers(tables.lines, headers.withColumn("delay", delay))
        .groupBy("day", "product_id")
        .agg(
            sum_or_zero("quantity").alias("total_final"),
            sum_or_zero(F.when(is_late, F.col("quantity"))).alias("total_late"),
            F.count_if(is_late).alias("late_lines"),
            F.max("delay").alias("max_delay_days"),
        )
        .filter(F.col("late_lines") > 0)
    )
    total_final = F.col("total_final")
    total_on_time = total_final - F.col("total_late")
    # Partitions are coalesced by compressed size, but these rows are no smaller in memory.
    with shuffles_sized_for(tables.lines, merge_share=2 / 3):
        changes = filter_to_catalog(affected_days, tables.products).select(
            *PRODUCT_DAY_KEY,
            total_on_time.alias("total_on_time"),
            total_final,
            (is_sale(total_on_time) != is_sale(total_final)).alias("label_changed"),
            "late_lines",
            "max_delay_days",
        )
        return materialize(changes)


def product_sale_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each product's sale days to identify new, inactive and slow-moving products.

    Only days with a sale are read, so a product's window has at most one row per calendar day.
    """
    history = load_history(read_sales(spark, source))
    calendar = history.calendar
    product_window = Window.partitionBy("product_id").orderBy("day_index")
    day_index = F.col("day_index")
    gap = day_index - F.lag(day_index, default=-1).over(product_window) - 1
    streak_start = F.max(F.when(F.col("gap") > 0, day_index).otherwise(0)).over(
        product_window
    )
    profiles = (
        history.sale_days()
        .withColumn("day_index", F.date_diff("day", date_literal(calendar.first)))
        .withColumn("gap", gap)
        .withColumn("run", day_index - streak_start + 1)
        .groupBy("product_id")
        .agg(
            F.count("*").cast("int").alias("sale_days"),
            F.try_divide(F.count("*"), F.lit(calendar.days)).alias("sale_rate"),
            F.min("day").alias("first_sale_day"),
            F.max("day").alias("last_sale_day"),
            F.min(day_index).alias("days_before_first"),
            (calendar.days - 1 - F.max(day_index)).alias("days_since_last"),
            F.max("run").alias("longest_run"),
            F.max("gap").alias("longest_gap"),
        )
    )
    return (
        history.catalog.join(profiles, "product_id", "left")
        .fillna(0, ["sale_days", "sale_rate", "longest_run"])
        .fillna(calendar.days, ["days_before_first", "days_since_last"])
        .withColumn("longest_gap", F.greatest("longest_gap", "days_since_last"))
    )
