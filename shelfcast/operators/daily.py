"""Aggregate sale lines into daily totals.

Adaptive query execution splits a skewed sale or product across tasks, but only if the join itself
shuffles both sides. Pass headers and products as plain scans rather than pre-partitioning them by
the join key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfcast.functions.dates import date_literal
from shelfcast.sizing import with_lookup_join_hint
from shelfcast.sources.schemas import SalesTables

PRODUCT_DAY_KEY = ["product_id", "day"]
TOTALS_SCHEMA = "product_id bigint, day date, line_count bigint, total_sold bigint"


def join_sale_headers(
    lines_df: DataFrame, headers_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sale lines to their headers and add the sale ``day`` (null if undated).

    Use ``how="left"`` to keep lines with no matching header.
    """
    return lines_df.join(
        headers_df.withColumn("day", F.col("sold_at").cast("date")), "sale_id", how
    )


def daily_totals(dated_lines_df: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``total_sold`` by product and day, including null keys.

    The total is null if all quantities are null. NaN totals are replaced with 0.
    """
    total = F.sum("quantity")
    if isinstance(dated_lines_df.schema["quantity"].dataType, (FloatType, DoubleType)):
        total = F.nanvl(total, F.lit(0.0))
    return dated_lines_df.groupBy(PRODUCT_DAY_KEY).agg(
        F.count("*").alias("line_count"), total.alias("total_sold")
    )


def compute_net_totals(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Compute daily totals for lines with a sale date, filling null totals with 0."""
    totals_df = daily_totals(
        join_sale_headers(lines_df, headers_df.filter(F.col("sold_at").isNotNull()))
    )
    return totals_df.fillna(0, "total_sold")


def add_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Sum two sets of net totals by product and day."""
    return (
        totals_df.unionByName(deltas_df)
        .groupBy(PRODUCT_DAY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_sold").alias("total_sold"),
        )
    )


def filter_to_catalog(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Keep only rows whose product is in the catalog."""
    return df.join(
        with_lookup_join_hint(products_df.select("product_id")),
        "product_id",
        "left_semi",
    )


def enrich_lines(tables: SalesTables) -> DataFrame:
    """Add the header's ``sold_at`` and the ``has_header`` and ``in_catalog`` flags to each line."""
    headers_df = tables.headers.select(
        "sale_id", "sold_at", F.lit(True).alias("has_header")
    )
    products_df = tables.products.select("product_id", F.lit(True).alias("in_catalog"))
    return (
        tables.lines.join(headers_df, "sale_id", "left")
        .join(products_df, "product_id", "left")
        .fillna(False, ["has_header", "in_catalog"])
        .select(*tables.lines.columns, "sold_at", "has_header", "in_catalog")
    )


def sold_since(first_day: date) -> Column:
    return F.col("sold_at") >= date_literal(first_day).cast("timestamp_ntz")


def filter_sales_since(tables: SalesTables, first_day: date) -> SalesTables:
    """Filter the tables so their join yields exactly the lines sold on or after ``first_day``."""
    headers_df = tables.headers.filter(sold_since(first_day))
    return tables._replace(
        headers=headers_df, lines=filter_to_key_range(tables.lines, of=headers_df)
    )


def filter_to_key_range(
    df: DataFrame, of: DataFrame, key: str = "sale_id"
) -> DataFrame:
    """Keep rows whose join ``key`` lies between the minimum and maximum key in ``of``.

    This never changes the join result. When rows are stored in key order, as with IDs that increase
    over time, predicate pushdown lets the scan skip most of them.
    """
    min_key, max_key = of.agg(F.min(key), F.max(key)).first()
    return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
