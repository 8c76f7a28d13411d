"""Sales history: sparse daily totals, the product catalog and the calendar range.

The history represents the dense *panel* (every cataloged product on every calendar day) without
materializing it. Lines are joined to headers once, and downstream steps read the much smaller
totals.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.features import LOOKBACK_DAYS, is_sale
from shelfcast.operators.changes import get_latest_sales
from shelfcast.operators.daily import (
    filter_to_catalog,
    daily_totals,
    join_sale_headers,
    filter_sales_since,
)
from shelfcast.periods import ALL_TIME, Period
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.schemas import SalesTables
from shelfcast.sources.scratch import materialize

# Allows for headers without lines after the last sale, and for days when the shop was closed.
_RECENT_MARGIN_DAYS = 45


class LabelCounts(NamedTuple):
    """Counts of all panel rows and of positive (sold) rows."""

    rows: int
    sold: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.sold < self.rows


@dataclass(frozen=True)
class SalesHistory:
    """Daily sales totals with the product catalog and the calendar range.

    The calendar spans the first to the last day with any sale line, cataloged or not. A partially
    loaded history has a later calendar start, and its totals include enough lookback to compute
    every feature correctly. ``ids_seen`` is the approximate distinct count of product ids across
    the totals and the catalog, used only to size tasks.
    """

    totals: DataFrame
    catalog: DataFrame
    product_count: int
    calendar: Period
    ids_seen: int = 0

    @classmethod
    def of_totals(cls, totals: DataFrame, products: DataFrame) -> SalesHistory:
        """Build a history from stored daily totals and a catalog, computing stats in one job."""
        catalog = products.select("product_id")
        coalesced_id = F.coalesce("product_id", "sold_id")
        first_day, last_day, product_count, approx_id_count = (
            totals.select("day", F.col("product_id").alias("sold_id"))
            .unionByName(catalog, allowMissingColumns=True)
            .agg(
                F.min("day"),
                F.max("day"),
                F.count("product_id"),
                F.approx_count_distinct(coalesced_id),
            )
            .first()
        )
        calendar = Period(first_day, last_day) if first_day else Period.empty()
        return cls(totals, catalog, product_count, calendar, approx_id_count)

    @property
    def last_day(self) -> date:
        """The forecast origin, derived from the data rather than the system clock."""
        self.require_sales()
        return self.calendar.last

    def require_sales(self) -> None:
        if not self.calendar.days:
            raise InsufficientDataError("No sale line has a dated header")

    def require_panel(self) -> None:
        self.require_sales()
        if not self.product_count:
            raise InsufficientDataError("The catalog is empty")

    def during(self, period: Period) -> SalesHistory:
        """Return a copy with the calendar restricted to ``period``."""
        return replace(self, calendar=self.calendar & period)

    def panel_rows(self, period: Period = ALL_TIME) -> int:
        return self.product_count * (self.calendar & period).days

    def sale_days(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the daily totals of the panel rows labeled as a sale."""
        in_period = (self.calendar & period).covers(F.col("day"))
        return filter_to_catalog(
            self.totals.filter(in_period & is_sale(F.col("total_sold"))), self.catalog
        )

    def count_labels(self, period: Period = ALL_TIME) -> LabelCounts:
        return LabelCounts(self.panel_rows(period), self.sale_days(period).count())


def load_history(
    tables: SalesTables,
    change_logs: SalesTables | None = None,
    first_day: date | None = None,
) -> SalesHistory:
    """Load the history with any ``change_logs`` applied, starting at ``first_day`` if given."""
    sizing_inputs = [tables.lines]
    if change_logs and not all(log.isEmpty() for log in change_logs):
        with shuffles_sized_for(tables.headers, change_logs.headers):
            tables = get_latest_sales(tables, change_logs, first_day)
        sizing_inputs.append(change_logs.lines)
    if first_day:
        tables = filter_sales_since(tables, first_day)
        sizing_inputs = [tables.lines]
    with shuffles_sized_for(*sizing_inputs):
        totals = materialize(
            daily_totals(join_sale_headers(tables.lines, tables.headers))
        )
    return SalesHistory.of_totals(totals, tables.products)


def load_history_during(
    tables: SalesTables, period: Period, change_logs: SalesTables | None = None
) -> SalesHistory:
    """Load the history restricted to ``period``.

    Falls back to a full load only if the partial load's calendar starts after ``period`` does,
    since older sales could move that start earlier.
    """
    history = load_history(
        tables, change_logs, period.with_earlier(LOOKBACK_DAYS).first
    )
    if history.calendar.first > period.first:
        history = load_history(tables, change_logs)
    return history.during(period)


def load_recent_history(
    tables: SalesTables, days: int = 1, change_logs: SalesTables | None = None
) -> SalesHistory:
    """Load the last ``days`` days of the history, at a cost independent of its total length.

    Falls back to a full load only if the sales near the latest header span too few days.
    """
    required_days = days + LOOKBACK_DAYS
    timestamps = tables.headers.select("sold_at")
    if change_logs:
        timestamps = timestamps.union(change_logs.headers.select("sold_at"))
    latest_day = timestamps.agg(F.max("sold_at").cast("date")).first()[0] or date.min
    recent_period = Period(date.min, latest_day).tail(
        required_days + _RECENT_MARGIN_DAYS
    )
    history = load_history(tables, change_logs, recent_period.first)
    if history.calendar.days < required_days:
        history = load_history(tables, change_logs)
    return history.during(history.calendar.tail(days))
