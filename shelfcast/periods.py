"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last`` inclusive, empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def empty(cls) -> Period:
        return cls(date.max, date.min)

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def before_year(cls, year: int) -> Period:
        return cls(date.min, date(year - 1, 12, 31))

    @classmethod
    def from_year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date.max)

    @classmethod
    def after(cls, day: date, days: int) -> Period:
        """Return a period of length ``days`` starting the day after ``day``."""
        return cls(day + timedelta(1), day + timedelta(days))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def tail(self, days: int) -> Period:
        """Return the last ``days`` days, or the whole period if it is shorter."""
        return (
            self
            if self.days <= days
            else Period(self.last - timedelta(days - 1), self.last)
        )

    def with_earlier(self, days: int) -> Period:
        """Return the period with its start moved back by ``days``, clamped to ``date.min``."""
        return Period(
            date.fromordinal(max(self.first.toordinal() - days, 1)), self.last
        )

    def outside(self, other: Period) -> tuple[Period, Period]:
        """Return the parts of this period before and after ``other``."""
        before = after = Period.empty()
        if self.first < other.first:
            before = self & Period(date.min, other.first - timedelta(1))
        if self.last > other.last:
            after = self & Period(other.last + timedelta(1), date.max)
        return before, after

    def covers(self, day: Column) -> Column:
        """Test whether ``day`` is in the period, in a form that supports predicate pushdown."""
        return day.between(date_literal(self.first), date_literal(self.last))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``day`` in the period."""
        day = F.date_add(date_literal(self.first), F.col("id").cast("int"))
        return spark.range(self.days, numPartitions=1).select(day.alias("day"))

    def __and__(self, other: Period) -> Period:
        return Period(max(self.first, other.first), min(self.last, other.last))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


ALL_TIME = Period(date.min, date.max)
