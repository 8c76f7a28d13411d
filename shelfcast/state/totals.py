"""Persisted daily totals with incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.changes import diff_daily_totals, compute_total_deltas
from shelfcast.operators.daily import (
    PRODUCT_DAY_KEY,
    TOTALS_SCHEMA,
    add_totals,
    compute_net_totals,
)
from shelfcast.periods import Period
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import read_sales
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import KeyedTable, StoredTable
from shelfcast.state.journal import ChangeJournal

_DIFFERENCES_SCHEMA = """
    product_id bigint, day date, change string, old_total bigint, new_total bigint
"""


class TotalsTable(KeyedTable):
    """``line_count`` and ``total_sold`` per product and day with sale lines, partitioned by month.

    Lines without a product are stored under a null ID because they still extend the date range.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        month = F.year("day") * 100 + F.month("day")
        super().__init__(
            spark, table_dir, TOTALS_SCHEMA, PRODUCT_DAY_KEY, partition=month
        )

    def add(self, deltas: DataFrame, version: int) -> None:
        """Apply ``deltas`` at most once per version, deleting rows whose line count drops to 0."""
        if self.version is None:
            by_month = deltas.withColumn("month", self._partition).hint(
                "rebalance", "month"
            )
            self.replace(by_month, version)
        elif not self.has_reached(version):
            deltas = materialize(deltas)
            is_empty = F.col("line_count") == 0
            self.upsert(add_totals(self.lookup(deltas), deltas), version, is_empty)

    def reset(self, totals: DataFrame, version: int) -> None:
        """Update the table to match ``totals``, writing only the rows that differ."""
        if self.version is not None:
            negated = {name: -F.col(name) for name in ("line_count", "total_sold")}
            totals = add_totals(totals, self.read().withColumns(negated)).filter(
                (F.col("line_count") != 0) | (F.col("total_sold") != 0)
            )
        self.add(totals, version)

    def of_products(self) -> DataFrame:
        """Return the current totals with a non-null ``product_id``."""
        return self.read().filter(F.col("product_id").isNotNull())

    def calendar(self, version: int) -> Period:
        """Return the date range of the totals, using only the first and last month partitions."""
        stored_partitions, parts = self._layout(version)
        months = sorted(
            stored_partitions.keys() | self.partitions_of(self._scan(parts))
        )
        while months:
            boundary_totals = self.read(version, {months[0], months[-1]})
            first_day, last_day = boundary_totals.agg(
                F.min("day"), F.max("day")
            ).first()
            nonempty_months = {
                day.year * 100 + day.month for day in (first_day, last_day) if day
            }
            empty_months = {months[0], months[-1]} - nonempty_months
            if not empty_months:
                return Period(first_day, last_day)
            months = [month for month in months if month not in empty_months]
        return Period.empty()

    def differences_since(self, version: int) -> DataFrame:
        """Return the diff between the product totals at ``version`` and the current totals."""
        old_totals = self.lookup(self.keys_upserted_after(version), version)
        has_product = F.col("product_id").isNotNull()
        new_totals = self.upserted_after(version)
        return diff_daily_totals(
            old_totals.filter(has_product), new_totals.filter(has_product)
        )


class MaintainedTotals:
    """Daily totals computed from base tables and updated incrementally from a change journal."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        snapshot_id: str | None = None,
    ) -> None:
        """Open the tables in ``output_dir``, recomputing totals if ``data_dir`` is a new snapshot."""
        self._base = read_sales(spark, data_dir, with_catalog=False)
        self.journal = ChangeJournal(spark, data_dir, output_dir, snapshot_id)
        self.table = TotalsTable(spark, f"{output_dir}/daily_totals")
        self._reports = StoredTable(
            spark, f"{output_dir}/total_changes", _DIFFERENCES_SCHEMA
        )
        if not self.table.has_reached(self.journal.base_version):
            totals = compute_net_totals(self._base.lines, self._base.headers)
            with shuffles_sized_for(self._base.lines):
                self.table.reset(totals, self.journal.base_version)

    def apply(self, changes: DataFrame) -> None:
        """Record the combined change logs, then upsert or delete the affected totals."""
        self.journal.record(changes)
        applied_version = self.table.version
        if applied_version < self.journal.version:
            applied = self.journal.changes(applied_version)
            pending = self.journal.changes_after(applied_version)
            with shuffles_sized_for(self._base.lines, pending.lines):
                self.table.add(
                    compute_total_deltas(self._base, applied, pending),
                    self.journal.version,
                )

    def report(self) -> DataFrame:
        """Persist and return the changes to the totals that have not been reported yet."""
        reported_version = self._reports.version or self.table.first_version
        if reported_version == self.table.version:
            return self._reports.read().limit(0)
        self._reports.replace(
            self.table.differences_since(reported_version), self.table.version
        )
        return self._reports.read()
