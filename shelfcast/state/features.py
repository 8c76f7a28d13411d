"""The incrementally maintained feature table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.features import LAG_FEATURES, calendar_features
from shelfcast.operators.blocks import get_required_days
from shelfcast.operators.changes import REMOVED, apply_changes
from shelfcast.operators.daily import PRODUCT_DAY_KEY
from shelfcast.operators.feature_changes import diff_features, find_stale_blocks
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.panel import build_feature_rows
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import KeyedTable, StoredTable
from shelfcast.state.totals import MaintainedTotals, TotalsTable

FEATURE_TABLE_SCHEMA = """
    day date, product_id bigint, total_sold bigint, sold int,
    year int, month int, day_of_year int, day_of_week int, is_weekend int,
    sold_lag_1 int, sold_last_7 bigint, sold_last_30 bigint
"""


class FeatureTable(KeyedTable):
    """The product-day feature panel, partitioned by year because training reads whole years.

    The catalog snapshot used to build each version is stored alongside it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            FEATURE_TABLE_SCHEMA,
            PRODUCT_DAY_KEY,
            partition=F.year("day"),
        )
        self._catalog = StoredTable(spark, f"{folder}/catalog", "product_id bigint")

    def catch_up(self, totals: MaintainedTotals, base_products: DataFrame) -> DataFrame:
        """Upsert or delete the rows affected by changes to totals and products, and return the diff.

        On first use, the table is built from the base tables.
        """
        products = base_products.select("product_id")
        if self.version is None:
            base_version = totals.journal.base_version
            self._catalog.replace(products, base_version)
            base_tables = totals.table.read(base_version), self._catalog.read(
                base_version
            )
            self.replace(
                build_feature_rows(SalesHistory.of_totals(*base_tables)), base_version
            )
        applied_version = self.version
        latest_version = totals.table.version
        if applied_version == latest_version:
            change = F.lit(None).cast("string").alias("change")
            return self._scan([]).select(
                "day", "product_id", change, "total_sold", "sold", *LAG_FEATURES
            )

        catalog = apply_changes(
            products, totals.journal.changes().products, "product_id"
        )
        self._catalog.replace(catalog, latest_version)
        old_history, new_history = (
            self._history(totals.table, version)
            for version in (applied_version, latest_version)
        )
        stale_blocks = materialize(
            find_stale_blocks(
                old_history,
                new_history,
                totals.table.keys_upserted_after(applied_version),
            )
        )
        month_partitions = totals.table.partitions_of(get_required_days(stale_blocks))
        old_history = replace(
            old_history, totals=totals.table.read(applied_version, month_partitions)
        )
        new_history = replace(
            new_history, totals=totals.table.read(latest_version, month_partitions)
        )
        diff_df = materialize(diff_features(old_history, new_history, stale_blocks))
        self.upsert(
            diff_df.withColumns(calendar_features(F.col("day"))),
            latest_version,
            delete_where=F.col("change") == REMOVED,
        )
        return diff_df

    def _history(self, totals: TotalsTable, version: int) -> SalesHistory:
        catalog = self._catalog.read(version)
        calendar = totals.calendar(version)
        return SalesHistory(totals.read(version), catalog, catalog.count(), calendar)
