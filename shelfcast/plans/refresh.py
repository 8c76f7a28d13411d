"""Jobs that ingest change logs for the catalog, sale headers and sale lines.

Each job records ingested changes in a journal under ``output_dir``, so it is safe to rerun on the
same or newer logs. When the three base tables in ``data_dir`` are replaced, the jobs continue from
the new snapshot. A ``snapshot_id`` identifies the tables' content, for cases where their files may
be moved or touched without the data changing.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.saved import DEFAULT_MODEL, ModelReference
from shelfcast.operators.changes import apply_change_logs
from shelfcast.operators.daily import enrich_lines
from shelfcast.operators.forecast import build_daily_rankings
from shelfcast.operators.history import load_recent_history
from shelfcast.operators.panel import RECENT_DAYS, get_recent_rows
from shelfcast.operators.reports import ranked_rows
from shelfcast.parameters import HORIZON_DAYS, TOP_PRODUCTS, ForecastRequest
from shelfcast.sources.inputs import read_change_logs, read_sales
from shelfcast.sources.outputs import publish_table
from shelfcast.sources.schemas import TABLE_NAMES, SalesTables
from shelfcast.sources.scratch import resolve_output_dir
from shelfcast.state.features import FeatureTable
from shelfcast.state.journal import ChangeJournal, combine_logs
from shelfcast.state.totals import MaintainedTotals


def merge_source_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Write copies of the catalog, header and line tables with all logged changes applied.

    Returns the merged lines, each with its sale time and whether its header and product exist.
    """
    output_path = resolve_output_dir(spark, output_dir)
    change_logs = _ingest_change_logs(spark, data_dir, output_path, snapshot_id)
    merged = apply_change_logs(read_sales(spark, data_dir), change_logs)
    published = (
        publish_table(df, f"{output_path}/{name}")
        for df, name in zip(merged, TABLE_NAMES)
    )
    return enrich_lines(SalesTables(*published))


def daily_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Update stored daily totals with new, late-arriving and corrected sales, and report changes.

    The report is also saved, and includes changes that a failed run applied but did not report.
    """
    totals = MaintainedTotals(
        spark, data_dir, resolve_output_dir(spark, output_dir), snapshot_id
    )
    totals.apply(combine_logs(read_change_logs(spark, data_dir)))
    return totals.report()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Refresh the stored feature table and return the changed rows.

    A correction propagates to the product's next 30 days, and new products are backfilled for
    every calendar day.
    """
    output_path = resolve_output_dir(spark, output_dir)
    totals = MaintainedTotals(spark, data_dir, output_path, snapshot_id)
    totals.apply(combine_logs(read_change_logs(spark, data_dir)))
    feature_table = FeatureTable(spark, f"{output_path}/maintained_features")
    return feature_table.catch_up(totals, read_sales(spark, data_dir).products)


def nightly_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = HORIZON_DAYS.default,
    top_products: int = TOP_PRODUCTS.default,
    model: ModelReference = DEFAULT_MODEL,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Ingest the change logs, save the recent history and publish updated product rankings.

    The saved model is not retrained. The new rankings fully overwrite the published ones.
    """
    request = ForecastRequest(horizon_days, top_products)
    forest = model.load(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    change_logs = _ingest_change_logs(spark, data_dir, output_path, snapshot_id)
    history = load_recent_history(read_sales(spark, data_dir), RECENT_DAYS, change_logs)
    rankings_df = ranked_rows(build_daily_rankings(history, forest, request))
    publish_table(get_recent_rows(history), f"{output_path}/recent_history")
    return publish_table(rankings_df, f"{output_path}/published_forecast")


def _ingest_change_logs(
    spark: SparkSession, data_dir: str, folder: str, snapshot_id: str | None
) -> SalesTables:
    """Record the logs from ``data_dir`` in the journal in ``folder`` and return all its changes."""
    journal = ChangeJournal(spark, data_dir, folder, snapshot_id)
    journal.record(combine_logs(read_change_logs(spark, data_dir)))
    return journal.changes()
