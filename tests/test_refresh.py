"""Test that incremental refreshes match a full rebuild despite out-of-order changes and crashes."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.operators import changes
from shelfcast.plans import refresh
from shelfcast.sources.outputs import get_published_path
from shelfcast.sources.schemas import LOG_NAMES, TABLE_NAMES
from shelfcast.state.features import FeatureTable
from shelfcast.state.totals import TotalsTable
from tests import shops
from tests.comparing import assert_matches_reference_sql, get_file_mtimes
from tests.faults import dying_after_commit, dying_before_commit


def assert_matches_full_rebuild(spark, output_dir, data_dir):
    totals_df = TotalsTable(spark, f"{output_dir}/daily_totals").of_products()
    assert_matches_reference_sql(totals_df, "product_totals_after_changes", data_dir)
    features_df = FeatureTable(spark, f"{output_dir}/maintained_features").read()
    assert_matches_reference_sql(features_df, "feature_table_after_changes", data_dir)


def test_refresh_handles_out_of_order_batches_and_failed_runs(spark, tmp_path):
    tables = shops.make_edge_case_tables()
    data_dir = shops.write_shop(
        tmp_path / "data", {name: tables[name] for name in TABLE_NAMES}
    )

    def append_change_batch(batch_index):
        for name in LOG_NAMES:
            shops.append_parquet_file(data_dir, name, tables[name][batch_index::3])

    append_change_batch(0)
    refresh.feature_table_refresh(spark, data_dir, tmp_path)
    append_change_batch(1)
    with dying_before_commit("daily_totals"):
        refresh.feature_table_refresh(spark, data_dir, tmp_path)
    append_change_batch(2)
    refresh.daily_sales_refresh(spark, data_dir, tmp_path)
    assert refresh.feature_table_refresh(spark, data_dir, tmp_path).count() > 0

    assert refresh.daily_sales_refresh(spark, data_dir, tmp_path).collect() == []
    assert refresh.feature_table_refresh(spark, data_dir, tmp_path).collect() == []
    assert_matches_full_rebuild(spark, tmp_path, data_dir)


@pytest.mark.parametrize(
    "header_changes",
    [
        [("update", 0, datetime(2023, 9, 1)), ("delete", 2)],
        [("delete", 0), ("delete", 1), ("delete", 2)],
    ],
    ids=["starts and ends earlier", "vanishes"],
)
def test_refresh_handles_calendar_range_changes(spark, tmp_path, header_changes):
    sales = [(1, date(2024, 1, 1)), (2, date(2024, 1, 20)), (1, date(2024, 5, 1))]
    change_log = [
        (n, shops.CHANGED_AT, *change) for n, change in enumerate(header_changes)
    ]
    tables = shops.make_sales_tables([1, 2, 3], sales) | {"header_changes": change_log}
    data_dir = shops.write_shop(tmp_path / "data", tables)
    diff_df = refresh.feature_table_refresh(spark, data_dir, tmp_path)
    assert_matches_reference_sql(diff_df, "feature_table_refresh", data_dir)
    assert_matches_full_rebuild(spark, tmp_path, data_dir)


def test_merged_tables_keep_all_columns_and_survive_log_rotation(
    spark, awkward_shop, tmp_path
):
    refresh.merge_source_changes(spark, awkward_shop, tmp_path, snapshot_id="first")
    tables = shops.make_edge_case_tables()
    oldest_changes = {
        name: sorted(tables[name], key=lambda row: row[0])[:5] for name in LOG_NAMES
    }
    rotated_dir = shops.write_shop(tmp_path / "rotated", tables | oldest_changes)
    refresh.merge_source_changes(spark, rotated_dir, tmp_path, snapshot_id="first")
    for name in TABLE_NAMES:
        merged_df = spark.read.parquet(get_published_path(spark, tmp_path / name))
        assert_matches_reference_sql(merged_df, f"merged_{name}", awkward_shop)


def test_refresh_detects_base_table_edit_with_same_file_size(spark, tmp_path):
    change_logs = {"detail_changes": [(1, shops.CHANGED_AT, "insert", 12, 4, 3, 6)]}
    data_dir = shops.write_shop(tmp_path / "data", shops.FIVE_DAY_TABLES | change_logs)
    [file] = Path(data_dir).glob("sale_details.parquet/*")
    lines, file_sizes = pq.read_table(file), set()
    for sign in (1, -1):
        quantities = pc.multiply(lines["quantity"], sign).cast("int32")
        pq.write_table(
            lines.set_column(3, "quantity", quantities), file, compression="none"
        )
        file_sizes.add(file.stat().st_size)
        assert refresh.daily_sales_refresh(spark, data_dir, tmp_path).count() > 0
        assert refresh.feature_table_refresh(spark, data_dir, tmp_path).count() > 0
        assert_matches_full_rebuild(spark, tmp_path, data_dir)
    assert len(file_sizes) == 1


def test_nightly_refresh_continues_from_new_snapshot(
    spark, awkward_shop, five_day_shop, tmp_path
):
    refresh.nightly_forecast_refresh(spark, awkward_shop, tmp_path)
    rankings_df = refresh.nightly_forecast_refresh(spark, five_day_shop, tmp_path)
    assert_matches_reference_sql(rankings_df, "nightly_forecast_refresh", five_day_shop)


def test_refresh_recovers_diff_after_crash_and_rerun_is_noop(
    spark, awkward_shop, tmp_path
):
    with dying_before_commit("total_changes"):
        refresh.daily_sales_refresh(spark, awkward_shop, tmp_path)
    diff_df = refresh.daily_sales_refresh(spark, awkward_shop, tmp_path)
    assert_matches_reference_sql(diff_df, "daily_sales_refresh", awkward_shop)
    with dying_after_commit("catalog"):
        refresh.feature_table_refresh(spark, awkward_shop, tmp_path)
    features_df = refresh.feature_table_refresh(spark, awkward_shop, tmp_path)
    assert_matches_reference_sql(features_df, "feature_table_refresh", awkward_shop)

    mtimes_before = get_file_mtimes(tmp_path)
    reruns = [
        (refresh.daily_sales_refresh, diff_df),
        (refresh.feature_table_refresh, features_df),
    ]
    for job, first_df in reruns:
        rerun_df = job(spark, awkward_shop, tmp_path)
        assert (rerun_df.dtypes, rerun_df.collect()) == (first_df.dtypes, [])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_small_batch_scans_lines_once_and_prunes_partitions(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    days = shops.days_between(date(2023, 1, 1), date(2023, 12, 31))
    tables = shops.make_sales_tables([1], [(1, day) for day in days])
    data_dir = shops.write_shop(tmp_path / "data", tables)
    refresh.daily_sales_refresh(spark, data_dir, tmp_path)
    for file in tmp_path.glob("daily_totals/*/partition=20230[2-9]/*.parquet"):
        # Corrupt these monthly partitions so the test fails if they are scanned.
        file.write_bytes(b"not Parquet")

    monkeypatch.setattr(changes, "materialize", Mock(wraps=changes.materialize))
    date_update = (1, shops.CHANGED_AT, "update", 0, datetime(2023, 12, 31))
    shops.append_parquet_file(data_dir, "header_changes", [date_update])
    assert sorted(refresh.daily_sales_refresh(spark, data_dir, tmp_path).collect()) == [
        (1, days[0], "removed", 1, None),
        (1, days[-1], "changed", 1, 2),
    ]
    queries = [
        call.args[0]._jdf.queryExecution()
        for call in changes.materialize.call_args_list
    ]
    assert (
        sum(
            query.executedPlan().toString().count("sale_details.parquet")
            for query in queries
        )
        == 1
    )
