"""Tests that the partition count of the line-to-header join scales with the number of lines."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast import sizing
from shelfcast.cli import JOBS
from shelfcast.operators.history import load_history
from shelfcast.sources.inputs import read_change_logs, read_sales
from tests import shops
from tests.comparing import assert_matches_reference_sql

DAYS = [date(2023, 12, 29), date(2023, 12, 31), date(2024, 1, 2)]
SALES = [(product, day) for product in (1, 2, 3, 4) for day in DAYS]


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    tables = shops.make_sales_tables([1, 2, 3, 4], SALES) | {
        "header_changes": [(1, shops.CHANGED_AT, "delete", 1)],
    }
    return shops.write_shop(tmp_path_factory.mktemp("small"), tables)


@pytest.fixture
def join_tasks(monkeypatch, configure):
    """Capture partition counts of sale_id shuffles in every Parquet write, at 2 rows per task."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def capture_partition_counts(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        partition_counts.extend(
            map(int, re.findall(r"hashpartitioning\(sale_id#\w+, (\d+)\)", plan))
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_partition_counts)
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return partition_counts


def test_shuffle_config_scales_with_row_count_and_is_restored_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sizing.shuffles_sized_for(
        spark.range(9_000_001)
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "10"
        assert (
            int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
            == 12 << 20
        )
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_preserves_smaller_advisory_partition_size(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    with sizing.shuffles_sized_for(spark.range(0)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        assert (
            int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
            == 20 << 10
        )


@pytest.mark.parametrize(
    "name",
    [
        "cancelled_sale_days",
        "approx_active_products",
        "calendar_days",
        "daily_sales_refresh",
        "feature_drift",
        "feature_sale_rates",
        "stream_change_totals",
        "stream_daily_sales",
        "stream_next_day_scores",
    ],
)
def test_join_partitions_scale_with_line_count(spark, small_shop, join_tasks, name):
    result_df = JOBS[name](spark, small_shop)
    assert min(join_tasks) >= len(SALES) / 2
    if name == "approx_active_products":
        assert [(row.active_7, row.active_30) for row in result_df.collect()] == [
            (4, 4)
        ] * 5
    else:
        assert_matches_reference_sql(result_df, name, small_shop)


def test_change_merge_partitions_scale_with_header_count(spark, small_shop, join_tasks):
    history = load_history(
        read_sales(spark, small_shop), read_change_logs(spark, small_shop)
    )
    assert min(join_tasks) >= len(SALES) / 2
    assert history.totals.count() == len(SALES) - 1
