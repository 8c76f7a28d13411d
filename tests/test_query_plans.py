"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from shelfcast.cli import JOBS
from shelfcast.operators.changes import get_latest_sales, compute_total_deltas
from shelfcast.operators.daily import (
    compute_net_totals,
    enrich_lines,
    filter_sales_since,
)
from shelfcast.periods import Period
from shelfcast.sizing import shuffles_sized_for
from shelfcast.sources.inputs import read_change_logs, read_sales
from shelfcast.sources.tables import AppendTable
from tests import shops


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def hot_shop(tmp_path_factory):
    """Write skewed data: one sale has a third of the lines, and one product has another third."""
    tables = {
        "products": [(n,) for n in range(3_000)],
        "sale_headers": [
            (n, datetime(2023, 12, 20) + timedelta(n % 30)) for n in range(10_000)
        ],
        "header_changes": [(1, shops.CHANGED_AT, "update", 7, datetime(2024, 2, 1))],
    }
    data_dir = shops.write_shop(tmp_path_factory.mktemp("hot"), tables)
    lines = [
        (
            n,
            7 if n % 3 == 0 else n * 7919 % 10_000,
            7 if n % 3 == 1 else n * 104_729 % 2_999,
            n,
        )
        for n in range(60_000)
    ]
    for file_index in range(4):
        shops.append_parquet_file(data_dir, "sale_details", lines[file_index::4])
    return data_dir


@pytest.fixture
def as_if_large(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        }
    )


@pytest.mark.parametrize(
    "name, scoring_passes",
    [
        ("history_scores", 1),
        ("forecast_explanations", 1),
    ],
)
def test_only_daily_totals_are_shuffled(spark, hot_shop, name, scoring_passes):
    plan = get_executed_plan(JOBS[name](spark, hot_shop))
    assert re.findall(r"Exchange (\w+\(?\w*)", plan) == ["hashpartitioning(product_id"]
    assert plan.rindex("Generate") < plan.index("Exchange")
    assert plan.count("ArrowEvalPython") == scoring_passes
    assert not re.search("Window|Join|Sort", plan)


@pytest.mark.parametrize(
    "name",
    [
        "product_error_report",
        "threshold_sweep",
        "calibration_table",
        "baseline_comparison",
    ],
)
def test_rows_are_scored_once_and_partially_aggregated_before_shuffle(
    spark, hot_shop, name
):
    post_scoring_plan, _ = get_executed_plan(JOBS[name](spark, hot_shop)).split(
        "ArrowEvalPython"
    )
    assert "partial_sum" in post_scoring_plan.split("Exchange")[-1]


@pytest.mark.parametrize("name", ["top_k_hit_rate"])
def test_top_k_uses_partial_window_group_limit_and_scores_once(spark, hot_shop, name):
    plan = get_executed_plan(JOBS[name](spark, hot_shop))
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)
    assert plan.count("ArrowEvalPython") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    recent_sales = filter_sales_since(
        read_sales(spark, sample_shop), Period.year(2025).first
    )
    plan = get_executed_plan(
        compute_net_totals(recent_sales.lines, recent_sales.headers)
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sale_id:bigint,product_id:bigint,quantity:int",
        "sale_id:bigint,sold_at:timestamp_ntz",
    }
    assert plan.count("GreaterThanOrEqual(sale_id,") == 2


@pytest.mark.usefixtures("as_if_large")
def test_joins_handle_skewed_sale_and_product_keys(spark, hot_shop):
    tables = read_sales(spark, hot_shop)
    assert (
        get_executed_plan(compute_net_totals(tables.lines, tables.headers)).count(
            "Join(skew=true)"
        )
        == 1
    )
    assert get_executed_plan(enrich_lines(tables)).count("Join(skew=true)") == 2


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_sizing_avoids_sort_and_preserves_skew_join(spark, hot_shop):
    tables = read_sales(spark, hot_shop)
    with shuffles_sized_for(tables.lines):
        plan = get_executed_plan(compute_net_totals(tables.lines, tables.headers))
    assert "ShuffledHashJoin(skew=true)" in plan
    assert "Sort" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "logs_of", ["hot_shop", "five_day_shop"], ids=["changes", "no changes"]
)
def test_skew_join_is_used_after_applying_change_logs(
    spark, request, hot_shop, logs_of
):
    logs = read_change_logs(spark, request.getfixturevalue(logs_of))
    tables = get_latest_sales(read_sales(spark, hot_shop), logs)
    assert (
        get_executed_plan(compute_net_totals(tables.lines, tables.headers)).count(
            "Join(skew=true)"
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_deltas_use_skew_join_when_skewed_sale_changes_date(
    spark, hot_shop, five_day_shop
):
    applied_logs, new_logs = (
        read_change_logs(spark, shop) for shop in (five_day_shop, hot_shop)
    )
    deltas_df = compute_total_deltas(
        read_sales(spark, hot_shop), applied_logs, new_logs
    )
    assert "Join(skew=true)" in get_executed_plan(deltas_df)


@pytest.mark.usefixtures("as_if_large")
def test_stream_join_handles_skewed_sale_key(spark, hot_shop, monkeypatch):
    plans, original_append = [], AppendTable.append

    def append_spy(table, df, version):
        if "day" in df.columns:
            plans.append(get_executed_plan(df))
        original_append(table, df, version)

    monkeypatch.setattr(AppendTable, "append", append_spy)
    assert JOBS["stream_sales_join"](spark, hot_shop).count() == 60_000
    assert "Join(skew=true)" in plans[0]


def test_warns_when_session_lacks_skew_settings(spark, five_day_shop, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    with pytest.warns(UserWarning, match="forceOptimizeSkewedJoin=true"):
        read_sales(spark, five_day_shop)
