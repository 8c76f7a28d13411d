"""Tests for lookup joins that avoid a sort when the keys are too large to broadcast."""

from datetime import date

import pytest

from shelfcast import sizing
from shelfcast.cli import JOBS
from shelfcast.sources.inputs import read_sales
from tests import shops
from tests.comparing import assert_matches_reference_sql
from tests.test_query_plans import get_executed_plan

SALES = [(n, day) for n in range(4) for day in (date(2023, 12, 29), date(2024, 1, 2))]
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "key_count, join",
    [
        (10, "BroadcastHashJoin"),
        (1_000, "ShuffledHashJoin"),
        (1_000_000, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(spark, configure, key_count, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    keys_df = sizing.with_lookup_join_hint(spark.range(key_count))
    unmatched_df = spark.range(-5, key_count).join(keys_df, "id", "left_anti")
    assert join in get_executed_plan(unmatched_df)
    assert sorted(row.id for row in unmatched_df.collect()) == [-5, -4, -3, -2, -1]


def test_stream_change_totals_avoids_sort_merge_join(spark, tmp_path, configure):
    tables = shops.make_sales_tables(range(4), SALES) | {
        "header_changes": [(1, shops.CHANGED_AT, "delete", 1)],
    }
    data_dir = shops.write_shop(tmp_path, tables)
    configure(NO_BROADCAST_SETTINGS)
    totals_df = JOBS["stream_change_totals"](spark, data_dir)
    plan = get_executed_plan(totals_df)
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert_matches_reference_sql(totals_df, "stream_change_totals", data_dir)
