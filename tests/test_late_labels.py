"""Test that late-arriving sales are identified before the join without changing the totals."""

import re
from datetime import date, datetime

from shelfcast.plans import data_checks
from shelfcast.sources.scratch import materialize
from tests import shops
from tests.test_query_plans import get_executed_plan

DAY = date(2024, 1, 1)
SOLD_AT = datetime(2024, 1, 1, 23, 59)
INT32_MAX = 2**31 - 1
# Synthetic test data.
TABLES = {
    "products": [(1,), (1,), (2,), (3,), (4,), (5,), (6,), (None,)],
    "sale_headers": [
        (1, SOLD_AT, SOLD_AT),
        (2, SOLD_AT, None),
        (3, SOLD_AT, datetime(2023, 12, 1)),
        (4, SOLD_AT, datetime(2024, 1, 2)),
        (5, SOLD_AT, datetime(2024, 1, 9)),
        (5, SOLD_AT, datetime(2024, 1, 9)),
        (6, None, datetime(2024, 1, 9)),
        (None, SOLD_AT, datetime(2024, 1, 9)),
    ],
    "sale_details": [
        *[(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 1, 1), (4, 4, 1, -3)],
        *[(5, 1, 2, None), (6, 4, 2, INT32_MAX), (6, 4, 2, INT32_MAX)],
        *[(7, 1, 3, 2), (8, 5, 3, None)],
        *[(9, 4, 4, None)],
        *[
            (10, 1, 5, 1),
            (11, 6, 5, 1),
            (12, None, 5, 1),
            (13, 4, None, 1),
            (14, 4, 99, 1),
        ],
    ],
}


def test_late_label_changes_handles_nulls_duplicates_and_returns(spark, tmp_path):
    changes_df = data_checks.late_label_changes(
        spark, shops.write_shop(tmp_path, TABLES)
    )
    assert sorted(changes_df.collect()) == [
        (1, DAY, 3, 0, True, 1, 1),
        (2, DAY, 0, 2 * INT32_MAX, True, 2, 1),
        (3, DAY, 2, 2, False, 2, 8),
        (4, DAY, 0, 0, False, 1, 1),
    ]


def test_timestamp_columns_are_not_shuffled(spark, tmp_path, monkeypatch, configure):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(data_checks, "materialize", materialize_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_checks.late_label_changes(spark, shops.write_shop(tmp_path, TABLES))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(sale_id.*\n(.*)", plans[0])
    [header_columns] = [
        columns for columns in shuffle_inputs if "recorded_at" in columns
    ]
    assert not re.search(r"_at#\d+[,\]]", header_columns)
    assert "Sort" not in plans[0]


def test_narrow_rows_use_smaller_advisory_partition_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(data_checks, "materialize", lambda _: spark.conf.getAll)
    conf = data_checks.late_label_changes(spark, shops.write_shop(tmp_path, TABLES))
    assert int(conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 8 << 20
    assert (
        int(conf["spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"]) == 12 << 20
    )
