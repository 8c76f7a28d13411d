"""Compare each job that can be expressed in plain SQL against its reference query."""

from datetime import date, datetime
from pathlib import Path

import pytest

import shelfcast
from shelfcast.cli import JOBS
from tests import shops
from tests.comparing import assert_matches_reference_sql

REFERENCE_SQL_NAMES = {
    path.stem for path in Path(shelfcast.__file__).parent.glob("*/sql/*.sql")
}
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in REFERENCE_SQL_NAMES]
DEGENERATE_SHOPS = {
    "no catalog": {**shops.FIVE_DAY_TABLES, "products": []},
    "no dated line": {
        **shops.FIVE_DAY_TABLES,
        "sale_headers": [(1,), (9, datetime(2024, 1, 1))],
    },
    "one day": shops.make_sales_tables([1, 5, 9], [(5, date(2023, 6, 1))]),
}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_shop, name):
    assert_matches_reference_sql(JOBS[name](spark, awkward_shop), name, awkward_shop)


@pytest.mark.parametrize("name", ["rolling_origin_backtest", "top_k_hit_rate"])
def test_job_handles_history_shorter_than_lookback_window(spark, five_day_shop, name):
    assert_matches_reference_sql(JOBS[name](spark, five_day_shop), name, five_day_shop)


@pytest.mark.parametrize(
    "name",
    ["stream_request_answers"],
)
def test_forecast_days_are_retained_when_catalog_is_empty(spark, tmp_path, name):
    tables = DEGENERATE_SHOPS["no catalog"] | {
        "forecast_requests": [(1, shops.CHANGED_AT, "3")]
    }
    data_dir = shops.write_shop(tmp_path, tables)
    assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)
