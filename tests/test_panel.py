"""Test the sales history, panel and features against hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.history import (
    load_history,
    load_history_during,
    load_recent_history,
)
from shelfcast.operators.panel import build_feature_rows
from shelfcast.periods import Period
from shelfcast.plans.data_checks import excluded_lines, input_check
from shelfcast.sources.inputs import read_sales
from tests import shops
from tests.comparing import assert_same_rows


def get_series_by_product(rows, column):
    """Return a date-ordered list of column values for each product, sorted by product ID."""
    by_product = {}
    for row in sorted(rows, key=lambda row: (row.product_id, row.day)):
        by_product.setdefault(row.product_id, []).append(row[column])
    return list(by_product.values())


def test_partial_history_skips_old_sales_and_preserves_features(spark, patterned_shop):
    tables = read_sales(spark, patterned_shop)
    full_history = load_history(tables)
    for partial_history in (
        load_recent_history(tables, 31),
        load_history_during(tables, Period.year(2024)),
    ):
        assert partial_history.totals.agg(F.min("day")).first()[0] > date(2023, 11, 1)
        expected_df = build_feature_rows(full_history, partial_history.calendar)
        assert_same_rows(
            build_feature_rows(partial_history).drop("trail"), expected_df.drop("trail")
        )


def test_partial_history_handles_long_gaps_and_unmatched_headers(spark, tmp_path):
    tables = shops.make_sales_tables(
        [1], [(1, date(2021, 5, 1)), (1, date(2024, 6, 1))]
    )
    tables["sale_headers"].append((99, datetime(2099, 1, 1)))
    sales = read_sales(spark, shops.write_shop(tmp_path, tables))
    assert load_recent_history(sales, 31).calendar == Period(
        date(2024, 5, 2), date(2024, 6, 1)
    )
    history_2024 = load_history_during(sales, Period.year(2024))
    assert history_2024.calendar == Period(date(2024, 1, 1), date(2024, 6, 1))
