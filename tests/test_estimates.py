"""Test sketch error bounds on a dataset large enough to produce approximate results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from shelfcast.plans import estimates
from tests import shops

PRODUCTS = range(1, 40_001)
DAYS = shops.days_between(date(2023, 12, 10), date(2024, 3, 1))


@pytest.fixture(scope="module")
def sales():
    """Generate 35 days of long-tail sales with a few best sellers, plus one sale on the last day."""
    rng = random.Random(4)
    products = [
        *rng.choices(PRODUCTS, k=80_000),
        *(int(rng.paretovariate(0.5)) for _ in PRODUCTS),
    ]
    return [*((product, rng.choice(DAYS[:35])) for product in products), (1, DAYS[-1])]


@pytest.fixture(scope="module")
def wide_shop(sales, tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("wide"), shops.make_sales_tables(PRODUCTS, sales)
    )


def assert_quantiles(row, values, tolerance):
    assert row.p50 <= row.p90 <= row.p99
    for name, quantile in estimates.QUANTILES.items():
        assert (values == row[name]).any()
        assert (values < row[name]).mean() <= quantile + tolerance
        assert (values <= row[name]).mean() >= quantile - tolerance


def test_active_product_counts_are_within_5_percent(spark, wide_shop, sales):
    products_by_day = defaultdict(set)
    for product, day in sales:
        if product in PRODUCTS:
            products_by_day[day].add(product)
    rows = sorted(estimates.approx_active_products(spark, wide_shop).collect())
    assert [row.day for row in rows] == DAYS
    for row in rows:
        for window_days in (7, 30):
            active = set().union(
                *(
                    products_by_day[row.day - timedelta(lag)]
                    for lag in range(window_days)
                )
            )
            assert row[f"active_{window_days}"] == pytest.approx(len(active), rel=0.05)


def test_best_sellers_include_heavy_hitters_and_exclude_long_tail(
    spark, wide_shop, sales
):
    rows = estimates.approx_best_sellers(spark, wide_shop).collect()
    for year in (2023, 2024):
        line_counts = Counter(product for product, day in sales if day.year == year)
        reported = {row.product_id: row for row in rows if row.year == year}
        assert {
            p
            for p, count in line_counts.items()
            if count >= 0.002 * line_counts.total()
        } <= set(reported)
        for product, row in reported.items():
            assert row.year_lines == line_counts.total()
            assert (
                line_counts[product]
                >= 0.001 * line_counts.total()
                >= abs(row.line_count - line_counts[product])
            )
