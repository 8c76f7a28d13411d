"""Test serving from a synthetic model store against a pure-Python reference implementation."""

import random
from datetime import date, datetime, timedelta

import pytest

from shelfcast.functions.dates import DAY_NAMES
from shelfcast.plans.model_lifecycle import serve_across_retrains, stored_model_forecast
from tests import shops
from tests.comparing import get_file_mtimes

NOON = datetime(2025, 3, 1, 12)
# Run 6 has no trees and run 7 has no history. Runs 2 and 3 tie on finish time; run 1 is later.
RUNS = [
    (1, "ok", NOON + timedelta(2)),
    (2, "ok", NOON),
    (3, "ok", NOON),
    (4, "OK", NOON + timedelta(3)),
    (5, "ok", None),
    (6, "ok", NOON + timedelta(4)),
    (7, "ok", NOON + timedelta(5)),
]
_rng = random.Random(5)
TREES = [
    (n, run, shops.make_random_tree(_rng, 6))
    for n, run in enumerate([1, 2, 3, 4, 5, 7] * 4)
]
HISTORY = [
    (
        run,
        _rng.randrange(9 + run),
        date(2025, 2, run) - timedelta(_rng.randrange(31)),
        n % 2,
    )
    for run in range(1, 7)
    for n in range(300)
]


def compute_expected_probability(run_id, product, day, sales):
    features = {
        **{"product_id": product, "year": day.year, "month": day.month},
        **{"day_of_year": day.timetuple().tm_yday, "day_of_week": day.weekday()},
        "is_weekend": day.weekday() >= 5,
    }
    for name, window_days in {
        "sold_lag_1": 1,
        "sold_last_7": 7,
        "sold_last_30": 30,
    }.items():
        features[name] = sum(
            (product, day - timedelta(n + 1)) in sales for n in range(window_days)
        )
    leaf_probabilities = []
    for nodes in (nodes for _, run, nodes in TREES if run == run_id):
        node = nodes[0]
        while node[0]:
            node = nodes[node[2] if features[node[0]] <= node[1] else node[3]]
        leaf_probabilities.append(node[4])
    return sum(leaf_probabilities) / len(leaf_probabilities)


def compute_expected_response(
    run_id, horizon_days=10, top_products=5, min_probability=0.0
):
    history = [row[1:] for row in HISTORY if row[0] == run_id]
    sales = {(product, day) for product, day, label in history if label}
    response = []
    for step in range(1, horizon_days + 1):
        day = max(row[1] for row in history) + timedelta(step)
        probabilities = {
            product: compute_expected_probability(run_id, product, day, sales)
            for product, *_ in history
        }
        sales |= {
            (product, day)
            for product, probability in probabilities.items()
            if probability > 0.5
        }
        top_k = sorted(probabilities.items(), key=lambda item: (-item[1], item[0]))[
            :top_products
        ]
        ranking = [
            (product, round(p, 4), p > 0.5)
            for product, p in top_k
            if p >= min_probability
        ]
        response.append((day, DAY_NAMES[day.weekday()], len(ranking), ranking))
    return response


@pytest.fixture
def store(tmp_path):
    tables = {"model_runs": RUNS, "run_trees": TREES, "run_history": HISTORY}
    return shops.write_shop(tmp_path, tables)


def test_forecast_uses_latest_complete_run(spark, store, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    rows = stored_model_forecast(spark, store).collect()
    assert sorted(rows) == [
        (day, 1, *rest) for day, *rest in compute_expected_response(1)
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_requests_use_model_active_at_request_time(spark, store):
    def build_ok_response(run_id, *request_params):
        days = compute_expected_response(run_id, *request_params)
        return "ok", run_id, days[0][0], days[-1][0], len(days), days

    requests = [
        (1, NOON - timedelta(microseconds=1)),
        (2, NOON, "30", "50", "0.75"),
        (3, NOON + timedelta(9), "2", "1"),
        (4, NOON + timedelta(9), "31"),
        (5, NOON - timedelta(9), None, "x"),
    ]
    shops.append_parquet_file(store, "forecast_requests", requests + requests)
    assert sorted(serve_across_retrains(spark, store).collect()) == [
        (1, "untrained", *[None] * 5),
        (2, *build_ok_response(3, 30, 50, 0.75)),
        (3, *build_ok_response(1, 2, 1)),
        (4, "rejected", *[None] * 5),
        (5, "rejected", *[None] * 5),
    ]


def test_empty_store_returns_untrained_status(spark, tmp_path):
    data_dir = shops.write_shop(tmp_path, {"forecast_requests": [(1, NOON)]})
    assert serve_across_retrains(spark, data_dir).collect() == [
        (1, "untrained", *[None] * 5)
    ]
