"""Test ranking and evaluation metrics against brute-force implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.models.calibration import Calibration
from shelfcast.operators.metrics import (
    class_report,
    compute_group_metrics,
    evaluate_scores,
)
from shelfcast.operators.ranking import with_running_total
from shelfcast.plans import evaluation
from shelfcast.sources.scratch import create_small_df
from tests import brute_force


@pytest.fixture(autouse=True)
def many_small_ranges(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def collect_class_report(spark, rows):
    scored_df = create_small_df(spark, rows, "sold int, sale_probability double")
    return {
        row.entry: tuple(row)[1:]
        for row in class_report(compute_group_metrics(scored_df)).collect()
    }


@pytest.mark.parametrize("row_count", [0, 1, 500])
def test_running_totals_accumulate_across_range_partitions(spark, row_count):
    rng = random.Random(row_count)
    rows = [
        (rng.choice([0.5, rng.random()]), n, rng.randrange(2**40))
        for n in range(row_count)
    ]
    df = create_small_df(spark, rows, "score double, id long, weight long")
    totals_df = with_running_total(
        df, [F.desc("score"), "id"], F.col("weight"), "total"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    expected = zip(
        (row[1] for row in sorted_rows), accumulate(row[2] for row in sorted_rows)
    )
    assert dict(totals_df.select("id", "total").collect()) == dict(expected)


def test_roc_auc_counts_all_pairs_and_ties_as_half(spark):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    scores = {
        "good": [rng.choice([0.5, (label + 2 * rng.random()) / 3]) for label in labels],
        "flat": [0.5] * len(labels),
        "perfect": [float(label) for label in labels],
        "reversed": [1.0 - label for label in labels],
    }
    schema = ", ".join(["sold int", *(f"{name} double" for name in scores)])
    scored_df = create_small_df(spark, zip(labels, *scores.values()), schema)
    metrics_df = evaluate_scores(scored_df, {name: F.col(name) for name in scores})
    auc_by_name = dict(metrics_df.select("score_name", "roc_area").collect())
    assert auc_by_name.pop("good") == pytest.approx(
        brute_force.roc_area(scores["good"], labels)
    )
    assert auc_by_name == {"flat": 0.5, "perfect": 1.0, "reversed": 0.0}


@pytest.mark.parametrize("label", [0, 1])
def test_roc_auc_is_null_with_one_class(spark, label):
    scored_df = create_small_df(
        spark, [(label, 0.2), (label, 0.7)], "sold int, score double"
    )
    assert evaluate_scores(scored_df, {"only": F.col("score")}).first().roc_area is None


def test_class_with_no_predictions_scores_zero(spark):
    report = collect_class_report(spark, [(0, 0.1), (0, 0.5), (0, 0.2), (1, 0.5)])
    assert report["1"] == (0, 0, 0, 1)
    assert report["macro avg"] == pytest.approx((3 / 8, 1 / 2, 3 / 7, 4))


def test_class_with_no_labels_or_predictions_is_omitted(spark):
    assert collect_class_report(spark, [(0, 0.1), (0, 0.2)]) == {
        "0": (1, 1, 1, 2),
        "accuracy": (None, None, 1, 2),
        "macro avg": (1, 1, 1, 2),
        "weighted avg": (1, 1, 1, 2),
    }


def test_classification_report_raises_without_holdout_data(spark, five_day_shop):
    with pytest.raises(InsufficientDataError):
        evaluation.classification_report(spark, five_day_shop, year=2030)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.model_comparison,
        evaluation.probability_calibration,
        evaluation.product_error_report,
    ],
)
def test_evaluation_jobs_return_no_rows_without_holdout_data(spark, five_day_shop, job):
    assert job(spark, five_day_shop, year=2030).collect() == []


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop", "five_day_shop"])
def test_calibration_matches_isotonic_regression_and_is_saved(
    spark, request, shop, tmp_path
):
    result_df = evaluation.probability_calibration(
        spark, request.getfixturevalue(shop), tmp_path
    )
    pdf = result_df.toPandas()
    expected = brute_force.fit_isotonic(pdf.sale_probability, pdf.sold)
    assert list(pdf.calibrated_probability) == pytest.approx(
        list(pdf.sale_probability.map(expected))
    )

    calibration = Calibration.load(spark, tmp_path)
    scores_df = result_df.select("sale_probability").distinct()
    assert dict(calibration.apply(scores_df).collect()) == pytest.approx(expected)
