"""Binary classification metrics. A sale is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import ratio_or_zero, sum_or_zero

CONFUSION_COLUMNS = ("true_pos", "false_pos", "false_neg", "true_neg")


def confusion_counts(
    sold: Column, predicted: Column, unsold: Column | None = None
) -> list[Column]:
    """Build the ``CONFUSION_COLUMNS`` aggregates from a 0/1 label and a boolean prediction.

    For pre-aggregated rows, ``sold`` and ``unsold`` are the positive and negative label counts.
    """
    if unsold is None:
        unsold = 1 - sold
    cases = (
        (predicted, sold),
        (predicted, unsold),
        (~predicted, sold),
        (~predicted, unsold),
    )
    return [
        sum_or_zero(F.when(*case)).alias(name)
        for name, case in zip(CONFUSION_COLUMNS, cases)
    ]


def classification_metrics() -> dict[str, Column]:
    """Derive totals and metrics from ``CONFUSION_COLUMNS``. Division by zero yields 0."""
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_COLUMNS)
    row_count = true_pos + false_pos + false_neg + true_neg
    return {
        "row_count": row_count,
        "sold_rows": true_pos + false_neg,
        "sale_rate": ratio_or_zero(true_pos + false_neg, row_count),
        "accuracy": ratio_or_zero(true_pos + true_neg, row_count),
        **per_class_metrics(true_pos, true_pos + false_pos, true_pos + false_neg),
    }


def per_class_metrics(
    true_pos: Column, predicted: Column, actual: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from true positive, predicted and actual class counts."""
    return {
        "precision_score": ratio_or_zero(true_pos, predicted),
        "recall_score": ratio_or_zero(true_pos, actual),
        "f1_score": ratio_or_zero(2 * true_pos, predicted + actual),
    }


def squared_error(sold: Column, probability: Column) -> Column:
    """Return the per-row squared error used in the Brier score."""
    return (probability - sold) * (probability - sold)
