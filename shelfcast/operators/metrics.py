"""Evaluate scores against the ground-truth ``sold`` label.

All metrics start with a partial aggregation per bin or distinct score within each task. The scored
panel itself is never shuffled, and even a score shared by a third of the rows causes no skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.features import is_predicted_sale
from shelfcast.functions.measures import (
    CONFUSION_COLUMNS,
    per_class_metrics,
    confusion_counts,
    classification_metrics,
    squared_error,
)
from shelfcast.functions.numeric import ratio_or_zero, sum_or_zero, floor_percent
from shelfcast.operators.ranking import with_running_total


def select_predictions(scored: DataFrame) -> DataFrame:
    """Select each scored row's label, probability and binary prediction."""
    predicted = (
        is_predicted_sale(F.col("sale_probability")).cast("int").alias("predicted")
    )
    return scored.select("day", "product_id", "sold", "sale_probability", predicted)


def compute_group_metrics(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute confusion counts, metrics, ``mean_probability`` and ``brier_score`` per group."""
    sold = F.col("sold")
    probability = F.col("sale_probability")
    return (
        scored.groupBy(*group_cols)
        .agg(
            *confusion_counts(sold, is_predicted_sale(probability)),
            F.avg(probability).alias("mean_probability"),
            F.avg(squared_error(sold, probability)).alias("brier_score"),
        )
        .withColumns(classification_metrics())
    )


def evaluate_scores(
    df: DataFrame,
    scores: Mapping[str, Column],
    baseline: str | None = None,
    copies: Column | int = 1,
) -> DataFrame:
    """Compute confusion counts, metrics, Brier score and exact ROC AUC per ``score_name``.

    ``roc_area`` is the probability that a sold row scores higher than an unsold one, with ties
    counting as half, and is null if a class is missing. ``gained_rows`` counts the rows that a
    score classifies correctly and ``baseline`` (by default the first score) misclassifies;
    ``lost_rows`` counts the reverse. ``copies`` is each row's frequency weight.
    """
    sold, score = F.col("sold"), F.col("score")
    named_scores = [
        F.struct(F.lit(name).alias("score_name"), value.cast("double").alias("score"))
        for name, value in scores.items()
    ]
    baseline_score = scores[next(iter(scores)) if baseline is None else baseline]
    is_correct = is_predicted_sale(score) == (sold == 1)
    is_baseline_correct = F.col("was_right")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    score_counts = (
        df.withColumn("was_right", is_predicted_sale(baseline_score) == (sold == 1))
        .withColumn("copies", F.lit(copies))
        .select("sold", "was_right", "copies", F.inline(F.array(*named_scores)))
        .groupBy("score_name", "score")
        .agg(
            weighted_count_if(sold == 1).alias("sold_rows"),
            weighted_count_if(sold == 0).alias("unsold_rows"),
            weighted_count_if(is_correct & ~is_baseline_correct).alias("gained_rows"),
            weighted_count_if(~is_correct & is_baseline_correct).alias("lost_rows"),
        )
    )
    return _aggregate_score_metrics(score_counts).withColumns(classification_metrics())


def _aggregate_score_metrics(score_counts: DataFrame) -> DataFrame:
    sold = F.col("sold_rows")
    unsold = F.col("unsold_rows")
    score = F.col("score")
    predicted = is_predicted_sale(score)
    cumulative = with_running_total(
        score_counts, ["score_name", "score"], unsold, "unsold_so_far"
    )
    # The running total spans all score names, so the AUC subtracts each name's starting offset.
    unsold_below = F.col("unsold_so_far") - unsold
    mean_unsold_below = F.try_divide(
        F.sum(sold * (unsold_below + unsold / 2)), F.sum(sold)
    )
    roc_auc = F.try_divide(mean_unsold_below - F.min(unsold_below), F.sum(unsold))
    squared_errors = sold * squared_error(F.lit(1), score) + unsold * squared_error(
        F.lit(0), score
    )
    return cumulative.groupBy("score_name").agg(
        *confusion_counts(sold, predicted, unsold),
        (F.sum(squared_errors) / F.sum(sold + unsold)).alias("brier_score"),
        roc_auc.alias("roc_area"),
        F.sum("gained_rows").alias("gained_rows"),
        F.sum("lost_rows").alias("lost_rows"),
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per ``entry`` from one row of confusion counts.

    The entries are each class present in the labels or predictions, the accuracy (in
    ``f1_score``), and the macro and support-weighted averages over those classes.
    """
    true_pos, false_pos, false_neg, true_neg = map(F.col, CONFUSION_COLUMNS)
    unsold = true_neg + false_pos
    sold = true_pos + false_neg
    total = unsold + sold
    unsold_metrics = per_class_metrics(true_neg, true_neg + false_neg, unsold)
    sold_metrics = per_class_metrics(true_pos, true_pos + false_pos, sold)
    has_unsold = unsold + false_neg > 0
    has_sold = sold + false_pos > 0
    num_classes = has_unsold.cast("int") + has_sold.cast("int")

    accuracy = dict.fromkeys(sold_metrics, F.lit(None).cast("double"))
    accuracy["f1_score"] = ratio_or_zero(true_pos + true_neg, total)
    macro = {
        name: ratio_or_zero(unsold_metrics[name] + sold_metrics[name], num_classes)
        for name in sold_metrics
    }
    weighted = {
        name: ratio_or_zero(
            unsold * unsold_metrics[name] + sold * sold_metrics[name], total
        )
        for name in sold_metrics
    }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (
            value.alias(metric_name) for metric_name, value in metrics.items()
        )
        return F.struct(
            F.lit(name).alias("entry"), *metric_cols, support.alias("support")
        )

    entries = F.array(
        F.when(has_unsold, build_entry("0", unsold_metrics, unsold)),
        F.when(has_sold, build_entry("1", sold_metrics, sold)),
        build_entry("accuracy", accuracy, total),
        build_entry("macro avg", macro, total),
        build_entry("weighted avg", weighted, total),
    )
    return confusion_df.select(F.inline(F.array_compact(entries)))


def build_threshold_table(scored: DataFrame) -> DataFrame:
    """Compute retained row counts and metrics for each ``min_percent`` threshold from 0 to 100."""
    percent = F.col("percent")
    sold_rows = F.col("sold_rows")
    histogram = _build_histogram(
        scored, "percent", floor_percent(F.col("sale_probability")), 101
    )
    meets_threshold = percent >= F.col("min_percent")
    metrics = per_class_metrics(
        F.col("kept_sold"), F.col("kept_rows"), F.col("all_sold")
    )
    return (
        histogram.withColumn("min_percent", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy("min_percent")
        .agg(
            sum_or_zero(F.when(meets_threshold, F.col("row_count"))).alias("kept_rows"),
            sum_or_zero(F.when(meets_threshold, sold_rows)).alias("kept_sold"),
            F.sum(sold_rows).alias("all_sold"),
        )
        .withColumns(metrics)
        .drop("all_sold")
    )


def build_reliability_table(scored: DataFrame, num_bins: int) -> DataFrame:
    """Compute the mean probability and observed sale rate in ``num_bins`` equal-width bins."""
    bin_index = F.least(
        F.floor(F.col("sale_probability") * num_bins), F.lit(num_bins - 1)
    )
    histogram = _build_histogram(scored, "bin", bin_index, num_bins)
    return histogram.withColumn("sale_rate", F.try_divide("sold_rows", "row_count"))


def _build_histogram(
    scored: DataFrame, bin_col: str, bin_index: Column, num_bins: int
) -> DataFrame:
    """Aggregate the scored rows into bins 0 to ``num_bins - 1``, including empty bins."""
    all_bins = scored.sparkSession.range(num_bins, numPartitions=1).toDF(bin_col)
    # Use a union: a join would add a not-null filter on the bin, which scores every row again.
    return (
        scored.withColumn(bin_col, bin_index)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy(F.col(bin_col).cast("int").alias(bin_col))
        .agg(
            F.count("sold").alias("row_count"),
            sum_or_zero("sold").alias("sold_rows"),
            F.avg("sale_probability").alias("mean_probability"),
        )
    )
