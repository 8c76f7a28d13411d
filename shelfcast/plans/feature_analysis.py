"""Feature analysis jobs that do not require a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.features import CALENDAR_FEATURES, LAG_FEATURES
from shelfcast.operators.history import load_history
from shelfcast.operators.panel import build_feature_rows
from shelfcast.parameters import HOLDOUT_YEAR
from shelfcast.periods import Period
from shelfcast.sources.inputs import Source, read_sales

DRIFT_FEATURES = ("sold", "sold_last_7", "sold_last_30")


def feature_sale_rates(
    spark: SparkSession, source: Source, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Compute the sale rate for each calendar and lag feature value in the training years.

    ``lift`` is the value's sale rate divided by the overall training sale rate.
    """
    features = [*CALENDAR_FEATURES, *LAG_FEATURES]
    train_df = build_feature_rows(
        load_history(read_sales(spark, source)), Period.before_year(holdout_year)
    )
    # Pre-aggregate so the unpivot expands only the feature combinations, not the full panel.
    combinations_df = train_df.groupBy(features).agg(
        F.count("*").alias("row_count"), F.sum("sold").alias("sold_rows")
    )
    feature_window = Window.partitionBy("feature")
    overall_rate = F.sum("sold_rows").over(feature_window) / F.sum("row_count").over(
        feature_window
    )
    return (
        combinations_df.unpivot(
            ["row_count", "sold_rows"], features, "feature", "feature_value"
        )
        .groupBy("feature", F.col("feature_value").cast("int").alias("feature_value"))
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("sold_rows").alias("sold_rows")
        )
        .withColumn("sale_rate", F.col("sold_rows") / F.col("row_count"))
        .withColumn("lift", F.try_divide("sale_rate", overall_rate))
    )


def feature_drift(
    spark: SparkSession, source: Source, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Measure monthly drift in the label and rolling counts relative to the training years.

    ``distance`` is the total variation distance between the monthly and training distributions:
    0 for identical distributions, 1 for no overlap.
    """
    history = load_history(read_sales(spark, source))
    value, share = F.col("value"), F.col("share")
    train_distribution_df = (
        _compute_value_distribution(
            build_feature_rows(history, Period.before_year(holdout_year)), per=[]
        )
        .groupBy("feature")
        .agg(
            F.sum(value * share).alias("train_mean"),
            F.map_from_entries(F.collect_list(F.struct(value, share))).alias(
                "train_shares"
            ),
        )
    )
    post_training_df = build_feature_rows(history, Period.from_year(holdout_year))
    monthly_distribution_df = _compute_value_distribution(
        post_training_df.withColumn("month_start", month_start(F.col("day"))),
        per=["month_start"],
    )
    # Both distributions sum to 1, so the positive differences sum to half the L1 distance.
    train_share = F.coalesce(F.try_element_at("train_shares", value), F.lit(0.0))
    positive_diff = F.greatest(share - train_share, F.lit(0.0))
    return (
        monthly_distribution_df.join(train_distribution_df, "feature")
        .groupBy("month_start", "feature", "train_mean")
        .agg(
            F.sum(value * share).alias("month_mean"),
            F.least(F.sum(positive_diff), F.lit(1.0)).alias("distance"),
        )
    )


def _compute_value_distribution(df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Compute each value's ``share`` of a group's rows, per drift feature (at most 31 values)."""
    return (
        df.groupBy(*per, *DRIFT_FEATURES)
        .count()
        .unpivot([*per, "count"], list(DRIFT_FEATURES), "feature", "value")
        .groupBy(*per, "feature", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(Window.partitionBy(*per, "feature")),
        )
    )
