"""Jobs that evaluate a saved model against actual sales.

Rows are scored using observed features, so all metrics are for one-day-ahead predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError, ModelUnavailableError
from shelfcast.functions import trails
from shelfcast.functions.dates import month_start
from shelfcast.functions.features import is_predicted_sale
from shelfcast.functions.measures import (
    CONFUSION_COLUMNS,
    confusion_counts,
    classification_metrics,
)
from shelfcast.models.calibration import Calibration
from shelfcast.models.saved import DEFAULT_MODEL, ModelReference, load_saved_forests
from shelfcast.operators.history import load_history, load_history_during
from shelfcast.operators.metrics import (
    class_report,
    compute_group_metrics,
    select_predictions,
    build_reliability_table,
    evaluate_scores,
    build_threshold_table,
)
from shelfcast.operators.panel import build_feature_rows
from shelfcast.operators.ranking import top_products
from shelfcast.parameters import CURRENT_MODEL, HOLDOUT_YEAR, TOP_PRODUCTS
from shelfcast.periods import Period
from shelfcast.plans.saved_model import saved_model_scores
from shelfcast.sources.inputs import Source, read_sales
from shelfcast.sources.scratch import materialize, resolve_output_dir


def history_scores(
    spark: SparkSession, source: Source, model: ModelReference = DEFAULT_MODEL
) -> DataFrame:
    """Score every product on every day of the history."""
    forest = model.load(spark, source)
    return select_predictions(
        forest.score(build_feature_rows(load_history(read_sales(spark, source))))
    )


def classification_report(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Report a year's accuracy and per-class precision, recall and F1, with their averages."""
    forest = model.load(spark, source)
    history = load_history_during(read_sales(spark, source), Period.year(year))
    if not history.panel_rows():
        raise InsufficientDataError(f"The holdout year {year} has no rows")
    return class_report(
        compute_group_metrics(forest.score(build_feature_rows(history)))
    )


def baseline_comparison(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Compare the model with naive baselines, such as predicting no sale or yesterday's label."""
    methods = {
        "model": is_predicted_sale(F.col("sale_probability")),
        "never": F.lit(False),
        "yesterday": F.col("sold_lag_1") == 1,
        "week_ago": trails.sold(trails.shift_back(F.col("trail"), 7)) == 1,
        "any_last_7": F.col("sold_last_7") > 0,
    }
    return (
        saved_model_scores(spark, source, Period.year(year), model)
        .groupBy(*(prediction.alias(method) for method, prediction in methods.items()))
        .agg(
            F.sum("sold").alias("sold_rows"),
            F.sum(1 - F.col("sold")).alias("unsold_rows"),
        )
        .unpivot(["sold_rows", "unsold_rows"], list(methods), "method", "predicted")
        .groupBy("method")
        .agg(
            *confusion_counts(
                F.col("sold_rows"), F.col("predicted"), F.col("unsold_rows")
            )
        )
        .withColumns(classification_metrics())
        .select("method", *CONFUSION_COLUMNS, "accuracy", "f1_score")
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Evaluate the predictions at each probability threshold, in steps of 1%."""
    return build_threshold_table(
        saved_model_scores(spark, source, Period.year(year), model)
    )


def calibration_table(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    bins: int = 10,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Compare predicted probabilities with observed sale rates in each bin."""
    scored_df = saved_model_scores(spark, source, Period.year(year), model)
    return build_reliability_table(scored_df, bins)


def probability_calibration(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Fit and save a mapping from the model's inflated scores to calibrated sale probabilities.

    The mapping is non-decreasing. Returns the year's rows with raw and calibrated probabilities.
    """
    scored_df = saved_model_scores(spark, source, Period.year(year), model)
    labeled_df = materialize(
        scored_df.select("day", "product_id", "sold", "sale_probability")
    )
    if labeled_df.isEmpty():
        return labeled_df.withColumn(
            "calibrated_probability", F.lit(None).cast("double")
        )
    calibration = Calibration.fit(labeled_df)
    calibration.save(spark, resolve_output_dir(spark, output_dir))
    return calibration.apply(labeled_df)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    year: int = HOLDOUT_YEAR,
    incumbent: str = CURRENT_MODEL,
) -> DataFrame:
    """Compare all saved models on the same rows before replacing the active model.

    ``gained_rows`` counts rows that a model classifies correctly and the ``incumbent``
    misclassifies; ``lost_rows`` counts the reverse.
    """
    forests = load_saved_forests(spark, data_dir)
    if incumbent not in forests:
        raise ModelUnavailableError(
            f"There is no saved model named {incumbent!r} to compare with"
        )
    df = build_feature_rows(
        load_history_during(read_sales(spark, data_dir), Period.year(year))
    )
    score_columns = {}
    for index, (name, forest) in enumerate(forests.items()):
        df = forest.score(df, name=f"probability_{index}")
        score_columns[name] = F.col(f"probability_{index}")
    return evaluate_scores(df, score_columns, incumbent).select(
        F.col("score_name").alias("model_name"),
        "accuracy",
        "brier_score",
        "roc_area",
        "gained_rows",
        "lost_rows",
    )


def top_k_hit_rate(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    list_sizes: Sequence[int] = (1, 5, 50),
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Count how many of each day's top ``k`` products by probability actually sold.

    ``hit_rate`` is hits over listed products (precision@k), and ``coverage`` is hits over all
    products sold that day (recall@k).
    """
    for size in list_sizes:
        TOP_PRODUCTS.check(size)
    forest = model.load(spark, source)
    history = load_history_during(read_sales(spark, source), Period.year(year))
    hits_df = (
        top_products(forest.score(build_feature_rows(history)), max(list_sizes))
        .withColumn("k", F.explode(F.lit(sorted(set(list_sizes)))))
        .filter(F.col("rank") <= F.col("k"))
        .groupBy("day", "k")
        .agg(
            F.count("*").cast("int").alias("listed"),
            F.sum("sold").cast("int").alias("hits"),
        )
    )
    sold_counts_df = (
        history.sale_days().groupBy("day").agg(F.count("*").alias("sold_products"))
    )
    return (
        hits_df.join(sold_counts_df, "day", "left")
        .fillna(0, "sold_products")
        .withColumn("hit_rate", F.col("hits") / F.col("listed"))
        .withColumn("coverage", F.try_divide("hits", "sold_products"))
    )


def product_error_report(
    spark: SparkSession,
    source: Source,
    year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Report error metrics per product to identify over- and under-forecasting."""
    scored_df = saved_model_scores(spark, source, Period.year(year), model)
    return compute_group_metrics(scored_df, "product_id").select(
        "product_id", *CONFUSION_COLUMNS, "sale_rate", "mean_probability", "brier_score"
    )


def monthly_model_quality(
    spark: SparkSession,
    source: Source,
    first_year: int = HOLDOUT_YEAR,
    model: ModelReference = DEFAULT_MODEL,
) -> DataFrame:
    """Report monthly metrics after the training period to show when the model needs retraining."""
    scored_df = saved_model_scores(spark, source, Period.from_year(first_year), model)
    return compute_group_metrics(
        scored_df, month_start(F.col("day")).alias("month_start")
    ).select(
        "month_start",
        "row_count",
        "sale_rate",
        "accuracy",
        "precision_score",
        "recall_score",
        "brier_score",
    )
