"""Jobs that train a random forest for evaluation or inspection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError
from shelfcast.functions.measures import CONFUSION_COLUMNS
from shelfcast.models.cases import by_label, panel_cases, scored_rows
from shelfcast.models.fitting import DEFAULT_SETTINGS, ForestSettings, fit_forest
from shelfcast.models.store import ModelStore
from shelfcast.models.training import BASELINE_FEATURE, validate_holdout_split, train
from shelfcast.operators.history import load_history
from shelfcast.operators.metrics import select_predictions, evaluate_scores
from shelfcast.parameters import HOLDOUT_YEAR
from shelfcast.periods import Period
from shelfcast.sources.inputs import Source, read_sales
from shelfcast.sources.outputs import publish_table
from shelfcast.sources.scratch import resolve_output_dir, create_small_df


def train_and_evaluate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the class-balanced forest on earlier years and return one row of holdout metrics.

    Also saves the model, its ordered feature names and the classification report.
    """
    run = train(load_history(read_sales(spark, source)), holdout_year, settings)
    output_path = resolve_output_dir(spark, output_dir)
    ModelStore(spark, output_path).save(run)
    publish_table(run.class_report(), f"{output_path}/classification_report")
    metrics = run.quality
    summary = (
        *run.fitted.labels,
        metrics.row_count,
        metrics.sold_rows,
        *(metrics[name] for name in CONFUSION_COLUMNS),
        metrics.accuracy,
        metrics.roc_area,
        run.baseline_quality.roc_area,
    )
    schema = """
        train_rows bigint, train_sold bigint, test_rows bigint, test_sold bigint,
        true_pos bigint, false_pos bigint, false_neg bigint, true_neg bigint,
        accuracy double, roc_area double, baseline_roc_area double
    """
    return create_small_df(spark, [summary], schema)


def holdout_predictions(
    spark: SparkSession,
    source: Source,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the forest and return its probability and prediction for each row in the holdout year."""
    history = load_history(read_sales(spark, source))
    validate_holdout_split(history, holdout_year)
    forest = fit_forest(history, Period.before_year(holdout_year), settings).forest
    return select_predictions(scored_rows(history, Period.year(holdout_year), forest))


def walk_forward_validation(
    spark: SparkSession,
    source: Source,
    test_years: Sequence[int] = (HOLDOUT_YEAR - 2, HOLDOUT_YEAR - 1, HOLDOUT_YEAR),
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and evaluate with successive holdout years to check that performance is stable.

    A year is skipped unless both classes occur in its training period and in its test period.
    """
    history = load_history(read_sales(spark, source))
    results = []
    for year in test_years:
        splits = (Period.before_year(year), Period.year(year))
        if all(history.count_labels(period).has_both_classes for period in splits):
            run = train(history, year, settings)
            row_counts = (
                run.fitted.labels.rows,
                run.quality.row_count,
                run.quality.sold_rows,
            )
            auc_scores = (run.quality.roc_area, run.baseline_quality.roc_area)
            results.append((year, *row_counts, run.quality.accuracy, *auc_scores))
    schema = """
        test_year int, train_rows bigint, test_rows bigint, test_sold bigint,
        accuracy double, roc_area double, baseline_roc_area double
    """
    return create_small_df(spark, results, schema)


def forest_depth_tuning(
    spark: SparkSession,
    source: Source,
    depths: Sequence[int] = (5, 10, 15),
    validation_year: int = HOLDOUT_YEAR - 1,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select the forest's maximum depth by ROC AUC on a validation year before the holdout.

    Trees grow level by level, so a shallower forest is a truncated version of a deeper one. Only
    the deepest forest is fitted, and it is truncated to score the other depths.
    """
    history = load_history(read_sales(spark, source))
    train_period = Period.before_year(validation_year)
    val_period = Period.year(validation_year)
    if not history.count_labels(val_period).has_both_classes:
        raise InsufficientDataError(
            f"The validation year {validation_year} lacks a class"
        )
    fitted = fit_forest(history, train_period, replace(settings, max_depth=max(depths)))

    score_names = {depth: f"depth_{depth}" for depth in sorted(depths)}
    cases_df = panel_cases(history, val_period, fitted.forest)
    for depth, name in score_names.items():
        cases_df = fitted.forest.score(cases_df, name, max_depth=depth)
    score_columns = {
        name: F.col(name) for name in (*score_names.values(), BASELINE_FEATURE)
    }
    metrics_df = evaluate_scores(
        by_label(cases_df), score_columns, copies=F.col("row_count")
    )
    auc_scores = dict(metrics_df.select("score_name", "roc_area").collect())

    best_depth = max(score_names, key=lambda depth: auc_scores[score_names[depth]])
    row_counts = (fitted.labels.rows, history.panel_rows(val_period))
    results = [
        (
            depth,
            *row_counts,
            auc_scores[name],
            auc_scores[BASELINE_FEATURE],
            depth == best_depth,
        )
        for depth, name in score_names.items()
    ]
    schema = """
        max_depth int, train_rows bigint, validation_rows bigint,
        roc_area double, baseline_roc_area double, chosen boolean
    """
    return create_small_df(spark, results, schema)


def forest_feature_importance(
    spark: SparkSession,
    source: Source,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the forest and rank the nine features by their normalized decrease in Gini impurity."""
    history = load_history(read_sales(spark, source))
    fitted = fit_forest(history, Period.before_year(holdout_year), settings)
    ranked_features = sorted(
        fitted.feature_names, key=lambda name: -fitted.importances[name]
    )
    results = [
        (name, feature_no, fitted.importances[name], ranked_features.index(name) + 1)
        for feature_no, name in enumerate(fitted.feature_names, start=1)
    ]
    schema = "feature string, feature_no int, importance double, rank int"
    return create_small_df(spark, results, schema)
