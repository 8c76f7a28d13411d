"""Train a model on the years before a holdout year and evaluate it on that year."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.errors import InsufficientDataError, WeakModelError
from shelfcast.functions.measures import CONFUSION_COLUMNS
from shelfcast.models.cases import by_label, panel_cases
from shelfcast.models.fitting import (
    DEFAULT_SETTINGS,
    FittedForest,
    ForestSettings,
    fit_forest,
)
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.metrics import class_report, evaluate_scores
from shelfcast.parameters import HOLDOUT_YEAR
from shelfcast.periods import Period
from shelfcast.sources.scratch import create_small_df

logger = logging.getLogger(__name__)

# Baseline score that models are compared against: the product's recent sales frequency.
BASELINE_FEATURE = "sold_last_30"
_ROC_AUC_MARGIN = 0.1


@dataclass(frozen=True)
class TrainingRun:
    """A fitted forest, its sales history, and its holdout metrics from ``evaluate_scores``."""

    history: SalesHistory
    fitted: FittedForest
    quality: Row
    baseline_quality: Row
    started_at: datetime

    def require_quality(self) -> None:
        """Raise ``WeakModelError`` if ROC AUC is below the baseline by more than the margin."""
        model_auc = self.quality.roc_area
        baseline_auc = self.baseline_quality.roc_area
        if model_auc is not None and model_auc < baseline_auc - _ROC_AUC_MARGIN:
            raise WeakModelError(
                f"The model's ROC area of {model_auc:.3f} is more than {_ROC_AUC_MARGIN} below the "
                f"{baseline_auc:.3f} of {BASELINE_FEATURE} alone"
            )

    def class_report(self) -> DataFrame:
        """Return holdout precision, recall, F1 and support per class, with their averages."""
        schema = ", ".join(f"{name} bigint" for name in CONFUSION_COLUMNS)
        confusion_counts = [tuple(self.quality[name] for name in CONFUSION_COLUMNS)]
        return class_report(
            create_small_df(self.history.totals.sparkSession, confusion_counts, schema)
        )


def train(
    history: SalesHistory,
    holdout_year: int = HOLDOUT_YEAR,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Fit and evaluate a forest. Only data before the holdout year affects the fit.

    Holdout rows are scored on observed features, so the metrics reflect one-day-ahead predictions.
    """
    started_at = datetime.now(timezone.utc)
    validate_holdout_split(history, holdout_year)
    fitted = fit_forest(history, Period.before_year(holdout_year), settings)
    holdout_df = fitted.forest.score(
        panel_cases(history, Period.year(holdout_year), fitted.forest)
    )
    score_cols = {
        "model": F.col("sale_probability"),
        "baseline": F.col(BASELINE_FEATURE),
    }
    metrics_df = evaluate_scores(
        by_label(holdout_df), score_cols, copies=F.col("row_count")
    )
    metrics_by_score = {row.score_name: row for row in metrics_df.collect()}
    model_metrics = metrics_by_score["model"]
    baseline_metrics = metrics_by_score["baseline"]
    logger.info(
        "Trained a model with accuracy %.3f on %d", model_metrics.accuracy, holdout_year
    )
    return TrainingRun(history, fitted, model_metrics, baseline_metrics, started_at)


def validate_holdout_split(history: SalesHistory, holdout_year: int) -> None:
    """Raise ``InsufficientDataError`` if the training set or the holdout set is empty."""
    history.require_panel()
    if not history.panel_rows(Period.before_year(holdout_year)):
        raise InsufficientDataError(
            f"There are no rows to train on before {holdout_year}"
        )
    if not history.panel_rows(Period.year(holdout_year)):
        raise InsufficientDataError(f"The holdout year {holdout_year} has no rows")
